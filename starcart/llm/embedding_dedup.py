"""Find near-duplicate vectors by cosine similarity, using one HNSW graph per shard.

During graph construction, a vector that matches an existing node is assigned to that node's ball
(cluster). Every vector then queries every graph for candidate balls, and the beam width is increased
until recall passes an audit against brute-force search over the whole shard. Members of candidate
ball pairs are compared in double precision, so a link is found if either endpoint retrieves the
other, and there are no false positives. Members close enough to their centroids that the triangle
inequality guarantees a match are counted without being compared. Connected components run on balls
only, so dense clusters are never expanded into pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    sqrt,
    struct,
    zip_with,
)

from starcart.functions.columns import coalesce_zero
from starcart.llm.arrays import to_list_array, to_numpy, positions_within_runs
from starcart.llm.hnsw import HnswGraph, build_graph
from starcart.llm.vectors import (
    build_per_shard,
    is_finite,
    to_padded_matrix,
    serialize_arrays,
    search_per_shard,
    compute_shard_count,
    pad_or_truncate,
)
from starcart.operators.components import connected_components
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# Upper bound on the rounding error of a single-precision cosine or a double-precision angle.
_ROUNDING_TOLERANCE = 1e-4
_FIRST_BEAM = 16
# A ball's members are sorted by angle from its centroid and split into chunks of this size.
_CHUNK = 512
_BUILD_RESULT_SCHEMA = (
    "vec_id long, vector array<double>, ball long, chunk long, "
    "size long, radii array<double>, centre array<double>, index binary"
)
_SEARCH_RESULT_SCHEMA = (
    "beam int, audited long, recall double, pairs array<struct<a: long, b: long>>"
)


class NearDuplicateResult(NamedTuple):
    """The result of ``find_near_duplicates``.

    Attributes:
        groups: for each input row, its ``vec_id``, ``n_links``, ``component_id`` (the minimum id in
            its connected component), and whether it is ``kept`` as that component's representative.
        audits: for each graph and query block, the final ``beam`` width, the number of true matches
            ``audited``, and the minimum ``recall`` over those matches and the balls containing them.
    """

    groups: DataFrame
    audits: DataFrame


def _l2_normalize(rows: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(dtype)


def _build_ball_table(
    shard: pa.Table, ids: np.ndarray, ball_indices: np.ndarray
) -> pa.Table:
    """Return each vector with its ``ball`` and ``chunk``, plus statistics on each ball's first row.

    The statistics are the ball's ``size``, its ``centre`` if it has multiple members, and ``radii``,
    the maximum angle from the centroid in each chunk.
    """
    unit_vectors = _l2_normalize(to_padded_matrix(shard["vector"]), np.float64)
    sizes = np.bincount(ball_indices)
    centroids = np.zeros((len(sizes), unit_vectors.shape[1]))
    np.add.at(centroids, ball_indices, unit_vectors)
    angles = np.arccos(
        (unit_vectors * _l2_normalize(centroids, np.float64)[ball_indices])
        .sum(axis=1)
        .clip(-1, 1)
    )

    order = np.lexsort((angles, ball_indices))
    ball_indices, ranks = ball_indices[order], positions_within_runs(
        ball_indices[order]
    )
    radii = np.maximum.reduceat(angles[order], np.flatnonzero(ranks % _CHUNK == 0))
    stats_indices = pa.array(ball_indices, mask=ranks > 0)
    centroid_indices = pa.array(
        ball_indices, mask=(ranks > 0) | (sizes[ball_indices] == 1)
    )
    return pa.table(
        {
            "vec_id": shard["vec_id"].take(order),
            "vector": shard["vector"].take(order),
            "ball": ids[ball_indices],
            "chunk": ranks // _CHUNK,
            "size": pa.array(sizes).take(stats_indices),
            "radii": to_list_array(radii, (sizes - 1) // _CHUNK + 1).take(
                stats_indices
            ),
            "centre": to_list_array(
                centroids.ravel(), np.full(len(sizes), unit_vectors.shape[1])
            ).take(centroid_indices),
        }
    )


class _NodeMembers(NamedTuple):
    """A shard's unit vectors that were merged into an existing graph node, sorted by node.

    Within each node, the farthest member comes first.
    """

    vectors: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class _SimilarityLinker:
    """Executor-side logic for building indexes, searching them and verifying candidate pairs."""

    threshold: float
    min_recall: float
    audit_size: int

    def build(self, shard: pa.Table) -> pa.Table:
        """Return the ``_build_ball_table`` rows, with the shard's ``index`` on the first row."""
        unit_vectors = _l2_normalize(to_padded_matrix(shard["vector"]))
        graph, representatives, node_indices = build_graph(
            unit_vectors, self.threshold + _ROUNDING_TOLERANCE
        )

        # A match for any member lies within (threshold angle + ball radius) of the node.
        min_cosines = np.ones(len(representatives))
        cosines = (unit_vectors * graph.vectors[node_indices]).sum(axis=1)
        np.minimum.at(min_cosines, node_indices, cosines)
        search_radii = np.arccos(self.threshold) + np.arccos(
            min_cosines - _ROUNDING_TOLERANCE
        )
        node_thresholds = np.cos(np.minimum(search_radii, np.pi)) - _ROUNDING_TOLERANCE

        order = np.lexsort((cosines, node_indices))
        member_rows = order[representatives[node_indices[order]] != order]
        ids = to_numpy(shard["vec_id"])[representatives]
        index = [
            serialize_arrays(
                ids,
                node_thresholds,
                unit_vectors[member_rows],
                node_indices[member_rows],
                graph.vectors,
                *graph.layers,
            )
        ]
        index += [None] * (len(shard) - 1)
        return _build_ball_table(shard, ids, node_indices).append_column(
            "index", [index]
        )

    def _audit_queries(
        self, graph: HnswGraph, members: _NodeMembers, queries: np.ndarray
    ) -> list[np.ndarray]:
        """Sample real queries, plus nodes and members rotated to just within the threshold.

        Most real queries have no match, while a rotated vector always has a worst-case one. Only the
        farthest member of each ball is eligible, so a dense cluster cannot dominate the sample.
        """
        rng = np.random.default_rng(0)
        cosine = min(self.threshold + _ROUNDING_TOLERANCE, 1)

        def sample(vectors: np.ndarray) -> np.ndarray:
            return rng.permutation(vectors)[: self.audit_size]

        def rotate_to_threshold(vectors: np.ndarray) -> np.ndarray:
            orthogonal = rng.standard_normal(vectors.shape)
            orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
            orthogonal /= np.maximum(
                np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
            )
            return _l2_normalize(
                cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
            )

        farthest_members = members.vectors[positions_within_runs(members.nodes) == 0]
        return [
            sample(queries),
            rotate_to_threshold(sample(graph.vectors)),
            rotate_to_threshold(sample(farthest_members)),
        ]

    def _true_matches(
        self, graph: HnswGraph, members: _NodeMembers, sample: np.ndarray
    ) -> np.ndarray:
        """Count each query's matches in each node's ball by brute force."""
        match_counts = (sample @ graph.vectors.T >= self.threshold).astype(np.int32)
        nodes, starts = np.unique(members.nodes, return_index=True)
        is_match = sample @ members.vectors.T >= self.threshold
        match_counts[:, nodes] += np.add.reduceat(
            is_match, starts, axis=1, dtype=np.int32
        )
        return match_counts

    def _audit(
        self,
        graph: HnswGraph,
        members: _NodeMembers,
        node_thresholds: np.ndarray,
        queries: np.ndarray,
    ) -> dict:
        """Double the beam width until every audit sample reaches ``min_recall``.

        A match counts as retrieved if its ball is. Ball-level recall must also meet the target, or
        the many matches in one dense cluster would mask misses elsewhere.
        """
        samples = self._audit_queries(graph, members, queries)
        ground_truths = [
            self._true_matches(graph, members, sample) for sample in samples
        ]

        def compute_recall(
            sample: np.ndarray, ground_truth: np.ndarray, beam_width: int
        ) -> float:
            if not ground_truth.any():
                return 1.0
            retrieved = np.concatenate(
                [
                    ground_truth[match]
                    for match in graph.within(sample, node_thresholds, beam_width)
                ]
            )
            return min(
                retrieved.sum() / ground_truth.sum(),
                np.count_nonzero(retrieved) / np.count_nonzero(ground_truth),
            )

        beam_width = _FIRST_BEAM
        while (
            worst_recall := min(
                map(compute_recall, samples, ground_truths, repeat(beam_width))
            )
        ) < self.min_recall:
            beam_width *= 2
        return {
            "beam": np.int32(beam_width),
            "audited": sum(map(np.sum, ground_truths)),
            "recall": worst_recall,
        }

    def search(self, index: list[np.ndarray], block: pa.Table) -> pa.Table:
        """Return one row of audit metrics and (query ball, candidate ball) pairs, minus self-pairs."""
        ids, node_thresholds, member_vectors, member_nodes, vectors, *layers = index
        graph = HnswGraph(vectors, layers)
        members = _NodeMembers(member_vectors, member_nodes)
        queries = pad_or_truncate(
            _l2_normalize(to_padded_matrix(block["vector"])), vectors.shape[1]
        )
        audit = self._audit(graph, members, node_thresholds, queries)

        query_balls, ball_indices = np.unique(
            to_numpy(block["ball"]), return_inverse=True
        )
        matches = graph.within(queries, node_thresholds, int(audit["beam"]))
        pair_keys = [
            np.unique(ball_indices[rows] * len(ids) + nodes) for rows, nodes in matches
        ]
        src, dst = np.divmod(np.unique(np.concatenate(pair_keys)), len(ids))
        pairs = pa.StructArray.from_arrays([query_balls[src], ids[dst]], ["a", "b"])
        pairs = pairs.filter(query_balls[src] != ids[dst])
        return pa.Table.from_pylist([audit]).append_column(
            "pairs", to_list_array(pairs, [len(pairs)])
        )

    def _links(self, left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        left_vectors = to_padded_matrix(left.field("vector"))
        right_vectors = to_padded_matrix(right.field("vector"))
        norm_products = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        cosines = (
            pad_or_truncate(left_vectors, right_vectors.shape[1])
            @ right_vectors.T
            / norm_products
        )
        ids_differ = to_numpy(left.field("vec_id"))[:, None] != to_numpy(
            right.field("vec_id")
        )
        return (cosines >= self.threshold) & ids_differ

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each chunk pair and yield every linked member with its ``links`` count there."""
        for batch in batches:
            results = [np.empty((4, 0), np.int64)]
            for a, b, is_same, left, right in zip(*batch.columns):
                is_link = self._links(left.values, right.values)
                sides = [(left, is_link.sum(axis=1)), (right, is_link.sum(axis=0))]
                for members, link_counts in sides[: 1 if is_same.as_py() else 2]:
                    ids = to_numpy(members.values.field("vec_id"))
                    columns = np.broadcast_arrays(
                        a.as_py(), b.as_py(), ids, link_counts
                    )
                    results.append(np.array(columns)[:, link_counts > 0])
            yield pa.record_batch(
                list(np.hstack(results)), ["a", "b", "vec_id", "links"]
            )


def _find_candidate_ball_pairs(
    indexed: DataFrame, retrieved_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct candidate ball pairs ``a``, ``b``, plus a self-pair per multi-member ball.

    Each side has its ``size``, its number of ``chunks`` and how many of those are ``inner``. Every
    member of one ball's inner chunks is guaranteed to match every member of the other's.
    """

    def centroid_dot_product(left: str, right: str) -> Column:
        terms = zip_with(
            f"{left}_centre", f"{right}_centre", lambda x, y: coalesce_zero(x * y)
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    self_pairs = indexed.filter("size > 1").selectExpr("ball AS a", "ball AS b")
    pairs = (
        retrieved_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .union(self_pairs)
        .distinct()
    )
    balls = indexed.filter("size > 0").selectExpr(
        "ball", "size", "radii", "coalesce(centre, vector)"
    )
    output_columns = []
    for side in ("a", "b"):
        size_col = f"{side}_size"
        radii_col = f"{side}_radii"
        pairs = lookup_join(
            pairs,
            balls.toDF(side, size_col, radii_col, f"{side}_centre"),
            side,
            "inner",
        )
        inner_count = size(
            F.filter(
                radii_col,
                lambda radius: 2 * radius + _ROUNDING_TOLERANCE <= col("slack"),
            )
        )
        output_columns += [
            side,
            size_col,
            size(radii_col).alias(f"{side}_chunks"),
            inner_count.alias(f"{side}_inner"),
        ]
    cosine = (
        centroid_dot_product("a", "b")
        / sqrt(centroid_dot_product("a", "a"))
        / sqrt(centroid_dot_product("b", "b"))
    )
    centroid_angle = acos(greatest(least(cosine, lit(1.0)), lit(-1.0)))
    return pairs.withColumn("slack", math.acos(threshold) - centroid_angle).select(
        output_columns
    )


def _count_inner_links(members: DataFrame, near: DataFrame) -> DataFrame:
    """Count the ``links`` between inner chunks for each ``vec_id``, without comparing vectors."""
    forward = near.selectExpr(
        "a", "a_inner", f"least(b_inner * {_CHUNK}, b_size) - int(a = b)"
    )
    reverse = near.filter("a != b").selectExpr(
        "b", "b_inner", f"least(a_inner * {_CHUNK}, a_size)"
    )
    links_per_chunk = (
        forward.union(reverse)
        .toDF("ball", "chunks", "links")
        .selectExpr("ball", "explode(sequence(0L, chunks - 1)) AS chunk", "links")
        .groupBy("ball", "chunk")
        .agg(F.sum("links").alias("links"))
    )
    return lookup_join(members, links_per_chunk, ["ball", "chunk"], "inner").select(
        "vec_id", "links"
    )


def _build_candidate_chunk_pairs(members: DataFrame, near: DataFrame) -> DataFrame:
    """Expand candidate ball pairs into chunk pairs with their members, skipping inner-inner pairs."""
    pairs = (
        near.selectExpr("*", "explode(sequence(0L, a_chunks - 1)) AS a_chunk")
        .selectExpr("*", "IF(a_chunk < a_inner, b_inner, 0L) AS b_first")
        .filter("b_first < b_chunks")
        .selectExpr(
            "a", "a_chunk", "b", "explode(sequence(b_first, b_chunks - 1)) AS b_chunk"
        )
        .filter("a < b OR a_chunk <= b_chunk")
    )
    chunks = members.groupBy("ball", "chunk").agg(
        collect_list(struct("vec_id", "vector"))
    )
    for side in ("a", "b"):
        join_keys = [side, f"{side}_chunk"]
        pairs = lookup_join(
            pairs, chunks.toDF(*join_keys, f"{side}_members"), join_keys, "inner"
        )
    is_same = "a = b AND a_chunk = b_chunk AS is_same"
    return pairs.selectExpr("a", "b", is_same, "a_members", "b_members")


def _linked(
    members: DataFrame, near: DataFrame, linker: _SimilarityLinker
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``vec_id`` with at least one link."""
    verified = materialize(
        _build_candidate_chunk_pairs(members, near)
        .mapInArrow(linker.verify, "a long, b long, vec_id long, links long")
        .groupBy("a", "b", "vec_id")
        .agg(F.sum("links").alias("links"))
    )
    inner_pairs = near.filter("a_inner > 0 AND b_inner > 0")
    links = verified.select("vec_id", "links").union(
        _count_inner_links(members, inner_pairs)
    )
    link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))

    edges = verified.select("a", "b").union(inner_pairs.select("a", "b"))
    components = connected_components(edges).toDF("ball", "component")
    assignments = lookup_join(
        link_counts.join(members.select("vec_id", "ball"), "vec_id"), components, "ball"
    )
    assignments = materialize(
        assignments.withColumn("component", coalesce("component", "ball"))
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    return lookup_join(assignments, component_ids, "component").select(
        "vec_id", "n_links", "component_id"
    )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    min_recall: float = 0.97,
    audit_size: int = 256,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> NearDuplicateResult:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked. Rows
    with a null id are not linked either; they are kept, with a null component. Shorter vectors are
    zero-padded. Rows with the same id are deduplicated to their minimum valid vector, and all get
    its result. Other columns are ignored, and empty input produces empty output.

    Args:
        min_recall: the fraction of true matches an audit must retrieve, searching in one direction.
        audit_size: the number of queries of each kind that an audit checks by brute force.
        shard_rows, block_rows: the approximate number of indexed vectors and queries per task.
    """
    if not (0 < threshold < 1 and min_recall <= 1):
        raise ValueError(
            "the threshold must lie between 0 and 1, and no recall exceeds 1"
        )
    linker = _SimilarityLinker(threshold, min_recall, audit_size)
    input_df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = (
        isnotnull("vec_id") & is_finite("vector") & exists("vector", lambda x: x != 0)
    )
    vectors = (
        input_df.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )

    row_count = input_df.count()
    num_shards = compute_shard_count(row_count, shard_rows)
    indexed = materialize(
        build_per_shard(vectors, num_shards, linker.build, _BUILD_RESULT_SCHEMA)
    )
    members = indexed.select("vec_id", "vector", "ball", "chunk")
    search_results = materialize(
        search_per_shard(
            indexed.filter("index IS NOT NULL"),
            range(num_shards),
            members.selectExpr("vec_id AS query_id", "vector", "ball"),
            math.ceil(row_count / block_rows),
            linker.search,
            _SEARCH_RESULT_SCHEMA,
        )
    )
    candidate_pairs = materialize(
        _find_candidate_ball_pairs(
            indexed, search_results.select(inline("pairs")), threshold
        )
    )

    component = coalesce("component_id", "vec_id")
    groups = lookup_join(
        input_df, _linked(members, candidate_pairs, linker), "vec_id"
    ).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
    return NearDuplicateResult(groups, search_results.drop("pairs"))
