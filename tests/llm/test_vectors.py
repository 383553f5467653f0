"""Tests for top-k search and near-duplicate vector detection against brute-force comparison."""

from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from starcart.llm import embedding_dedup, queries
from starcart.llm.ball_tree import BallTreeSearch, build_tree
from starcart.llm.embedding_dedup import find_near_duplicates
from starcart.llm.hnsw import build_graph
from starcart.llm.search import top_k
from starcart.llm.vectors import deserialize_arrays
from starcart.sql import expected_sql
from tests.llm.support import find_connected_components, table, write_corpus
from tests.support import assert_rows, make_df

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, -inf]]


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_nearest_vectors_matches_reference_sql_with_ties_and_invalid_vectors(
    spark, tmp_path
):
    quantized = (np.random.default_rng(0).integers(-2, 3, (900, 4)) / 50).tolist()
    rows = [(i - 40, vector, None) for i, vector in enumerate(quantized)]
    rows += [(1000 + 20 * i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )

    actual = queries.nearest_vectors(spark, corpus_dir)

    assert_rows(
        actual, connection.sql(expected_sql(queries.nearest_vectors)).fetchall()
    )


@pytest.mark.parametrize(("kind", "scale"), [("long", 10**9), ("double", 1.0)])
def test_top_k_is_exact_across_multiple_shards_and_rounds(spark, kind, scale):
    points = (
        (np.random.default_rng(0).uniform(-1, 1, (600, 3)) * scale)
        .astype(kind)
        .tolist()
    )
    expected = []
    for query_id in range(0, 600, 15):
        scores = [
            sum(a * b for a, b in zip(points[query_id], point)) for point in points
        ]
        top_ids = sorted(range(600), key=lambda vec_id: -scores[vec_id])[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    candidates = make_df(
        spark, enumerate(points), f"vec_id long, embedding array<{kind}>"
    )
    queries_df = candidates.filter("vec_id % 15 = 0").toDF("query_id", "embedding")

    actual = top_k(
        queries_df,
        candidates,
        5,
        skip_own=False,
        shard_rows=50,
        block_rows=16,
        leaf_size=4,
    )

    assert_rows(actual, expected)


def test_ball_tree_prunes_and_initial_score_bound_reduces_comparisons():
    points = np.random.default_rng(0).standard_normal((20_000, 3))
    tree = build_tree(np.arange(len(points)), points, 32)
    query_vectors = points[:50]
    score_bounds = np.sort(query_vectors @ points.T)[:, -10] - 1e-9

    unbounded = BallTreeSearch(
        tree, query_vectors, None, (score_bounds - inf, np.zeros(50, int)), 10
    )
    bounded = BallTreeSearch(
        tree, query_vectors, None, (score_bounds, np.zeros(50, int)), 10
    )

    assert (
        bounded.compared < unbounded.compared < 0.1 * len(query_vectors) * len(points)
    )
    assert (bounded.found()[1] == unbounded.found()[1]).all()


def test_top_k_handles_short_duplicate_and_overflowing_vectors(spark):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    candidates = table(spark, "embeddings", rows)
    overflow_df = make_df(
        spark, [(1, [1]), (2, [2**32])], "vec_id long, embedding array<long>"
    )

    queries_df = candidates.filter("vec_id = 1").withColumnRenamed("vec_id", "query_id")
    actual = top_k(queries_df, candidates, 9)

    assert_rows(actual, [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)])
    assert_rows(
        top_k(
            overflow_df.toDF("query_id", "embedding"), overflow_df, 9, skip_own=False
        ),
        [(1, 1, 1, 1)],
    )


def test_hnsw_nearest_and_range_searches_have_high_recall_with_narrow_beam():
    rng = np.random.default_rng(0)
    vectors = units(rng.standard_normal((3000, 32))).astype(np.float32)
    graph, _, node_ids = build_graph(vectors, merge_at=0.99)
    query_vectors = units(vectors[:300] + 0.05 * rng.standard_normal((300, 32))).astype(
        np.float32
    )

    n_matches = sum(
        len(rows) for rows, _ in graph.within(query_vectors[:9], np.full(3000, 0.2), 16)
    )

    assert len(graph.layers) == 3
    assert (graph.descend(query_vectors, 16)[0][:, 0] == node_ids[:300]).mean() >= 0.95
    assert n_matches >= 0.99 * (query_vectors[:9] @ vectors.T >= 0.2).sum() > 9 * 300


def test_link_counts_and_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_FIRST_BEAM", 1)
    monkeypatch.setattr(embedding_dedup, "_CHUNK", 32)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((700, 24))
    cluster_specs = [(300, 0.05), (60, 0.33), (40, 0.0), *[(2, 0.3)] * 30]
    clusters = [
        rng.normal(base[n], noise, (size, 24))
        for n, (size, noise) in enumerate(cluster_specs)
    ]
    arc = [
        7 * (np.cos(angle) * base[-1] + np.sin(angle) * base[-2])
        for angle in np.r_[0:2.4:0.3]
    ]
    vectors = (
        rng.permutation(np.vstack([base, *clusters, arc]))
        .astype(np.float32)
        .astype(float)
    )
    adjacency = (units(vectors) @ units(vectors).T >= 0.9).tolist()
    groups = find_connected_components(
        range(len(vectors)), lambda a, b: adjacency[a][b]
    )

    embeddings = table(spark, "embeddings", enumerate(vectors.tolist()))
    actual = find_near_duplicates(embeddings, min_recall=1)

    expected = [
        (vec_id, sum(adjacency[vec_id]) - 1, min(g), vec_id == min(g))
        for vec_id, g in groups.items()
    ]
    assert_rows(actual.groups, expected)
    assert all(
        row.beam > 1 and row.audited and row.recall == 1
        for row in actual.audits.collect()
    )


def test_finds_links_between_merged_vectors_despite_closer_nodes():
    rng, vectors = np.random.default_rng(0), []
    # Two balls linked only by boundary members, surrounded by many close but non-matching vectors.
    for _ in range(4):
        plane = np.linalg.qr(rng.standard_normal((128, 2)))[0].T
        angles = np.radians([-36, -12, 12, 36])
        arc = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane
        noise = rng.standard_normal((100, 128))
        distractors = 0.85 * plane[0] + 0.53 * units(noise - noise @ plane.T @ plane)
        vectors += [*np.repeat(arc, [40, 1, 1, 40], axis=0), *distractors]
    vectors = units(np.array(vectors))
    linker = embedding_dedup._SimilarityLinker(0.9, 0.97, 256)
    index_table = linker.build(
        pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    )
    ball_ids = index_table.sort_by("vec_id")["ball"].to_numpy()
    links = ball_ids[np.argwhere(vectors @ vectors.T >= 0.9)]
    expected = {frozenset((a, b)) for a, b in links if a != b}

    (actual,) = linker.search(deserialize_arrays(index_table), index_table).to_pylist()

    assert expected and expected <= {
        frozenset(pair.values()) for pair in actual["pairs"]
    }


def test_recall_audit_counts_matches_with_merged_vectors():
    cluster = np.random.default_rng(0).normal(1, 0.01, (50, 16))
    linker = embedding_dedup._SimilarityLinker(0.9, 0.97, 256)
    index_table = linker.build(
        pa.table({"vec_id": range(50), "vector": cluster.tolist()})
    )

    (actual,) = linker.search(deserialize_arrays(index_table), index_table).to_pylist()

    assert actual["audited"] >= 50 * 50 and actual["recall"] == 1


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup._SimilarityLinker, "_links", None)
    cluster_df = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(9, 9, id % 7 / 9) AS embedding"
    )

    groups = find_near_duplicates(cluster_df).groups

    assert_rows(
        groups.groupBy("n_links", "component_id").count(), [(59_999, 0, 60_000)]
    )


def test_returns_one_row_per_edge_case_vector(spark):
    isolated = list(enumerate([*INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0], [-1.0]]))
    linked = [
        *[(20, [1.0, 0.0])] * 2,
        (20, None),
        (21, [3e38]),
        (22, [1e-40, 0.0, 1e-42]),
    ]

    actual = find_near_duplicates(
        table(spark, "embeddings", [*isolated, *linked, (None, [1.0, 0.0])])
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in isolated]
    expected += [(vec_id, 2, 20, vec_id == 20) for vec_id, _ in linked]
    assert_rows(actual.groups, [*expected, (None, 0, None, True)])


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.embedding_groups])
def test_empty_embeddings_table_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
