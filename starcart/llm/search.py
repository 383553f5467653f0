"""Exact top-k inner product search, using one ball tree per shard.

Shards are searched in waves, each eight times the size of all previous waves combined. Each query's
current k-th score is passed to the next wave as a pruning bound. Shards return only better matches,
so a query produces a small multiple of ``k`` rows per wave instead of ``k`` per shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starcart.llm.arrays import to_numpy
from starcart.llm.ball_tree import BallTree, BallTreeSearch, build_tree
from starcart.llm.vectors import (
    build_per_shard,
    is_finite,
    to_padded_matrix,
    serialize_arrays,
    search_per_shard,
    compute_shard_count,
    pad_or_truncate,
)
from starcart.sources.scratch import materialize, materialize_counted

_WAVE_GROWTH = 8
_MAX_LONG = 2**63 - 1
_QUERY_KEY_COLUMNS = ["query_id", "variant"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantise components to ``floor(scale * x)`` as longs; return null unless all are finite."""
    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite(vector), quantized)


def _select_valid_vectors(df: DataFrame, id_column: str, dtype: str) -> DataFrame:
    vector = col("embedding").cast(f"array<{dtype}>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x**2)
    limit = float(_MAX_LONG) if dtype == "long" else math.inf
    valid_df = df.filter(isnotnull(id_column) & (squared_norm < limit))
    return valid_df.select(col(id_column).cast("long"), vector.alias("vector"))


def _search_query_block(
    tree: BallTree, block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    queries = pad_or_truncate(to_padded_matrix(block["vector"]), tree.points.shape[1])
    min_score = -_MAX_LONG if queries.dtype == np.int64 else -math.inf
    bounds = to_numpy(block["score"].fill_null(min_score)), to_numpy(
        block["vec_id"].fill_null(_MAX_LONG)
    )
    excluded_ids = to_numpy(block["query_id"]) if skip_own else None
    rows, ids, scores = BallTreeSearch(tree, queries, excluded_ids, bounds, k).found()
    query_keys = block.select(_QUERY_KEY_COLUMNS).take(rows)
    return query_keys.append_column("vec_id", [ids]).append_column("score", [scores])


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
    leaf_size: int = 128,
) -> DataFrame:
    """Find the top ``k`` candidates (``vec_id``) per ``query_id`` by ``embedding`` inner product.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. The
    score is an exact long if both inputs have integer embeddings, and a double otherwise.

    Rows with a null id or vector, a null or non-finite component, or an overflowing squared norm
    are dropped. Short vectors are zero-padded. Duplicate candidates are ranked separately. Queries
    are deduplicated, and an id with several distinct vectors gets one ranking per vector.
    Other columns are ignored. The result is empty if either input is empty.

    Args:
        skip_own: whether to exclude candidates with the same id as the query.
        shard_rows, block_rows: approximate number of candidates and queries per task.
        leaf_size: maximum number of points in a ball tree leaf.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    def build_index(shard: pa.Table) -> pa.Table:
        tree = build_tree(
            to_numpy(shard["vec_id"]), to_padded_matrix(shard["vector"]), leaf_size
        )
        return pa.table({"index": [serialize_arrays(*tree)]})

    num_shards = compute_shard_count(candidates.count(), shard_rows)
    valid_candidates = _select_valid_vectors(candidates, "vec_id", dtype)
    trees = materialize(
        build_per_shard(valid_candidates, num_shards, build_index, "index binary")
    )
    valid_queries, num_queries = materialize_counted(
        _select_valid_vectors(queries, "query_id", dtype)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )

    rank = row_number().over(
        Window.partitionBy(_QUERY_KEY_COLUMNS).orderBy(desc("score"), "vec_id")
    )
    null_bounds = {"vec_id": lit(None).cast("long"), "score": lit(None).cast(dtype)}
    queries_with_bounds = valid_queries.withColumns(null_bounds)
    top_matches = None
    wave = range(1)
    while wave:
        matches = search_per_shard(
            trees,
            wave,
            queries_with_bounds,
            math.ceil(num_queries / block_rows),
            lambda index, block: _search_query_block(
                BallTree(*index), block, k, skip_own
            ),
            f"query_id long, variant long, vec_id long, score {dtype}",
        )
        if top_matches is not None:
            matches = matches.unionByName(top_matches.drop("rank"))
        top_matches = materialize(
            matches.withColumn("rank", rank).filter(col("rank") <= k)
        )
        queries_with_bounds = valid_queries.join(
            top_matches.filter(col("rank") == k).drop("rank"),
            _QUERY_KEY_COLUMNS,
            "left",
        )
        wave = range(wave.stop, min(wave.stop * (_WAVE_GROWTH + 1), num_shards))
    return top_matches.select("query_id", "rank", "vec_id", "score")
