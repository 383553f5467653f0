"""Sharded vector search: build one index per shard and run blocks of queries against each index.

A task holds one shard and one query block, both of bounded size. Rows are hash-partitioned, so
large groups of identical vectors are spread across all shards without causing skew.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, lit, sequence

from starcart.llm.arrays import flatten_list_column
from starcart.llm.corpus import hash_group

# Minimum shard count, so indexes are built in parallel even for small tables.
_MIN_SHARDS = 4
_MAX_TASKS = 100_000


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""
    return forall(vector, lambda component: F.abs(component) < math.inf).eqNullSafe(
        True
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    values, lengths = flatten_list_column(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate rows to ``width``, preserving dot products with vectors of that width."""
    if matrix.shape[1] >= width:
        return matrix[:, :width]
    return np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary column value."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def deserialize_arrays(index: pa.Table) -> list[np.ndarray]:
    """Load the arrays written by ``serialize_arrays`` from a single-row table's ``index`` column."""
    return list(np.load(io.BytesIO(index["index"][0].as_py())).values())


def compute_shard_count(num_rows: int, rows_per_shard: int) -> int:
    """Return a shard count that gives each shard roughly ``rows_per_shard`` rows or fewer."""
    return max(math.ceil(num_rows / rows_per_shard), _MIN_SHARDS)


def _group_by_task(df: DataFrame, num_tasks: int):
    # These groups are small but compute-heavy, so Spark must not coalesce their partitions.
    return df.repartitionById(min(num_tasks, _MAX_TASKS), "task").groupBy("task")


def build_per_shard(
    vectors: DataFrame,
    num_shards: int,
    build: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``build`` to each shard's ``vec_id`` and ``vector``, and append a ``shard`` column."""

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        result = build(table.sort_by("vec_id"))
        return result.append_column("shard", pa.repeat(key[0], len(result)))

    sharded = vectors.withColumn("task", hash_group(num_shards, "vec_id", "vector"))
    return _group_by_task(sharded, num_shards).applyInArrow(
        build_shard, f"{schema}, shard int"
    )


def search_per_shard(
    indexes: DataFrame,
    shards: range,
    queries: DataFrame,
    num_blocks: int,
    search: Callable[[list[np.ndarray], pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search`` with the ``index`` of each of the ``shards`` and each block of queries.

    ``queries`` are hashed by ``query_id`` into ``num_blocks`` blocks, or more to use all cores.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(num_blocks, math.ceil(parallelism / len(shards)))
    first_task = (col("shard") - shards.start) * num_blocks
    index_replicas = indexes.filter(col("shard").between(shards[0], shards[-1])).select(
        explode(sequence(first_task, first_task + (num_blocks - 1))).alias("task"),
        "index",
    )
    num_tasks = len(shards) * num_blocks
    block_id = hash_group(num_blocks, lit("block"), "query_id")
    task_ids = sequence(block_id, lit(num_tasks - 1), lit(num_blocks))

    def search_block(index: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(index) and len(block)):
            return pa.table({})
        return search(deserialize_arrays(index), block.sort_by("query_id"))

    grouped_queries = _group_by_task(
        queries.withColumn("task", explode(task_ids)), num_tasks
    )
    return (
        _group_by_task(index_replicas, num_tasks)
        .cogroup(grouped_queries)
        .applyInArrow(search_block, schema)
    )
