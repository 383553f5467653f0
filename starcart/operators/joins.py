"""Skew-tolerant joins and other helpers for combining DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, StructType

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    Spark broadcasts ``lookup_df`` if its measured size is small, and otherwise splits skewed
    partitions across tasks. However, this skew join optimisation requires the join to read directly
    from two shuffles whose partitioning no other operator depends on. That excludes the common case
    here, where ``lookup_df`` was just grouped by the join key or the result is grouped by it next.
    Adding the key's hash to the join keys forces dedicated shuffles, so the split is always possible.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup_df.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *join_keys], how)
        .drop(_KEY_HASH)
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], *, keep: bool = True
) -> DataFrame:
    """Keep or drop rows whose key occurs in ``keys_df``, using a null-safe semi or anti join."""
    join_key = struct(*on).alias("_key")
    how = "left_semi" if keep else "left_anti"
    return lookup_join(
        df.select("*", join_key), keys_df.select(join_key).distinct(), "_key", how
    ).drop("_key")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    result, *other_dfs = dfs
    for df in other_dfs:
        result = result.unionByName(df)
    return result


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. ``createDataFrame`` would start Python workers."""
    row_type = StructType.fromDDL(schema)
    values = array(*[struct(*map(lit, row)).cast(row_type) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(ArrayType(row_type)))
    )
