"""Audits for duplicate keys and for hot keys that cause data skew."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    when,
)

from starcart import tables
from starcart.functions.columns import coalesce_zero, quoted, sum_or_zero
from starcart.operators.joins import union_all
from starcart.shop import Shop
from starcart.tables import TableSpec

# The join and grouping keys most likely to be skewed.
SKEW_PRONE_COLUMNS = (
    (tables.ORDER_ITEMS, "seller_id"),
    (tables.ORDER_ITEMS, "product_id"),
    (tables.ORDERS, "customer_id"),
    (tables.GEOLOCATION, "geolocation_zip_code_prefix"),
)


def audit_grain(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of exact and conflicting duplicates at the table's grain."""
    key_counts = (
        raw_df.groupBy(*map(quoted, raw_df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*spec.grain)
        .agg(F.sum("_copies").alias("rows"), count("*").alias("variants"))
    )
    has_key = concat(
        *spec.grain
    ).isNotNull()  # concat returns null if any key column is null
    row_count = when(has_key, col("rows"))
    variant_count = when(has_key, col("variants"))
    return key_counts.agg(
        lit(spec.name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(~has_key, col("rows"))).alias("null_key_rows"),
        count(row_count).alias("distinct_keys"),
        count_if(row_count > 1).alias("repeated_keys"),
        count_if(variant_count > 1).alias("conflicting_keys"),
        sum_or_zero(row_count - variant_count).alias("surplus_copies"),
        coalesce_zero(F.max(row_count)).alias("max_rows_per_key"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uniqueness at each table's intended grain, separating exact duplicates from conflicts.

    Raw strings are compared exactly.
    """
    raw_dfs = Shop(spark, data_dir).raw_tables(tables.SHOP_TABLES)
    return union_all(
        [audit_grain(raw_dfs[spec.name], spec) for spec in tables.SHOP_TABLES]
    )


def find_hot_keys(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return all values with a relative frequency of at least ``share``, and none below half that.

    A fixed-size frequent-items sketch finds them in one scan without shuffling the values. It is
    sized to keep the frequency error below a tenth of ``share``, and the reporting threshold is
    three quarters of ``share``.
    """
    top_k = math.ceil(2 / share)
    sketch = call_function("approx_top_k", col(column), lit(top_k), lit(20 * top_k))
    return (
        df.filter(col(column).isNotNull())
        .agg(count("*").alias("counted_rows"), sketch.alias("top"))
        .select("counted_rows", inline("top"))
        .filter(col("count") >= 0.75 * share * col("counted_rows"))
        .selectExpr("item AS key_value", "counted_rows", "count AS approx_rows")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys among sellers, products, customer accounts and zip prefixes."""
    shop = Shop(spark, data_dir)
    return union_all(
        [
            find_hot_keys(shop.raw(spec), column, share).select(
                lit(spec.name).alias("table_name"),
                lit(column).alias("column_name"),
                "*",
            )
            for spec, column in SKEW_PRONE_COLUMNS
        ]
    )
