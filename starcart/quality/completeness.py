"""Volume and completeness audits of the raw export, before type casting.

All rows are counted, including duplicates and rows with null keys. Only true nulls count as
missing: blank strings and placeholders such as ``n/a`` are treated as values here and are reported
by ``starcart.quality.typing_loss``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starcart.functions.columns import quoted
from starcart.operators import star
from starcart.operators.joins import union_all
from starcart.operators.per_column import measure_columns, null_count
from starcart.shop import Shop
from starcart.sources.scratch import materialize_observed

log = logging.getLogger(__name__)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export table."""
    return union_all(
        [
            df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in Shop(spark, data_dir).raw_tables().items()
        ]
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh and report the schema and row count of each layer's tables."""
    raw_dfs = Shop(spark, data_dir).raw_tables()
    processed_dfs = star.build_processed(raw_dfs)
    layers = {
        "raw": raw_dfs,
        "processed": processed_dfs,
        "output": star.build_star(processed_dfs),
    }
    return union_all(
        [
            measure_columns(dfs).select(lit(layer).alias("layer"), "*")
            for layer, dfs in layers.items()
        ]
    )


def _count_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_columns(Shop(spark, data_dir).raw_tables(), null_count=null_count)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns that contain nulls, with the total null count for the export.

    The total is also logged, because an export without nulls produces an empty result.
    """
    counts, metrics = materialize_observed(
        _count_nulls(spark, data_dir), total=F.sum("null_count")
    )
    total_nulls = metrics["total"]
    log.info("the export holds %d null values", total_nulls)
    return counts.filter(col("null_count") > 0).select(
        "table_name",
        "column_name",
        "data_type",
        "null_count",
        "row_count",
        lit(total_nulls).cast("bigint").alias("total_nulls"),
    )


def null_audit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the export's total null count, even if it is zero."""
    total_nulls = F.sum("null_count")
    counts = _count_nulls(spark, data_dir)
    return counts.agg(
        total_nulls.alias("total_nulls"), (total_nulls > 0).alias("has_nulls")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column in one scan that shuffles only HLL sketches."""

    def value_count(name: str, _: str) -> str:
        return f"count({quoted(name)})"

    def approx_distinct(name: str, _: str) -> str:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        column = quoted(name)
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        )
        return f"least(hll_sketch_estimate({sketch}), count({column}))"

    dfs = Shop(spark, data_dir).raw_tables()
    return measure_columns(
        dfs, value_count=value_count, approx_distinct=approx_distinct
    ).select("table_name", "column_name", "value_count", "approx_distinct")
