"""The order fact table, partitioned by purchase month so individual months can be backfilled."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, lit, to_date

from starcart import tables
from starcart.shop import PURCHASED_AT
from starcart.sources import files

MONTH = "purchase_month"
UNKNOWN_MONTH = "unknown"

_FACT_SCHEMA = ", ".join(
    [
        f"{name} {column_type.data_type}"
        for name, column_type in tables.ORDERS.columns.items()
    ]
    + ["is_delivered int", "load_no int", f"{MONTH} string"]
)


def _add_load_columns(df: DataFrame, load_no: int) -> DataFrame:
    year_and_month = left(to_date(PURCHASED_AT).cast("string"), lit(len("YYYY-MM")))
    return df.withColumns(
        {"load_no": lit(load_no), MONTH: coalesce(year_and_month, lit(UNKNOWN_MONTH))}
    )


def _write_partitioned(df: DataFrame, path: str) -> None:
    # Rebalance to write a few large files per month and split months too large for one task.
    df.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)


def write_by_month(df: DataFrame, table_dir: str, load_no: int = 1) -> None:
    """Overwrite the whole table with the order fact rows in ``df``, tagged with ``load_no``."""
    with files.staged(df.sparkSession, table_dir) as staging:
        _write_partitioned(_add_load_columns(df, load_no), staging)


def reload_months(
    df: DataFrame, table_dir: str, months: Collection[str], load_no: int
) -> None:
    """Overwrite the given month partitions (``YYYY-MM`` or ``unknown``) with their rows in ``df``.

    Other partitions are not touched. A requested month with no rows in ``df`` is cleared, which
    Spark's dynamic partition overwrite would not do.
    """
    for month in months:
        if not re.fullmatch(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNKNOWN_MONTH}", month):
            raise ValueError(f"{month!r} is not a month")
    spark = df.sparkSession
    with files.temporary_folder(spark, files.parent(table_dir)) as temp_dir:
        staging = files.join(temp_dir, "draft")
        _write_partitioned(
            _add_load_columns(df, load_no).filter(col(MONTH).isin(*months)), staging
        )
        for partition in {f"{MONTH}={month}" for month in months}:
            if files.exists(spark, files.join(staging, partition)):
                files.swap_in(
                    spark,
                    files.join(staging, partition),
                    files.join(table_dir, partition),
                )
            else:
                files.archive(spark, files.join(table_dir, partition))


def read_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the partitioned table. Filtering on ``purchase_month`` enables partition pruning."""
    return spark.read.schema(_FACT_SCHEMA).parquet(table_dir)


def summarise_partitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the load number, row count and delivered row count of each month partition."""
    return (
        read_by_month(spark, table_dir)
        .groupBy(MONTH, "load_no")
        .agg(
            count("*").alias("row_count"), F.sum("is_delivered").alias("delivered_rows")
        )
    )
