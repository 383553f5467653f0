"""Audits of file drops, the incremental deliveries that arrive between full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exists,
    isnull,
    lit,
    nullif,
    sha2,
    to_json,
    unhex,
    when,
)

from starcart import tables
from starcart.operators.joins import lookup_join
from starcart.shop import Shop
from starcart.sources.landed import audit_drops, check_headers, read_records
from starcart.tables import TableSpec


def csv_scan(
    spark: SparkSession, data_dir: str, table: str = tables.REVIEWS.name
) -> DataFrame:
    """Read one table (reviews by default) from all file drops, preserving free-text fields.

    Each record includes its ``file_path``. Empty fields and columns missing from a file are null.
    """
    return read_records(
        Shop(spark, data_dir).landed_files(), tables.get_table_spec(table)
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files have the columns required for cleaning."""
    return check_headers(Shop(spark, data_dir).landed_files())


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the nine export files arrived in each drop and summarise their contents."""
    return audit_drops(Shop(spark, data_dir).landed_files())


def _add_row_digest(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the ``grain`` key and a ``digest`` hash of all values, to avoid shuffling full rows.

    Empty strings are treated as null, because CSV files cannot distinguish the two.
    """
    values = {name: nullif(name, lit("")) for name in spec.columns}
    return df.withColumns(
        {
            "grain": array(*[values[name] for name in spec.grain]),
            "digest": unhex(sha2(to_json(array(*values.values())), 256)),
        }
    )


def drop_changes(
    spark: SparkSession, data_dir: str, table: str = tables.ORDERS.name
) -> DataFrame:
    """Compare a table's landed files with the export and count each file's records by change type.

    A record is *keyless* if any grain column is null, *known* if the export has an identical raw
    row, *changed* if the export has its key only with different values, and *new* otherwise. A file
    with only known records need not be loaded. Files without records are omitted.
    """
    shop = Shop(spark, data_dir)
    spec = tables.get_table_spec(table)
    export_df = _add_row_digest(shop.raw(spec), spec)
    landed_df = _add_row_digest(read_records(shop.landed_files(), spec), spec)
    for join_key in ("grain", "digest"):
        lookup_df = export_df.select(
            join_key, lit(True).alias(f"has_{join_key}")
        ).distinct()
        landed_df = lookup_join(landed_df, lookup_df, join_key)
    change_type = (
        when(exists("grain", isnull), "keyless")
        .when(col("has_digest"), "known")
        .when(col("has_grain"), "changed")
        .otherwise("new")
    )
    labels = ("known", "changed", "new", "keyless")
    return landed_df.groupBy("file_path").agg(
        *[count_if(change_type == label).alias(f"{label}_records") for label in labels]
    )
