"""Running counts over the order change feed.

An update may be redelivered at any time and must be counted only once. Duplicates share their
timestamps, so updates are deduplicated into a daily log and a batch recounts only affected days.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starcart import tables
from starcart.functions.casts import is_malformed
from starcart.functions.times import truncate_to_hour
from starcart.sources.keyed_table import IS_DELETED, KeyedTable
from starcart.streaming.period_log import period_index
from starcart.streaming.sinks import Sink


def _start_count_upserts(
    updates: DataFrame,
    sink: Sink,
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> list[StreamingQuery]:
    update_log = sink.log("updates", updates)

    def upsert_counts(batch_df: DataFrame, batch_no: int) -> None:
        table.merge(aggregate(update_log.read(update_log.add(batch_df, batch_no))))

    return [sink.for_each_batch(updates, upsert_counts)]


def open_null_audit_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``audit_updates``."""
    return KeyedTable(spark, folder, keys=["received_date", "column_name"])


def audit_updates(updates: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Count null and malformed values per received date and column, ignoring deletes."""
    # Log only a flag per column: null if the value is null, otherwise whether it is malformed.
    malformed_flags = [
        when(isnotnull(name), is_malformed(name, column_type)).alias(name)
        for name, column_type in tables.ORDERS.columns.items()
    ]
    received_date = to_date("received_at").alias("received_date")
    flagged_df = updates.filter(~col(IS_DELETED)).select(
        "update_id", received_date, *malformed_flags, period_index(received_date)
    )

    def audit_columns(logged_df: DataFrame) -> DataFrame:
        columns = list(tables.ORDERS.columns)
        return (
            logged_df.unpivot("received_date", columns, "column_name", "is_unreadable")
            .groupBy("received_date", "column_name")
            .agg(
                count("*").alias("update_count"),
                count_if(isnull("is_unreadable")).alias("null_count"),
                count_if("is_unreadable").alias("unreadable_count"),
            )
        )

    return _start_count_upserts(
        flagged_df,
        sink,
        open_null_audit_table(updates.sparkSession, sink.table_dir),
        audit_columns,
    )


def open_hourly_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``count_hourly_status``."""
    return KeyedTable(spark, folder, keys=["hour_start", "order_status"])


def count_hourly_status(
    updates: DataFrame, sink: Sink, late_after: timedelta = timedelta(hours=24)
) -> list[StreamingQuery]:
    """Count on-time and late updates per order status and event-time hour.

    Deletes and null-key updates are ignored. An update corrects its hour's counts however late.
    """
    is_late = col("received_at") - col("changed_at") > lit(late_after)
    changes = updates.filter(~col(IS_DELETED) & col("order_id").isNotNull()).select(
        "update_id",
        truncate_to_hour("changed_at").alias("hour_start"),
        "order_status",
        is_late.alias("is_late"),
        period_index("changed_at"),
    )

    def count_updates(logged_df: DataFrame) -> DataFrame:
        return logged_df.groupBy("hour_start", "order_status").agg(
            count_if(~col("is_late")).alias("on_time_updates"),
            count_if("is_late").alias("late_updates"),
        )

    table = open_hourly_status_table(updates.sparkSession, sink.table_dir)
    return _start_count_upserts(changes, sink, table, count_updates)
