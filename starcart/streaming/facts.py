"""Streaming updates to fact and dimension tables, with the same cleaning as the batch stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starcart import tables
from starcart.operators import star
from starcart.operators.cleaning import clean
from starcart.plans.order_changes import as_fact_changes, order_table
from starcart.shop import PURCHASED_AT
from starcart.sources import files, landed
from starcart.sources.keyed_table import KeyedTable
from starcart.streaming.sinks import Sink


def append_order_items(raw_lines: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Clean incoming order lines and append them to the order items fact table exactly once."""
    return [
        sink.append(star.FACT_ORDER_ITEMS.build(clean(raw_lines, tables.ORDER_ITEMS)))
    ]


def append_landed_orders(
    landed_files: DataFrame, sink: Sink, drops_dir: str | None = None
) -> list[StreamingQuery]:
    """Append records from landed order files to the orders fact table, with their ``file_path``.

    If a header is missing a column, the entire file is rejected and recorded, with the missing
    columns, in the table ``sink.beside("refused")``. Zero-byte files in ``drops_dir``, the stream's
    source directory, are recorded there too.
    """
    records = landed.read_records(landed_files, tables.ORDERS, complete_only=True)
    orders = star.FACT_ORDERS.with_flags(
        clean(records, tables.ORDERS.keeping_unknown_columns())
    )
    spark = landed_files.sparkSession
    reject_sink = sink.beside("refused")

    def record_rejected_files(batch_df: DataFrame, _: int) -> None:
        if drops_dir:
            batch_df = batch_df.unionByName(
                landed.read_empty_files(spark, drops_dir, tables.ORDERS.file_name)
            )
        rejected_df = landed.check_headers(batch_df).filter("NOT accepted")[
            "file_path", "missing_columns"
        ]
        if files.exists(spark, reject_sink.table_dir):
            existing_df = spark.read.schema(rejected_df.schema).parquet(
                reject_sink.table_dir
            )
            rejected_df = rejected_df.subtract(existing_df)
        rejected_df.write.parquet(reject_sink.table_dir, "append")

    order_files = landed.filter_table_files(landed_files, tables.ORDERS)
    return [
        sink.append(orders),
        reject_sink.for_each_batch(order_files, record_rejected_files),
    ]


def latest_purchase_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by ``track_last_order_dates``."""
    return KeyedTable(
        spark, folder, keys=["customer_id"], version=[star.LAST_ORDER_DATE]
    )


def track_last_order_dates(raw_orders: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Upsert the latest purchase date for each customer account.

    The table retains the maximum date per account, so the stream needs no state that grows with
    the number of accounts, and a late or replayed order never overwrites a newer date.
    """
    purchases = clean(raw_orders, tables.ORDERS).select(
        "customer_id", col(PURCHASED_AT).alias(star.LAST_ORDER_DATE)
    )
    return [sink.upsert(purchases, latest_purchase_table)]


def track_order_state(updates: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Upsert the latest state of each changed order. Read the result with ``order_table``.

    The stream is stateless: the table versions updates by event time, so a late or duplicate
    update neither overwrites a newer one nor restores a deleted order.
    """
    return [sink.upsert(as_fact_changes(updates), order_table)]
