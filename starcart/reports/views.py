"""Row-level views of the cleaned tables that require no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcart import tables
from starcart.functions.casts import not_null_flag
from starcart.operators.cleaning import drop_null_rows
from starcart.operators.joins import union_all
from starcart.shop import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, Shop


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer and seller addresses into a common schema."""
    shop = Shop(spark, data_dir)
    fields = ("id", "zip_code_prefix", "city", "state")
    return union_all(
        [
            shop.cleaned(spec).select(
                lit(role).alias("role"),
                *[col(f"{role}_{field}").alias(field) for field in fields],
            )
            for role, spec in (
                ("customer", tables.CUSTOMERS),
                ("seller", tables.SELLERS),
            )
        ]
    )


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows where all five timestamps are present and parseable."""
    orders = Shop(spark, data_dir).cleaned(tables.ORDERS)
    return drop_null_rows(orders, list(tables.ORDERS.typed_columns))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 0/1 milestone flags for each order row, which can be summed into funnel counts."""
    milestone_cols = {
        "is_approved": APPROVED_AT,
        "is_handed_over": SHIPPED_AT,
        "is_delivered": DELIVERED_AT,
    }
    flags = [
        not_null_flag(timestamp_col).alias(flag)
        for flag, timestamp_col in milestone_cols.items()
    ]
    return (
        Shop(spark, data_dir)
        .cleaned(tables.ORDERS)
        .select("order_id", "order_status", *flags)
    )
