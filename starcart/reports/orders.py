"""Order and order line reports whose joins neither drop nor duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from starcart.functions.casts import not_null_flag
from starcart.functions.columns import coalesce_zero
from starcart.functions.times import elapsed_days, truncate_to_month
from starcart.operators.joins import lookup_join
from starcart.shop import (
    APPROVED_AT,
    CATEGORY,
    DELIVERED_AT,
    SHIPPED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    Shop,
    valid_score,
)
from starcart.sources.layers import replace_parquet
from starcart.sources.scratch import scratch_path


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with aggregates of its lines, payments and reviews.

    Each table is aggregated by order before the join, which prevents fan-out and lets the join
    reuse the partitioning of the aggregates.
    """
    shop = Shop(spark, data_dir)
    line_totals = (
        shop.lines()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("seller_id").alias("seller_count"),
            F.sum("price").alias("goods_value"),
            F.sum("freight_value").alias("freight_value"),
        )
    )
    payment_totals = (
        shop.payments()
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            F.sum("payment_value").alias("paid_value"),
        )
    )
    review_stats = (
        shop.reviews()
        .groupBy("order_id")
        .agg(count("*").alias("review_count"), avg(valid_score()).alias("mean_score"))
    )
    count_cols = ["line_count", "seller_count", "payment_count", "review_count"]
    return (
        shop.orders()
        .select("order_id", "customer_id", "order_status", PURCHASED_AT)
        .join(line_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .withColumns({name: coalesce_zero(name) for name in count_cols})
    )


def order_lines_wide(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write order lines denormalized with order, customer, product and seller data for reporting.

    Lookup columns are null where the join key is null or unmatched.
    """
    shop = Shop(spark, data_dir)
    orders = shop.with_accounts(shop.orders()).withColumn(
        "is_delivered", not_null_flag(DELIVERED_AT)
    )
    lines = lookup_join(shop.lines(), shop.sellers(), "seller_id")
    lines = lookup_join(
        lines, lookup_join(shop.products(), shop.translations(), CATEGORY), "product_id"
    )
    denormalized_lines = lookup_join(lines, orders, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_status",
        PURCHASED_AT,
        "is_delivered",
        CUSTOMER_UNIQUE_ID,
        "customer_state",
        CATEGORY,
        "product_weight_g",
        "product_category_name_english",
        "seller_state",
    )
    return replace_parquet(
        denormalized_lines, table_dir or scratch_path(spark, "order_lines_wide")
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each funnel stage's order count and mean duration in days per purchase month.

    A stage is reached if its timestamp is set, regardless of order status. Duration is measured
    from the previous stage, and is excluded if that stage's timestamp is null or later.
    """
    milestone_cols = {
        "approved": APPROVED_AT,
        "handed_over": SHIPPED_AT,
        "delivered": DELIVERED_AT,
    }
    stage_bounds = {
        "approval": (PURCHASED_AT, APPROVED_AT),
        "handover": (APPROVED_AT, SHIPPED_AT),
        "transit": (SHIPPED_AT, DELIVERED_AT),
    }
    counts = [
        count(timestamp_col).alias(f"{stage}_orders")
        for stage, timestamp_col in milestone_cols.items()
    ]
    durations = [
        avg(when(col(end) >= col(start), elapsed_days(start, end))).alias(
            f"{stage}_days"
        )
        for stage, (start, end) in stage_bounds.items()
    ]
    return (
        Shop(spark, data_dir)
        .dated_orders()
        .groupBy(truncate_to_month(PURCHASED_AT).alias("purchase_month"))
        .agg(count("*").alias("order_count"), *counts, *durations)
    )
