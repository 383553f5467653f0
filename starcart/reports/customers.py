"""Reports on unique customers, each of whom may have several accounts.

Orders of any status are included if they have a purchase timestamp and a unique customer ID.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    months_between,
    struct,
    to_date,
    when,
    xxhash64,
)

from starcart.functions.casts import to_cents
from starcart.functions.columns import sum_or_zero
from starcart.functions.times import calendar_days, truncate_to_month
from starcart.operators.ordered import add_window_columns
from starcart.shop import EXPORT_DATE, CUSTOMER_UNIQUE_ID, PURCHASED_AT, Shop
from starcart.sources.layers import replace_parquet
from starcart.sources.scratch import materialize, scratch_path

_NUM_SCORE_LEVELS = 5
# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_rfm_metrics(shop: Shop, as_of: date) -> DataFrame:
    """Compute days since the last purchase, order count and cents paid for each customer."""
    order_payments = (
        shop.payments()
        .groupBy("order_id")
        .agg(F.sum(to_cents("payment_value")).alias("cents"))
    )
    return (
        shop.with_persons(shop.dated_orders().join(order_payments, "order_id", "left"))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            calendar_days(F.max(PURCHASED_AT), lit(as_of)).alias("recency_days"),
            count("*").alias("order_count"),
            sum_or_zero("cents").alias("paid_cents"),
        )
    )


def _compute_score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list[int]]:
    """Return each metric's quintile thresholds, which a customer must exceed to score 2 to 5."""
    value_counts = (
        customers.select(
            *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .agg(count("*").alias("persons"))
    )
    cumulative_counts = add_window_columns(
        value_counts,
        ["name"],
        ["merit"],
        running={"no_better": "persons"},
        total={"all": "persons"},
    )
    thresholds = [
        F.min(
            when(
                col("no_better") * _NUM_SCORE_LEVELS >= col("all") * level, col("merit")
            )
        )
        for level in range(1, _NUM_SCORE_LEVELS)
    ]
    return dict(cumulative_counts.groupBy("name").agg(array(*thresholds)).collect())


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of full quintiles of customers who rank strictly lower, so ties
    get the same score.
    """
    customers = materialize(compute_rfm_metrics(Shop(spark, data_dir), as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("paid_cents"),
    }
    thresholds = _compute_score_thresholds(customers, metrics)
    return customers.withColumns(
        {
            name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    shop = Shop(spark, data_dir)
    monthly_activity = (
        shop.with_persons(shop.dated_orders())
        .select(CUSTOMER_UNIQUE_ID, truncate_to_month(PURCHASED_AT).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_persons"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_persons") / col("cohort_size"))
    )


def last_order_per_person(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE, lapse_days: int = 180
) -> DataFrame:
    """Return each customer's latest order and gaps between purchases, flagging lapsed customers."""
    shop = Shop(spark, data_dir)
    orders = materialize(
        shop.with_persons(shop.dated_orders()).select(
            CUSTOMER_UNIQUE_ID, "customer_id", "order_id", PURCHASED_AT
        )
    )
    account_counts = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        count_distinct("customer_id").alias("account_count")
    )

    # Pre-aggregate by customer and date so window partitions stay small, even for large resellers.
    previous_order_date = lag("day").over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("day")
    )
    daily_orders = (
        orders.groupBy(CUSTOMER_UNIQUE_ID, to_date(PURCHASED_AT).alias("day"))
        .agg(
            count("*").alias("orders"),
            F.min(PURCHASED_AT).alias("first"),
            F.max(struct(PURCHASED_AT, "order_id")).alias("last"),
        )
        .withColumn("gap", datediff("day", previous_order_date))
    )
    same_day_gap = when(col("orders") > 1, 0)
    purchase_stats = daily_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.sum("orders").alias("order_count"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last"),
        max_by(coalesce(same_day_gap, "gap"), "day").alias("last_gap_days"),
        F.max(coalesce("gap", same_day_gap)).alias("longest_gap_days"),
    )
    last_purchase = col("last")[PURCHASED_AT]
    return purchase_stats.join(account_counts, CUSTOMER_UNIQUE_ID).select(
        CUSTOMER_UNIQUE_ID,
        "order_count",
        "account_count",
        "first_order_date",
        last_purchase.alias("last_order_date"),
        col("last.order_id").alias("last_order_id"),
        "last_gap_days",
        "longest_gap_days",
        (calendar_days(last_purchase, lit(as_of)) > lapse_days).alias("is_lapsed"),
    )


def build_buyer_sketches(shop: Shop) -> DataFrame:
    """Compute order counts and HyperLogLog buyer sketches per customer state and purchase month."""
    return (
        shop.with_persons(shop.dated_orders())
        .filter(col("customer_state").isNotNull())
        .groupBy(
            "customer_state", truncate_to_month(PURCHASED_AT).alias("purchase_month")
        )
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(xxhash64(CUSTOMER_UNIQUE_ID), _SKETCH_BITS).alias("buyers"),
        )
    )


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches over a cube of state and month. Null marks a rolled-up dimension."""
    return sketches.cube("customer_state", "purchase_month").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def approx_buyers(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per state and month, then estimate all distinct counts from them."""
    sketches = build_buyer_sketches(Shop(spark, data_dir))
    return merge_buyer_sketches(
        replace_parquet(sketches, table_dir or scratch_path(spark, "buyers"))
    )
