"""Seller performance and payment allocation reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
)

from starcart.functions.casts import cast_text, to_cents
from starcart.functions.columns import coalesce_zero, sum_or_zero
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import add_window_columns
from starcart.shop import SHIPPED_AT, PURCHASED_AT, Shop, days_late, valid_score
from starcart.sources.scratch import materialize
from starcart.tables import ColumnType


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, lateness and review metrics per seller, counting each of their orders once.

    A carrier handover is late if it misses the earliest shipping deadline among that seller's
    lines in the order.
    """
    shop = Shop(spark, data_dir)
    shipments = (
        shop.lines()
        .filter(col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("price").alias("goods"),
            F.min(cast_text("shipping_limit_date", ColumnType.TIME)).alias("deadline"),
        )
    )
    review_scores = (
        shop.reviews().groupBy("order_id").agg(avg(valid_score()).alias("score"))
    )
    orders_with_scores = shop.orders().join(review_scores, "order_id", "full")
    return (
        lookup_join(shipments, orders_with_scores, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("goods").alias("revenue"),
            count("*").alias("order_count"),
            count_if(col(SHIPPED_AT) > col("deadline")).alias("late_handovers"),
            count_if(days_late() > 0).alias("late_deliveries"),
            avg("score").alias("mean_score"),
        )
    )


def seller_rolling_revenue(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each seller's revenue and exact distinct buyer count over a trailing window of days.

    To avoid collecting buyer sets, each purchase day emits a +1 delta for its buyer, and a -1 delta
    ``days`` later or at their next purchase, whichever is first. The distinct count is the running
    sum of these deltas. Every window partition has at most one row per calendar day.
    """
    shop = Shop(spark, data_dir)
    seller_lines = shop.lines().filter(col("seller_id").isNotNull())
    daily_purchases = (
        lookup_join(seller_lines, shop.dated_orders(), "order_id", "inner")
        .groupBy(
            "seller_id", "customer_id", unix_date(to_date(PURCHASED_AT)).alias("day")
        )
        .agg(F.sum(to_cents("price")).alias("cents"))
    )
    next_purchase_day = lead("day").over(
        Window.partitionBy("seller_id", "customer_id").orderBy("day")
    )
    buyer_delta = col("customer_id").isNotNull().cast("int")
    entry_event = struct("day", buyer_delta.alias("buyers"), "cents")
    exit_event = struct(
        col("exit").alias("day"),
        (-buyer_delta).alias("buyers"),
        lit(None).alias("cents"),
    )
    daily_totals = (
        daily_purchases.withColumn("exit", least(next_purchase_day, col("day") + days))
        .select("seller_id", inline(array(entry_event, exit_event)))
        .groupBy("seller_id", "day")
        .agg(F.sum("buyers").alias("buyers"), F.sum("cents").alias("day_cents"))
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    return daily_totals.select(
        "seller_id",
        date_from_unix_date("day").alias("purchase_date"),
        "day_cents",
        F.sum("day_cents")
        .over(seller_window.rangeBetween(1 - days, 0))
        .alias("window_cents"),
        F.sum("buyers").over(seller_window).alias("window_customers"),
    ).filter(col("day_cents").isNotNull())


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to sellers per order and payment type by the largest remainder method.

    Shares are proportional to each seller's line total, or equal if no total is positive. They are
    rounded down to the cent, and leftover cents go to the largest remainders, with ties broken by
    lowest seller ID. Payments for orders without lines are allocated to a null seller.
    """
    shop = Shop(spark, data_dir)
    payment_keys = ["order_id", "payment_type"]
    due_cents = F.sum(to_cents("price") + to_cents("freight_value")).alias("due_cents")
    seller_totals = materialize(
        shop.lines().groupBy("order_id", "seller_id").agg(due_cents)
    )
    order_totals = seller_totals.groupBy("order_id").agg(
        F.sum(greatest("due_cents", lit(0))).alias("owed"), count("*").alias("sellers")
    )
    payment_totals = (
        shop.payments()
        .groupBy(payment_keys)
        .agg(F.sum(to_cents("payment_value")).alias("paid"))
    )
    shares = materialize(
        lookup_join(
            seller_totals,
            payment_totals.join(order_totals, "order_id", "left"),
            "order_id",
            "right",
        )
        .withColumn("weights", expr("IF(owed > 0, owed, coalesce(sellers, 1))"))
        .withColumn("weight", expr("IF(owed > 0, greatest(due_cents, 0), 1)"))
        .withColumn("exact", col("paid").cast("decimal(38, 0)") * col("weight"))
        .withColumn("remainder", pmod("exact", "weights"))
        .selectExpr(
            *payment_keys,
            "seller_id",
            "due_cents",
            "paid",
            "(exact - remainder) div weights AS share",
            "-remainder AS shortfall",
            "1 AS one",
        )
    )
    window_sums = {"running": {"place": "one"}, "total": {"shared": "share"}}
    ranked = add_window_columns(
        shares, payment_keys, ["shortfall", "seller_id"], **window_sums
    )
    return ranked.select(
        *payment_keys,
        "seller_id",
        coalesce_zero("due_cents").alias("due_cents"),
        expr("share + int(place <= paid - shared) AS allocated_cents"),
    )
