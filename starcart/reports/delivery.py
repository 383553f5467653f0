"""Delivery time and open order backlog reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)

from starcart.operators.joins import lookup_join
from starcart.operators.quantiles import Quantile, exact_quantiles
from starcart.shop import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    Shop,
    days_late,
)
from starcart.sources.scratch import materialize

_STATE = "customer_state"
_NEVER_DELIVERED = ("canceled", "unavailable")


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quantiles of delivery time, and late order counts, per lane.

    A lane is a (seller state, customer state) pair. An order counts once per distinct lane among
    its lines.
    """
    shop = Shop(spark, data_dir)
    lane_keys = ["seller_state", _STATE]
    origins = (
        lookup_join(shop.lines(), shop.sellers(), "seller_id", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = materialize(
        lookup_join(
            origins, shop.with_accounts(shop.delivered_orders()), "order_id", "inner"
        )
        .dropna(subset=lane_keys)
        .select(*lane_keys, "delivery_days", (days_late() > 0).alias("is_late"))
    )
    lane_stats = deliveries.groupBy(*lane_keys).agg(
        count("*").alias("order_count"),
        avg("delivery_days").alias("mean_days"),
        count_if("is_late").alias("late_orders"),
    )
    quantiles = {
        "median_days": Quantile("delivery_days", 0.5),
        "p90_days": Quantile("delivery_days", 0.9),
    }
    return lane_stats.join(
        exact_quantiles(deliveries, lane_keys, quantiles), lane_keys
    ).select(*lane_keys, "order_count", "mean_days", *quantiles, "late_orders")


def approx_delivery_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per customer state in a single pass."""
    shop = Shop(spark, data_dir)
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "delivery_days", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        shop.with_accounts(shop.delivered_orders())
        .groupBy(_STATE)
        .agg(
            count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _build_open_order_intervals(
    shop: Shop, first_day: date, last_day: date
) -> DataFrame:
    """Count orders by state, purchase date and open and overdue intervals clipped to the period.

    An order is open during ``[opens, closes)`` and overdue during ``[overdue, closes)``.
    """
    open_date = greatest(to_date(PURCHASED_AT), lit(first_day))
    close_date = least(to_date(DELIVERED_AT), lit(last_day + timedelta(days=1)))
    overdue_date = when(
        col(ESTIMATED_DELIVERY).isNotNull(),
        greatest(open_date, to_date(ESTIMATED_DELIVERY) + 1),
    )
    deliverable_orders = shop.dated_orders().filter(
        col("order_status").isNull() | ~col("order_status").isin(*_NEVER_DELIVERED)
    )
    return (
        shop.with_accounts(deliverable_orders.filter(open_date < close_date))
        .groupBy(
            _STATE,
            to_date(PURCHASED_AT).alias("purchased"),
            open_date.alias("opens"),
            least(overdue_date, close_date).alias("overdue"),
            close_date.alias("closes"),
        )
        .agg(count("*").alias("orders"))
    )


def _find_oldest_open_purchases(intervals: DataFrame) -> DataFrame:
    """Return the oldest open order's purchase date for each state and day with a backlog.

    A purchase date becomes the oldest once all orders from earlier dates have closed.
    """
    state_window = Window.partitionBy(_STATE).orderBy("purchased")
    max_prior_close = F.max("closes").over(
        state_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(_STATE, "purchased", "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn("oldest_from", greatest("opens", max_prior_close))
        .filter(col("oldest_from") < col("closes"))
        .select(
            _STATE,
            "purchased",
            explode(sequence("oldest_from", col("closes") - 1)).alias("backlog_date"),
        )
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Report open and overdue order counts and the oldest order's age per day and customer state.

    To avoid exploding orders into one row per open day, each order emits a +1 delta when it opens
    or becomes overdue and a -1 delta on delivery. A running sum by date gives the counts.
    """
    intervals = materialize(
        _build_open_order_intervals(Shop(spark, data_dir), first_day, last_day)
    )

    def build_event(date_col: str, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            col(date_col).alias("backlog_date"),
            (col("orders") * open_delta).alias("opened"),
            (col("orders") * overdue_delta).alias("fell_overdue"),
        )

    events = array(
        build_event("opens", 1, 0),
        build_event("overdue", 0, 1),
        build_event("closes", -1, -1),
    )
    state_window = Window.partitionBy(_STATE).orderBy("backlog_date")
    return (
        intervals.select(_STATE, inline(events))
        .unionByName(_find_oldest_open_purchases(intervals), allowMissingColumns=True)
        .groupBy("backlog_date", _STATE)
        .agg(
            F.sum(F.sum("opened")).over(state_window).alias("open_orders"),
            F.sum(F.sum("fell_overdue")).over(state_window).alias("overdue_orders"),
            datediff("backlog_date", F.min("purchased")).alias("oldest_days"),
        )
        .filter(col("oldest_days").isNotNull())
    )
