"""Anomaly detection for values that are valid but are outliers within the export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    sqrt,
    to_date,
    when,
)

from starcart import tables
from starcart.functions.columns import sum_or_zero
from starcart.operators.joins import lookup_join
from starcart.operators.quantiles import Quantile, exact_quantiles
from starcart.shop import PURCHASED_AT, Shop
from starcart.sources.scratch import materialize


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, weeks: int = 4, max_deviation: float = 4.0
) -> DataFrame:
    """Compare daily order volume with prior weeks to detect missing or duplicated days.

    A day exported twice has no extra distinct orders, so both ``row_count`` and ``order_count`` are
    checked. The baseline for each is its median on the same weekday over the previous ``weeks``
    weeks, so one anomaly does not distort the following week. ``deviation`` is whichever of the two
    deviations has the larger magnitude, in standard deviations of a Poisson count, and ``verdict``
    is ``low``, ``high`` or ``normal``. These are null unless most of those weekdays had orders. A
    day without orders is included if it has a baseline.
    """
    orders = (
        Shop(spark, data_dir).cleaned(tables.ORDERS).filter(isnotnull(PURCHASED_AT))
    )
    daily_counts = materialize(
        orders.groupBy(to_date(PURCHASED_AT).alias("day")).agg(
            count_distinct("order_id").alias("orders"), count("*").alias("rows")
        )
    )
    # Replicate each day's counts to the same weekday in the following weeks.
    lagged_counts = daily_counts.withColumn(
        "ago", explode(sequence(lit(0), lit(weeks)))
    )
    is_prior_week = col("ago") > 0

    def compute_baseline(metric: str) -> Column:
        median = F.median(when(is_prior_week, col(metric)))
        return when(count_if(is_prior_week) > weeks / 2, median).alias(
            f"expected_{metric}"
        )

    # Stabilise the variance: 2 * sqrt(Poisson count) has a standard deviation near 1 for any mean.
    order_zscore = 2 * (sqrt("order_count") - sqrt("expected_orders"))
    row_zscore = 2 * (sqrt("row_count") - sqrt("expected_rows"))
    deviation = when(F.abs(row_zscore) > F.abs(order_zscore), row_zscore).otherwise(
        order_zscore
    )
    verdict = (
        when(deviation < -max_deviation, "low")
        .when(deviation > max_deviation, "high")
        .when(deviation.isNotNull(), "normal")
    )
    return (
        lagged_counts.groupBy(date_add("day", 7 * col("ago")).alias("purchase_date"))
        .agg(
            sum_or_zero(when(~is_prior_week, col("orders"))).alias("order_count"),
            sum_or_zero(when(~is_prior_week, col("rows"))).alias("row_count"),
            compute_baseline("orders"),
            compute_baseline("rows"),
        )
        .filter(col("purchase_date") <= daily_counts.agg(F.max("day")).scalar())
        .filter("row_count > 0 OR expected_rows IS NOT NULL")
        .withColumns({"deviation": deviation, "verdict": verdict})
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """List order items priced more than ``factor`` times above or below their product's median.

    The median is exact and computed over the product's positive prices, so a zero or negative price
    is always reported, unless the product has no positive price to compare against.
    """
    order_items = materialize(
        Shop(spark, data_dir)
        .lines()
        .select("order_id", "order_item_id", "product_id", "price")
        .dropna(subset=["product_id", "price"])
    )
    price = col("price")
    median = col("median_price")
    medians = exact_quantiles(
        order_items.filter(price > 0),
        ["product_id"],
        {"median_price": Quantile("price", 0.5)},
    )
    return (
        lookup_join(order_items, medians, "product_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*order_items.columns, median)
    )
