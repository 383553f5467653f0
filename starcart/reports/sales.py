"""Revenue and payment reports over time, covering all order statuses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lag,
    lit,
    try_divide,
    when,
)

from starcart.functions.columns import sum_or_zero
from starcart.functions.times import truncate_to_month
from starcart.operators.joins import lookup_join
from starcart.operators.series import fill_gaps
from starcart.shop import CATEGORY, PURCHASED_AT, Shop

_MONTH = "purchase_month"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and growth for every month from the first to last purchase."""
    shop = Shop(spark, data_dir)
    order_totals = (
        shop.lines()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )
    sum_cols = ["line_count", "revenue", "freight"]
    monthly_totals = (
        shop.dated_orders()
        .join(order_totals, "order_id", "left")
        .groupBy(truncate_to_month(PURCHASED_AT).alias(_MONTH))
        .agg(
            count("*").alias("order_count"),
            *[sum_or_zero(name).alias(name) for name in sum_cols],
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    month_window = Window.orderBy(_MONTH)
    return fill_gaps(monthly_totals, _MONTH, "month").withColumns(
        {
            "running_revenue": F.sum("revenue").over(month_window),
            "ratio_to_previous": try_divide(
                "revenue", lag("revenue").over(month_window)
            ),
        }
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of line count, order count and revenue by month, customer state and category.

    The ``by_`` columns flag the grouped dimensions, distinguishing null values from subtotals.

    An order has one month and one state, so distinct order counts are additive across both, but it
    can span categories. Counting each order once per category and once overall gives all eight
    grouping sets from simple sums, without expanding every line eight times.
    """
    shop = Shop(spark, data_dir)
    categories = shop.products().select("product_id", col(CATEGORY).alias("category"))
    order_totals = (
        lookup_join(shop.lines(), categories, "product_id")
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            (grouping("category") == 0).alias("by_category"),
            count("*").alias("line_count"),
            lit(1).alias("order_count"),
            F.sum("price").alias("revenue"),
        )
    )
    sum_aggs = [
        sum_or_zero(name).alias(name)
        for name in ("line_count", "order_count", "revenue")
    ]
    category_cols = ["by_category", "category"]
    base_totals = (
        lookup_join(order_totals, shop.with_accounts(shop.orders()), "order_id")
        .groupBy(
            truncate_to_month(PURCHASED_AT).alias(_MONTH),
            "customer_state",
            *category_cols,
        )
        .agg(*sum_aggs)
    )
    grouping_sets = [[_MONTH, "customer_state"], [_MONTH], ["customer_state"], []]
    return (
        base_totals.groupingSets(
            [keys + category_cols for keys in grouping_sets],
            *grouping_sets[0],
            *category_cols,
        )
        .agg(
            (grouping(_MONTH) == 0).alias("by_month"),
            (grouping("customer_state") == 0).alias("by_state"),
            *sum_aggs,
        )
        .select(
            "by_month",
            "by_state",
            "by_category",
            _MONTH,
            "customer_state",
            "category",
            "line_count",
            "order_count",
            "revenue",
        )
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down payments by purchase month and payment type, including installment usage.

    Payments with no matching order or no purchase timestamp are grouped under a null month.
    """
    shop = Shop(spark, data_dir)
    installments = col("payment_installments")
    payment_stats = (
        lookup_join(shop.payments(), shop.orders(), "order_id")
        .groupBy(truncate_to_month(PURCHASED_AT).alias(_MONTH), "payment_type")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("payment_value").alias("paid_value"),
            count_if(installments > 1).alias("installment_payments"),
            avg(when(installments >= 1, installments)).alias("mean_installments"),
        )
    )
    month_total = F.sum("paid_value").over(Window.partitionBy(_MONTH))
    return payment_stats.select(
        _MONTH,
        "payment_type",
        "payment_count",
        "order_count",
        "paid_value",
        try_divide("paid_value", month_total).alias("month_share"),
        "installment_payments",
        "mean_installments",
    )
