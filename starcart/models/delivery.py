"""Predict an order's delivery time and late-delivery probability at purchase time.

The models train on orders delivered before a cutoff and score those purchased on or after it,
reporting predictions alongside actuals. Features use only what is known at purchase time: the
distance from the farthest seller, the slowest seller's historical handling time, the seller count,
the maximum product weight, historical transit time to the customer's state, the purchase month
and the promised date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    to_date,
    when,
)

from starcart.functions.casts import not_null_flag
from starcart.functions.columns import coalesce_zero
from starcart.functions.times import calendar_days, elapsed_days
from starcart.geo.distances import geocode_sellers_and_accounts, shipping_km
from starcart.models import CUTOFF
from starcart.models.linear import fit_logistic, fit_ridge
from starcart.operators.joins import lookup_join
from starcart.shop import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    Shop,
    days_late,
)
from starcart.sources.scratch import materialize, materialize_observed

# Smoothing for the seller and state target encodings: the weight of the global mean, in orders.
_PRIOR_ORDERS = 1.0


def _build_shipments(shop: Shop) -> DataFrame:
    """Return the maximum product weight per order and seller."""
    lines = lookup_join(shop.lines(), shop.products(), "product_id")
    return lines.groupBy("order_id", "seller_id").agg(
        F.max("product_weight_g").alias("weight_g")
    )


def _build_delivery_outcomes(shop: Shop, cutoff: date) -> DataFrame:
    """Return delivered shipments with outcomes and, before ``cutoff``, target-encoding inputs.

    These inputs are the log-transformed handling days, transit days and distance.
    """
    sellers, accounts = geocode_sellers_and_accounts(shop)
    orders = shop.delivered_orders().join(_build_shipments(shop), "order_id", "left")
    is_training = to_date(DELIVERED_AT) < cutoff
    is_valid_history = is_training & col(SHIPPED_AT).between(
        col(PURCHASED_AT), col(DELIVERED_AT)
    )
    targets = {
        "handling": elapsed_days(PURCHASED_AT, SHIPPED_AT),
        "transit": elapsed_days(SHIPPED_AT, DELIVERED_AT),
        "way": shipping_km() / 1000,
    }
    return lookup_join(
        lookup_join(orders, sellers, "seller_id"), accounts, "customer_id"
    ).select(
        "order_id",
        "seller_id",
        "customer_state",
        "weight_g",
        shipping_km().alias("distance_km"),
        F.month(PURCHASED_AT).alias("month"),
        calendar_days(PURCHASED_AT, ESTIMATED_DELIVERY).alias("promised_days"),
        col("delivery_days").alias("actual_days"),
        (days_late() > 0).cast("int").alias("is_late"),
        is_training.alias("is_training"),
        (to_date(PURCHASED_AT) >= cutoff).alias("is_scored"),
        *[
            when(is_valid_history, log1p(value)).alias(name)
            for name, value in targets.items()
        ],
    )


def _add_target_encoding(df: DataFrame, key: str, *target_cols: str) -> DataFrame:
    """Replace ``key`` and each target column with ``usual_<name>``, its smoothed mean for that key.

    The encoding is leave-one-out: as for a new order, a row's own value is excluded from its mean.
    """
    df, global_means = materialize_observed(
        df, **{name: coalesce_zero(avg(name)) for name in target_cols}
    )
    key_stats = df.groupBy(key).agg(
        *[F.sum(name).alias(f"sum_{name}") for name in target_cols],
        *[F.count(name).alias(f"count_{name}") for name in target_cols],
    )

    def encode(name: str) -> Column:
        total = (
            coalesce_zero(f"sum_{name}")
            - coalesce_zero(name)
            + _PRIOR_ORDERS * global_means[name]
        )
        count = col(f"count_{name}") - not_null_flag(name) + _PRIOR_ORDERS
        return coalesce(total / count, lit(global_means[name])).alias(f"usual_{name}")

    other_cols = [name for name in df.columns if name not in (key, *target_cols)]
    return lookup_join(df, key_stats, key).select(
        *other_cols, *map(encode, target_cols)
    )


def _build_train_and_score_sets(
    shop: Shop, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring sets of orders, with features and outcomes."""
    shipments = _add_target_encoding(
        _build_delivery_outcomes(shop, cutoff), "seller_id", "handling"
    )
    # Take the max, as an order waits for its slowest shipment. Order-level columns are constant.
    max_aggs = [
        F.max(name).alias(name) for name in shipments.columns if name != "order_id"
    ]
    orders = shipments.groupBy("order_id").agg(F.count("*").alias("sellers"), *max_aggs)
    orders = materialize(
        _add_target_encoding(orders, "customer_state", "transit", "way")
    )
    return orders.filter("is_training"), orders.filter("is_scored")


def _fit_log_days(train_df: DataFrame) -> Column:
    """Fit and predict ``log(1 + days)``. On that scale the mean is close to the median duration."""
    distance = coalesce_zero("distance_km") / 1000
    handling = col("usual_handling")
    features = [
        sqrt(distance),
        log1p(distance),
        col("distance_km").isNull(),
        handling,
        handling**2,
        handling * log1p(distance),
        log("sellers"),
        log1p(greatest("weight_g", lit(0.0))),
        # Together these distinguish states with slow transit from those far from their sellers.
        col("usual_transit"),
        col("usual_way"),
        *[col("month") == month for month in range(1, 13)],
    ]
    return fit_ridge(train_df, features, log1p("actual_days"), penalty=0.001)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the days from purchase to delivery for orders purchased on or after ``cutoff``."""
    train_df, score_df = _build_train_and_score_sets(Shop(spark, data_dir), cutoff)
    max_days = train_df.agg(coalesce_zero(F.max("actual_days"))).scalar()
    days = least(greatest(expm1(_fit_log_days(train_df)), lit(0.0)), max_days)
    return score_df.select(
        "order_id", "actual_days", F.round(days, 4).alias("predicted_days")
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict which orders purchased on or after ``cutoff`` will miss their promised date.

    Late orders are rare, but every order has a duration, so duration is modelled first. A logistic
    regression on the slack between promised and predicted duration then gives the probability.
    """
    train_df, score_df = _build_train_and_score_sets(Shop(spark, data_dir), cutoff)
    slack = log1p(greatest("promised_days", lit(0))) - _fit_log_days(train_df)
    has_label = col("is_late").isNotNull()
    probability = fit_logistic(
        train_df.filter(has_label), [slack], col("is_late"), penalty=1e-4
    )
    return score_df.filter(has_label).select(
        "order_id", "is_late", F.round(probability, 6).alias("late_probability")
    )
