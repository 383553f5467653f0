"""Forecast daily units per product category.

Daily sales in most categories are too sparse to model individually, so the forecast is top-down:
the marketplace total is forecast from its trend and weekly seasonality, then allocated by category
share. The full sales history is used, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, date_add, greatest, lit, posexplode

from starcart.functions.columns import coalesce_zero
from starcart.functions.times import calendar_days
from starcart.operators.joins import lookup_join
from starcart.shop import CATEGORY, PURCHASED_AT, Shop
from starcart.sources.scratch import materialize

# Fixed-point scale for weights. Integer weights keep the sums deterministic across runs.
_WEIGHT_PARTS = 2**16


def _forecast_total(history: dict[int, int], days: int, half_life: float) -> np.ndarray:
    """Forecast ``days`` daily totals from ``history``, keyed by day offset (-1 is the day before).

    The linear trend minimises weighted absolute error over weeks with sales, so it is robust to a
    spike just before the forecast. It is fitted by iteratively reweighted least squares.
    """
    if not history:
        return np.zeros(days)
    day_offsets, units = np.array(sorted(history.items())).T
    weeks, week_idx = np.unique(day_offsets // 7, return_inverse=True)
    totals = np.bincount(week_idx, units)
    decay = 0.5 ** ((weeks[-1] - weeks) * 7 / half_life)
    inputs = np.vander(weeks - weeks[-1], 2)
    residuals = np.ones(len(weeks))
    for _ in range(50):
        sqrt_weights = np.sqrt(decay / residuals)
        coefs = np.linalg.lstsq(
            inputs * sqrt_weights[:, None], totals * sqrt_weights, rcond=None
        )[0]
        residuals = np.maximum(np.abs(totals - inputs @ coefs), 1.0)

    horizon = np.arange(days)
    weekday_units = np.bincount(day_offsets % 7, units * decay[week_idx], 7)
    trend = np.maximum(np.polyval(coefs, horizon // 7 - weeks[-1]), 0.0)
    return trend * weekday_units[horizon % 7] / weekday_units.sum()


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 4),
    days: int = 28,
    half_life_days: float = 182.0,
) -> DataFrame:
    """Forecast each category's daily units from historical purchases, alongside actual sales."""
    shop = Shop(spark, data_dir)
    lines = lookup_join(
        shop.lines(), shop.products().dropna(subset=CATEGORY), "product_id", "inner"
    )
    day_offset = calendar_days(lit(first_day), PURCHASED_AT).alias("day")
    sales = materialize(
        lookup_join(lines, shop.dated_orders(), "order_id", "inner")
        .groupBy(col(CATEGORY).alias("category"), day_offset)
        .agg(count("*").alias("units"))
    )
    history = sales.filter(col("day") < 0)
    weight = greatest(
        ceil(_WEIGHT_PARTS * F.pow(2, col("day") / half_life_days)), lit(1)
    )
    weighted_units = F.sum(weight * col("units")).alias("weighted_units")
    # Safe to collect: at most one row per calendar day.
    daily_totals = (
        history.groupBy("day")
        .agg(F.sum("units").alias("units"), weighted_units)
        .collect()
    )
    total_forecast = _forecast_total(
        {row.day: row.units for row in daily_totals}, days, half_life_days
    )
    factors = total_forecast / max(sum(row.weighted_units for row in daily_totals), 1)

    forecast = (
        history.groupBy("category")
        .agg(weighted_units)
        .select("*", posexplode(lit(factors.tolist())).alias("day", "factor"))
    )
    return forecast.join(sales, ["category", "day"], "left").select(
        "category",
        date_add(lit(first_day), "day").alias("forecast_date"),
        coalesce_zero("units").alias("actual_units"),
        (col("weighted_units") * col("factor")).alias("forecast_units"),
    )
