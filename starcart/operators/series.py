"""Daily and monthly time series, whose size is bounded by the date range rather than data volume."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, posexplode, sequence, when


def fill_gaps(
    totals: DataFrame, period_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and the last.

    ``totals`` must have one row per date in ``period_col``, with months represented by their first
    day. All other columns must be numeric.
    """
    gap_end = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - 1, period_col
    )
    periods = sequence(period_col, gap_end, expr(f"INTERVAL 1 {unit}"))
    metric_cols = [name for name in totals.columns if name != period_col]
    is_gap = col("_offset") > 0
    return (
        totals.select(periods.alias("_periods"), *metric_cols)
        .select(posexplode("_periods").alias("_offset", period_col), *metric_cols)
        .withColumns(
            {name: when(is_gap, 0).otherwise(col(name)) for name in metric_cols}
        )
        .drop("_offset")
    )
