"""Profile numeric columns to detect invalid values that cleaning does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from starcart import tables
from starcart.functions.casts import finite, not_null_flag
from starcart.functions.columns import coalesce_zero
from starcart.operators.cleaning import apply_types
from starcart.operators.joins import literal_rows, union_all
from starcart.operators.ordered import add_window_columns
from starcart.shop import Shop
from starcart.tables import ColumnType

_NUMERIC_COLUMNS = [
    (spec.name, name)
    for spec in tables.EXPORT_TABLES
    for name, col_type in spec.typed_columns.items()
    if col_type is not ColumnType.TIME
]


def _unpivot_numeric_columns(shop: Shop) -> DataFrame:
    """Unpivot numeric columns into rows of ``_NUMERIC_COLUMNS`` index and value as a double."""
    unpivoted_dfs = []
    for spec in tables.EXPORT_TABLES:
        value_structs = [
            struct(lit(index).alias("place"), col(name).cast("double").alias("number"))
            for index, (table, name) in enumerate(_NUMERIC_COLUMNS)
            if table == spec.name
        ]
        if value_structs:
            unpivoted_dfs.append(
                apply_types(shop.raw(spec), spec).select(inline(array(*value_structs)))
            )
    return union_all(unpivoted_dfs)


def _rank_distinct_values(shop: Shop) -> DataFrame:
    """Compute the frequency (``cells``) and cumulative frequency of each column's distinct values.

    ``value`` and ``weight`` equal ``number`` and ``cells`` for finite numbers, and are otherwise
    null and 0. ``through`` is the running sum of weights in value order. ``size`` and ``total``
    are the count and sum of the column's finite values.
    """
    value_counts = (
        _unpivot_numeric_columns(shop)
        .groupBy("place", "number")  # Grouping normalizes -0.0 to 0.0.
        .agg(count("*").alias("cells"))
        .withColumn("value", finite("number"))
        .withColumn("weight", col("cells") * not_null_flag("value"))
        .withColumn("amount", col("cells") * col("value"))
    )
    return add_window_columns(
        value_counts,
        ["place"],
        ["number"],
        running={"through": "weight"},
        total={"size": "weight", "total": "amount"},
    )


def _count_aggregates() -> dict[str, Column]:
    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")))

    return {
        "missing_count": count_where(isnull("number")),
        "non_finite_count": count_where(isnotnull("number") & isnull("value")),
        "value_count": F.sum("weight"),
        "distinct_count": count("value"),
        "zero_count": count_where(col("value") == 0),
        "negative_count": count_where(col("value") < 0),
    }


def _summary_aggregates() -> dict[str, Column]:
    value = col("value")
    half_count = col("size") / 2
    mean = try_divide("total", "size")
    sum_squared_deviations = F.sum(col("weight") * (value - mean) ** 2)
    lower_median = F.min(when(col("through") >= half_count, value))
    upper_median = F.min(when(col("through") > half_count, value))
    return {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": F.max(mean),
        "stddev_value": sqrt(try_divide(sum_squared_deviations, F.max("size"))),
        "median_value": lower_median / 2 + upper_median / 2,
    }


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean, standard deviation and exact median for each numeric column.

    All rows are included, even duplicates and those with null keys. Summary statistics use finite
    values only. The export is scanned once for value frequencies, from which all metrics derive.
    """
    count_aggs = _count_aggregates()
    column_stats = (
        _rank_distinct_values(Shop(spark, data_dir))
        .groupBy("place")
        .agg(
            *[
                expr.alias(name)
                for name, expr in (count_aggs | _summary_aggregates()).items()
            ]
        )
    )
    column_metadata = literal_rows(
        spark,
        [(index, *column) for index, column in enumerate(_NUMERIC_COLUMNS)],
        "place int, table_name string, column_name string",
    )
    return (
        column_metadata.join(column_stats, "place", "left")
        .withColumns({name: coalesce_zero(name) for name in count_aggs})
        .drop("place")
    )
