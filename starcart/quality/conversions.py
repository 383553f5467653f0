"""Audits of how each distinct raw string is cast, for tracing unexpected values to their source.

Each job returns ``table_name``, ``column_name``, ``raw_value``, ``row_count`` and ``typed_value``,
which is null if the string cannot be parsed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starcart import tables
from starcart.functions.casts import cast_text
from starcart.operators.joins import union_all
from starcart.shop import Shop
from starcart.tables import ColumnType, TableSpec


def parse_distinct_values(
    shop: Shop, column_type: ColumnType, specs: Iterable[TableSpec] = tables.SHOP_TABLES
) -> DataFrame:
    """Count the distinct raw strings in each column of the given type and parse each once."""
    unpivoted = []
    for spec in specs:
        if columns := [
            name for name in spec.columns if spec.columns[name] is column_type
        ]:
            table_col = lit(spec.name).alias("table_name")
            unpivoted.append(
                shop.raw(spec).unpivot(table_col, columns, "column_name", "raw_value")
            )
    return (
        union_all(unpivoted)
        .dropna()
        .groupBy("table_name", "column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("typed_value", cast_text("raw_value", column_type))
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how amounts, coordinates, weights and sizes are cast to doubles."""
    return parse_distinct_values(Shop(spark, data_dir), ColumnType.DOUBLE)


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how counts are cast to integers, truncating any fractional part."""
    return parse_distinct_values(Shop(spark, data_dir), ColumnType.INT)


def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the five order timestamp columns are parsed."""
    return parse_distinct_values(
        Shop(spark, data_dir), ColumnType.TIME, [tables.ORDERS]
    )


def try_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how review scores are cast. Bad values never fail a run; fractions become null."""
    return parse_distinct_values(Shop(spark, data_dir), ColumnType.WHOLE_INT)


def try_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the two review timestamp columns are parsed. Bad values never fail a run."""
    return parse_distinct_values(
        Shop(spark, data_dir), ColumnType.TIME, [tables.REVIEWS]
    )
