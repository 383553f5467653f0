"""Report data loss from type casting: nulled values, dropped rows and rejected tables.

These jobs require the raw export. All rows are included, even duplicates and those with null keys.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from starcart import tables
from starcart.functions.casts import cast_text, is_malformed, to_strict_kind
from starcart.functions.columns import mode_from_counts, sum_or_zero
from starcart.operators.cleaning import CleaningRules, clean
from starcart.operators.joins import literal_rows, union_all
from starcart.shop import Shop
from starcart.sources.layers import replace_layer, replace_parquet
from starcart.sources.scratch import materialize, scratch_path
from starcart.tables import ColumnType, TableSpec

log = logging.getLogger(__name__)


def _count_cast_outcomes(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count null, failed, truncated and successful casts per column, with failures by raw value."""

    def classify_cast(name: str, col_type: ColumnType) -> Column:
        raw_value = col(name)
        return (
            when(raw_value.isNull(), "null")
            .when(cast_text(name, col_type).isNull(), "lost")
            .when(lit(col_type is ColumnType.INT) & raw_value.contains("."), "cut")
            .otherwise("kept")
        )

    outcome_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(col_type.data_type).alias("data_type"),
            classify_cast(name, col_type).alias("outcome"),
            col(name).alias("text"),
        )
        for name, col_type in spec.typed_columns.items()
    ]
    # A zero-weight row ensures every column is reported, even for an empty table.
    placeholder = literal_rows(raw_df.sparkSession, [(0,)], "weight int")
    return (
        raw_df.withColumn("weight", lit(1))
        .unionByName(placeholder, allowMissingColumns=True)
        .select("weight", inline(array(*outcome_structs)))
        .groupBy(
            lit(spec.name).alias("table_name"),
            "column_name",
            "data_type",
            "outcome",
            when(col("outcome") == "lost", col("text")).alias("lost_text"),
        )
        .agg(F.sum("weight").alias("values"))
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cast outcome counts and the most frequent uncastable value for each typed column."""
    specs = [spec for spec in tables.EXPORT_TABLES if spec.typed_columns]
    raw_tables = Shop(spark, data_dir).raw_tables(specs)

    def count_outcomes(*outcomes: str) -> Column:
        return sum_or_zero(when(col("outcome").isin(*outcomes), col("values")))

    return (
        union_all([_count_cast_outcomes(raw_tables[spec.name], spec) for spec in specs])
        .groupBy("table_name", "column_name", "data_type")
        .agg(
            count_outcomes("null").alias("raw_nulls"),
            count_outcomes("lost").alias("lost_values"),
            count_outcomes("kept", "cut").alias("kept_values"),
            count_outcomes("cut").alias("cut_values"),
            mode_from_counts("lost_text", "values").alias("commonest_lost"),
        )
    )


def find_invalid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the full raw rows that cleaning drops or partly nulls, with their validation errors."""

    def error_when(condition: Column, name: str, reason: str) -> Column:
        drops_row = name == spec.key or name in spec.required
        return when(
            condition,
            struct(
                lit(name).alias("column_name"),
                lit(reason).alias("reason"),
                col(name).alias("raw_value"),
                lit(drops_row).alias("drops_row"),
            ),
        )

    checks = (
        [error_when(col(spec.key).isNull(), spec.key, "missing_key")]
        if spec.key
        else []
    )
    checks += [
        error_when(col(name).isNull(), name, "missing_coordinate")
        for name in spec.required
    ]
    checks += [
        error_when(is_malformed(name, col_type), name, "unreadable")
        for name, col_type in spec.typed_columns.items()
    ]
    return (
        raw_df.filter(coalesce(*checks).isNotNull())
        .select(
            lit(spec.name).alias("table_name"),
            col(spec.key or spec.grain[0]).alias("row_key"),
            map_from_arrays(lit(raw_df.columns), array("*")).alias("raw_row"),
            array_compact(array(*checks)).alias("faults"),
        )
        .withColumn("row_dropped", array_contains("faults.drops_row", True))
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write invalid raw rows to a quarantine table for repair and return one row per error."""
    raw_tables = Shop(spark, data_dir).raw_tables(tables.SHOP_TABLES)
    invalid_rows = union_all(
        [find_invalid_rows(raw_tables[spec.name], spec) for spec in tables.SHOP_TABLES]
    )
    quarantine = replace_parquet(
        invalid_rows, table_dir or scratch_path(spark, "quarantine")
    )
    return quarantine.select(
        "table_name", "row_key", inline("faults"), "row_dropped"
    ).drop("drops_row")


def validate_strict_typing(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the table's strict typing result and its first failing column, if any."""
    strict_columns = {} if spec.always_lenient else spec.typed_columns
    malformed_values = raw_df.select(
        *[
            when(is_malformed(name, to_strict_kind(col_type)), col(name)).alias(name)
            for name, col_type in strict_columns.items()
        ]
    )
    row_error_count = sum(
        (col(name).isNotNull().cast("int") for name in strict_columns), lit(0)
    )
    null_string = lit(None).cast("string")
    first_bad_column = coalesce(
        *[when(count(name) > 0, name) for name in strict_columns], null_string
    )
    return malformed_values.agg(
        lit(spec.name).alias("table_name"),
        sum_or_zero(row_error_count).alias("bad_values"),
        count_if(row_error_count > 0).alias("bad_rows"),
        first_bad_column.alias("first_bad_column"),
        coalesce(*[F.min(name) for name in strict_columns], null_string).alias(
            "example_value"
        ),
    ).withColumn("accepted", col("bad_values") == 0)


def strict_cast_gate(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """Clean with strict typing, rejecting any table that has a malformed number or timestamp.

    Unlike a strict clean stage, which fails on the first bad value, this validates every table and
    reports each rejection reason. The processed layer is overwritten with only the accepted tables.
    """
    raw_tables = Shop(spark, data_dir).raw_tables()
    validation_results = materialize(
        union_all(
            [
                validate_strict_typing(raw_tables[spec.name], spec)
                for spec in tables.EXPORT_TABLES
            ]
        )
    )
    rejected_names = {
        row.table_name for row in validation_results.filter(~col("accepted")).collect()
    }
    if rejected_names:
        log.warning("strict typing refuses %s", ", ".join(sorted(rejected_names)))
    accepted_tables = {
        spec.name: clean(raw_tables[spec.name], spec, CleaningRules(strict=True))
        for spec in tables.EXPORT_TABLES
        if spec.name not in rejected_names
    }
    replace_layer(
        spark, accepted_tables, processed_dir or scratch_path(spark, "processed")
    )
    return validation_results
