"""Spec-driven cleaning of exported tables, using one projection and one filter with no shuffle.

Cleaning never deduplicates rows, imputes values, modifies text or validates ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, struct

from starcart.functions.casts import cast_text, cast_text_strictly
from starcart.functions.columns import prevent_filter_pushdown, quoted
from starcart.tables import TableSpec


class KeyPolicy(Enum):
    """How cleaning handles a table's key column."""

    DROP = "drop"  # Keep the key column and drop rows with a null key
    FLAG = "flag"  # Keep all rows and replace the key with a not-null flag


@dataclass(frozen=True)
class CleaningRules:
    """Options for cleaning a table.

    Attributes:
        key_policy: how to handle null keys in each of the seven tables that have a key.
        strict: fail on a malformed number or timestamp instead of casting it to null.
    """

    key_policy: KeyPolicy = KeyPolicy.DROP
    strict: bool = False


DEFAULT_RULES = CleaningRules()


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    for name in columns:
        df = df.filter(isnotnull(name))
    return df


def apply_types(raw_df: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Cast ``raw_df`` to the spec's schema, keeping all rows. Non-string columns are unchanged."""
    source_types = dict(raw_df.dtypes)
    missing_columns = [name for name in spec.columns if name not in source_types]
    if missing_columns:
        raise ValueError(f"{spec.name} lacks the columns {', '.join(missing_columns)}")

    def cast_column(name: str) -> Column | str:
        if name not in spec.typed_columns or source_types[name] != "string":
            return quoted(name)
        if strict and not spec.always_lenient:
            return cast_text_strictly(name, spec.columns[name], spec.name).alias(name)
        return cast_text(name, spec.columns[name]).alias(name)

    return raw_df.select(
        *map(cast_column, source_types if spec.keeps_unknown_columns else spec.columns)
    )


def clean(
    raw_df: DataFrame, spec: TableSpec, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cast a raw table or stream, apply the key policy and drop rows missing required values."""
    df = apply_types(raw_df, spec, rules.strict)
    if rules.strict:
        # Otherwise Spark drops rows with null keys first, and their malformed values go undetected.
        df = df.select(prevent_filter_pushdown(struct("*")).alias("row")).select(
            "row.*"
        )
    for name in spec.required:
        df = df.withColumn(name, prevent_filter_pushdown(name))
    df = drop_null_rows(df, spec.required)
    if spec.key is None:
        return df
    if rules.key_policy is KeyPolicy.FLAG:
        return df.withColumn(spec.key, isnotnull(spec.key))
    return drop_null_rows(df, [spec.key])
