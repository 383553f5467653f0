"""Small helpers for naming and aggregating columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    try_element_at,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name for SQL. Names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_literal(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)


def prevent_filter_pushdown(value: Column | str) -> Column:
    """Wrap ``value`` in a generator so that Spark does not inline it into downstream filters.

    Pushing a filter below a projection evaluates the expression twice, which doubles the cost of
    parsing text. Filters on a generator's output cannot be pushed down.
    """
    return explode(array(value))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return coalesce_zero(F.sum(value))


def mode_from_counts(value: Column | str, count_column: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value.

    Expects rows that are already counted per value. Unlike ``mode``, it keeps only one value per
    group in memory, regardless of cardinality.
    """
    sort_key = struct(
        (-col(count_column)).alias("rank"), coalesce(value).alias("value")
    )
    return F.min(when(isnotnull(value), sort_key))["value"]
