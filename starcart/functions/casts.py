"""Casts from raw export strings to numeric and timestamp types.

The results do not depend on the session's ANSI mode or time zone. The expressions are written as
SQL because audits apply them to dozens of columns, and a SQL string needs only one call to the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)

from starcart.functions.columns import quoted
from starcart.tables import ColumnType

# Patterns that a string must match before it is cast. They reject formats that Spark accepts but
# that are invalid in an export (hexadecimal floats, six-digit years), and they avoid the cost of
# the exception that the cast throws internally for every malformed value.
_TYPE_PATTERNS = {
    ColumnType.INT: r"^\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z",
    ColumnType.WHOLE_INT: r"^\s*+[+-]?[0-9]++\s*+\z",
    ColumnType.DOUBLE: (
        r"^\s*+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
        r"|(?i:[+-]?inf(?:inity)?|nan))\s*+\z"
    ),
    ColumnType.TIME: r"^\s*+(?!0000)[0-9]{4}(?![0-9])",
}
# Spark only accepts a time zone after the seconds. This captures a shorter timestamp before a zone.
_TIMESTAMP_WITH_ZONE_PATTERN = (
    r"^\s*+([0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+(?:[ T][0-9]{1,2}+(?::[0-9]{1,2}+)?)?)"
    r" ?(?:Z|UTC|[+-][0-9]{2}:?[0-9]{2})\s*+\z"
)


def _build_cast_sql(column: str, column_type: ColumnType) -> str:
    column_sql = quoted(column)
    if column_type is ColumnType.TEXT:
        return column_sql
    input_sql = (
        f"substring_index({column_sql}, '.', 1)"
        if column_type is ColumnType.INT
        else column_sql
    )
    cast_sql = f"try_cast({input_sql} AS {column_type.data_type})"
    if column_type is ColumnType.TIME:
        without_zone = (
            f"regexp_extract({column_sql}, r'{_TIMESTAMP_WITH_ZONE_PATTERN}')"
        )
        cast_sql = (
            f"coalesce({cast_sql}, try_cast({without_zone} AS {column_type.data_type}))"
        )
    return f"IF({column_sql} RLIKE r'{_TYPE_PATTERNS[column_type]}', {cast_sql}, NULL)"


def cast_text(column: str, column_type: ColumnType) -> Column:
    """Cast a string column, ignoring surrounding whitespace. Malformed values become null."""
    return expr(_build_cast_sql(column, column_type))


def is_malformed(column: str, column_type: ColumnType) -> Column:
    """Return whether a non-null value becomes null when cast."""
    return expr(
        f"{quoted(column)} IS NOT NULL AND {_build_cast_sql(column, column_type)} IS NULL"
    )


def to_strict_kind(column_type: ColumnType) -> ColumnType:
    """Return the column type for strict casts, which never silently truncate a fraction."""
    return ColumnType.WHOLE_INT if column_type is ColumnType.INT else column_type


def cast_text_strictly(column: str, column_type: ColumnType, table: str) -> Column:
    """Like ``cast_text``, but fail the job on a malformed value, naming its table and column."""
    message = concat(
        lit(f"{table}.{column} is not a valid {column_type.data_type}: "), column
    )
    value = coalesce(
        cast_text(column, to_strict_kind(column_type)), raise_error(message)
    )
    return when(isnotnull(column), value)


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(
        f"IF(abs({quoted(column)}) < double('Infinity'), {quoted(column)}, NULL)"
    )


def not_null_flag(column: str) -> Column:
    """Return 1 where the column is non-null, otherwise 0."""
    return isnotnull(column).cast("int")


def to_cents(column: str) -> Column:
    """Round a monetary amount to integer cents, so that sums are exact.

    Null amounts and amounts that overflow 64 bits become 0.
    """
    return expr(f"coalesce(try_cast(round({quoted(column)} * 100) AS bigint), 0)")
