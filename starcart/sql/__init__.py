"""Reference queries, in DuckDB SQL, that define each job's expected output.

A job's query is ``sql/<job>.sql`` in the job's own package. It favours obvious correctness over
performance and shares no code with the job, so comparing the results validates both. Queries read
the raw tables as views of the same name, and may use the tables defined in ``shared.sql``.
"""

import re
import sys
from collections.abc import Callable
from importlib import resources

_WHITESPACE_PATTERN = "[[:space:]]*"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:e[+-]?[0-9]+)?"
_TIME_OF_DAY_PATTERN = r"[0-9]{1,2}(?::[0-9]{1,2}(?::[0-9]{1,2}(?:[.][0-9]{1,6})?)?)?"
_TIMESTAMP_PATTERN = (
    rf"[0-9]{{4}}(?:-[0-9]{{1,2}}(?:-[0-9]{{1,2}}(?:[ T]{_TIME_OF_DAY_PATTERN})?)?)?"
)
_TIMEZONE_PATTERN = r"(?: ?(?:Z|UTC|[+-][0-9]{2}:?[0-9]{2}))?"
_TIME_FORMATS = (
    "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M', '%Y-%m-%d %H', "
    "'%Y-%m-%d', '%Y-%m', '%Y']"
)

# Macros available to queries. Arguments must be plain identifiers and replace @1 and @2.
_MACROS = {
    "read_int": (
        f"TRY_CAST(regexp_extract(@1, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+)([.][0-9]*)?{_WHITESPACE_PATTERN}$', 1) AS INT)"
    ),
    "read_whole_int": f"TRY_CAST(regexp_extract(@1, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1) AS INT)",
    "read_double": (
        f"TRY_CAST(regexp_extract(lower(@1), '^{_WHITESPACE_PATTERN}({_NUMBER_PATTERN})[df]?{_WHITESPACE_PATTERN}$', 1) || "
        f"regexp_extract(lower(@1), '^{_WHITESPACE_PATTERN}([+-]?inf|[+-]?infinity|nan){_WHITESPACE_PATTERN}$', 1) AS DOUBLE)"
    ),
    "read_time": (
        f"try_strptime(replace(regexp_extract(@1, '^{_WHITESPACE_PATTERN}({_TIMESTAMP_PATTERN}){_TIMEZONE_PATTERN}{_WHITESPACE_PATTERN}$', 1), "
        f"'T', ' '), {_TIME_FORMATS})"
    ),
    "finite": "CASE WHEN isfinite(@1) THEN @1 END",
    "cents": "coalesce(TRY_CAST(round(@1 * 100) AS BIGINT), 0)",
    "km_between": (
        "2 * 6371 * asin(sqrt(sin(radians(@2.lat - @1.lat) / 2) ^ 2 + cos(radians(@1.lat)) "
        "* cos(radians(@2.lat)) * sin(radians(@2.lng - @1.lng) / 2) ^ 2))"
    ),
    "cells": (
        "(FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM @1) "
        "UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\((\w+)(?:, (\w+))?\)")


def expected_sql(job: Callable) -> str:
    """Return the complete reference query for ``job`` with its default settings."""
    package = sys.modules[job.__module__].__package__
    job_sql = (
        resources.files(package)
        .joinpath("sql", f"{job.__name__}.sql")
        .read_text("utf-8")
    )
    return with_shared_tables(job_sql)


def with_shared_tables(query: str) -> str:
    """Prepend the shared table definitions to ``query`` and expand all macros."""
    shared_sql = resources.files(__package__).joinpath("shared.sql").read_text("utf-8")
    full_sql = f"{shared_sql}SELECT * FROM (\n{query}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]]
        .replace("@1", match[2])
        .replace("@2", match[3] or ""),
        full_sql,
    )
