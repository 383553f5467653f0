"""Expressions for parsing CSV text stored in a column.

Fields are comma-delimited, and records end with LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Backslashes, spaces and quotes inside an
unquoted field are literal. All regex repetitions are possessive, so matching takes linear time and
constant stack space on a field of any length.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split CSV text into an array of record strings, skipping blank lines."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record of a CSV file, or null if it has none."""
    return nullif(regexp_extract(_strip_bom(text), _RECORD_PATTERN, 0), lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into an array of field strings, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def is_empty(field: Column) -> Column:
    return field.isin("", '""')


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = regexp_replace(field, rf'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return (
        when(is_empty(field), lit(None))
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def parse_header(record: Column) -> Column:
    """Return the column names in a header record, or an empty array if the record is null."""
    names = transform(
        split_fields(record), lambda field: coalesce(unquote_field(field), lit(""))
    )
    return coalesce(names, array())


def matches_header(record: Column, names: Sequence[str]) -> Column:
    """Return whether a record contains exactly ``names`` in order, each optionally quoted."""
    variants = [(re.escape(name), re.escape(name.replace('"', '""'))) for name in names]
    pattern = ",".join(f'(?:{plain}|"{escaped}")' for plain, escaped in variants)
    return record.rlike(rf"^{pattern}\z")


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Return whether a line ends inside a quoted field, so its record continues on the next."""
    text = concat(lit('"'), line) if starts_inside else line
    open_quote_pattern = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    return when(line.contains('"'), text.rlike(open_quote_pattern)).otherwise(
        starts_inside
    )
