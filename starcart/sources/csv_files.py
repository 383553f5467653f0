"""Read and write CSV files with headers, preserving free text across a round trip.

Spark's reader assumes one line separator per file and reads a file with quoted newlines in a
single task. This module parses files of any size with the same ``csv_text`` grammar. Values are
unchanged, except that empty strings are read back as null.
"""

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    raise_error,
    try_element_at,
    when,
)

from starcart.concurrency import map_concurrently
from starcart.functions import csv_text
from starcart.functions.columns import prevent_filter_pushdown
from starcart.sources import files
from starcart.sources.csv_blocks import split_records, unclosed_quote_error

_MAX_TASK_BYTES = 16 << 20


def _has_file_over(spark: SparkSession, path: str, size: int) -> bool:
    if files.total_size(spark, path) <= size:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > size)
        .isEmpty()
    )


def _split_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the same rows as ``split_records`` in one scan. Each file must fit in one value."""
    records = csv_text.records(concat("value", lit("\n")))
    is_unclosed = csv_text.ends_inside_quotes(try_element_at("records", lit(-1)))
    validated_records = when(is_unclosed, unclosed_quote_error()).otherwise(
        col("records")
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(
            col("_metadata.file_path").alias("file"),
            prevent_filter_pushdown(records).alias("records"),
        )
        .select("file", posexplode(validated_records))
        .selectExpr("file", "pos = 0 AS is_header", "col AS record")
    )


def _read_records(
    spark: SparkSession, path: str, max_task_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the column names and a DataFrame with one ``record`` per data row."""
    header = (
        spark.read.text(path, lineSep="\n").filter(~col("value").isin("", "\r")).first()
    )
    if header is None:
        raise ValueError(f"{path} has no header")
    columns = next(csv.reader([header.value]))

    record = col("record")
    header_error = raise_error(
        concat("file", lit(f" lacks the header {','.join(columns)}"))
    )
    is_data = (
        when(~col("is_header"), True)
        .when(csv_text.matches_header(record, columns), False)
        .otherwise(header_error)
    )
    use_blocks = _has_file_over(spark, path, max_task_bytes)
    df = (
        split_records(spark, path, len(columns))
        if use_blocks
        else _split_whole_files(spark, path)
    )
    return columns, df.filter(is_data).select(record)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each row of ``read_csv`` as an unparsed ``record``, which is cheaper to count."""
    return _read_records(spark, path, _MAX_TASK_BYTES)[1]


def read_csv(
    spark: SparkSession, path: str, max_task_bytes: int = _MAX_TASK_BYTES
) -> DataFrame:
    """Read a CSV file, or a folder of files with identical headers, as string columns.

    Each record may end in LF or CRLF. Empty fields are null, short records are padded with nulls
    and extra fields are dropped. The read fails if a file ends inside a quoted field or has a
    mismatched header. If any file exceeds ``max_task_bytes``, all files are read in blocks, which
    produces the same rows.
    """
    columns, records = _read_records(spark, path, max_task_bytes)
    values = [
        csv_text.unquote_field(get("fields", index)) for index in range(len(columns))
    ]
    fields_df = records.select(
        prevent_filter_pushdown(csv_text.split_fields(col("record"))).alias("fields")
    )
    return fields_df.select(*values).toDF(*columns)


def read_manifest(
    spark: SparkSession, folder: str, manifest: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read the CSV files in ``manifest``, keyed by table name. Raise if any file is missing."""
    paths = {
        table: files.join(folder, file_name) for table, file_name in manifest.items()
    }
    missing = [
        manifest[table]
        for table, path in paths.items()
        if not files.exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    return map_concurrently(spark, lambda _, path: read_csv(spark, path), paths)


def save_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder of CSV files, each with a header."""
    rows.write.csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        lineSep="\n",
        quote='"',
        escape='"',
    )


def replace_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as CSV to ``folder``, replacing any existing version, and read them back."""
    with files.staged(rows.sparkSession, folder) as staging_path:
        save_csv(rows, staging_path)
    return read_csv(rows.sparkSession, folder)
