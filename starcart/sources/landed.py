"""Read file drops (small batches of export files) as one row per file.

A landed file has a ``file_path`` of the form ``<drop>/<file name>``, a ``landed_at`` timestamp and
its full ``file_text``. Each file has its own header, which may reorder, add or omit columns.
Spark's CSV reader applies one header to all files, so these are parsed with column expressions
instead, which require no shuffle and work the same in batch and streaming queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_min,
    array_position,
    col,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starcart import tables
from starcart.functions import csv_text
from starcart.functions.columns import lookup_literal
from starcart.operators.joins import literal_rows
from starcart.sources import files
from starcart.tables import TableSpec

_BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_VISIBLE_FILE_GLOB = "[!_.]*"


def _to_landed_schema(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        substring_index("path", "/", -2).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string").alias("file_text"),
    )


def read_empty_files(
    spark: SparkSession, folder: str, pattern: str = _VISIBLE_FILE_GLOB
) -> DataFrame:
    """Return the zero-byte landed files, which Spark's readers skip."""
    mtime_by_path = files.find_empty_files(
        spark, files.join(folder, _VISIBLE_FILE_GLOB, pattern)
    )
    rows = [(path, mtime, 0, "") for path, mtime in mtime_by_path.items()]
    return _to_landed_schema(literal_rows(spark, rows, _BINARY_SCHEMA))


def read_drops(
    spark: SparkSession,
    folder: str,
    *,
    as_stream: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the landed files under ``folder``, which contains one subfolder per drop.

    Streams omit zero-byte files, so jobs that need them must call ``read_empty_files`` per batch.
    """
    reader = spark.readStream if as_stream else spark.read
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    binary_df = (
        reader.format("binaryFile").schema(_BINARY_SCHEMA).load(files.join(folder, "*"))
    )
    non_empty_df = _to_landed_schema(binary_df)
    return (
        non_empty_df
        if as_stream
        else non_empty_df.unionByName(read_empty_files(spark, folder))
    )


def _file_name() -> Column:
    """Return the part of ``file_path`` after the first slash, or null if it has no slash."""
    return get(split("file_path", "/", 2), 1)


def _table_name() -> Column:
    """Return the file's export table name, or null if the file is not in the manifest."""
    return lookup_literal(
        {file: table for table, file in tables.MANIFEST.items()}, _file_name()
    )


def filter_table_files(landed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the landed files for the given export table."""
    return landed_df.filter(_file_name() == spec.file_name)


def read_records(
    landed_df: DataFrame,
    spec: TableSpec,
    metadata_cols: Sequence[str] = ("file_path",),
    *,
    complete_only: bool = False,
) -> DataFrame:
    """Parse a table's landed files into rows of ``metadata_cols`` followed by string columns.

    Columns are resolved by name against each file's header. Missing columns are null, unless
    ``complete_only`` is set, in which case files with missing columns are skipped.
    """
    expected = lit(list(spec.columns))
    files_df = (
        filter_table_files(landed_df, spec)
        .select(
            *metadata_cols,
            csv_text.parse_header(
                csv_text.extract_first_record(col("file_text"))
            ).alias("header"),
            "file_text",
        )
        .withColumn(
            "places", transform(expected, lambda name: array_position("header", name))
        )
    )
    if complete_only:
        files_df = files_df.filter(array_min("places") > 0)
    records = (
        files_df.select(
            *metadata_cols, "places", posexplode(csv_text.records(col("file_text")))
        )
        .filter(col("pos") > 0)
        .select(
            *metadata_cols, "places", csv_text.split_fields(col("col")).alias("fields")
        )
    )
    return records.select(
        *metadata_cols,
        *[
            csv_text.unquote_field(
                get("fields", col("places")[i].cast("int") - 1)
            ).alias(name)
            for i, name in enumerate(spec.columns)
        ],
    )


def check_headers(landed_df: DataFrame) -> DataFrame:
    """Validate each landed export file's header against its table schema.

    A file is accepted if no column is missing. Extra or reordered columns are reported but do not
    fail validation, because columns are read by name.
    """
    columns_by_file = {
        spec.file_name: list(spec.columns) for spec in tables.EXPORT_TABLES
    }
    headers = landed_df.select(
        "file_path",
        _table_name().alias("table_name"),
        lookup_literal(columns_by_file, _file_name()).alias("expected"),
        csv_text.parse_header(csv_text.extract_first_record(col("file_text"))).alias(
            "header"
        ),
    ).filter(col("table_name").isNotNull())
    missing = array_except("expected", "header")
    extra = F.filter("header", lambda name: ~array_contains("expected", name))
    return headers.select(
        "file_path",
        "table_name",
        array_join(missing, ",").alias("missing_columns"),
        array_join(extra, ",").alias("extra_columns"),
        (col("header") == col("expected")).alias("same_layout"),
        (size(missing) == 0).alias("accepted"),
    )


def _measure_files(landed_df: DataFrame) -> DataFrame:
    """Return the table name and counts for each file in a drop. Only manifest files are parsed."""
    table_name = _table_name()
    parsed_df = landed_df.filter(col("file_path").contains("/")).select(
        substring_index("file_path", "/", 1).alias("drop_name"),
        table_name.alias("table_name"),
        when(table_name.isNotNull(), csv_text.records(col("file_text"))).alias(
            "records"
        ),
    )
    counts_df = parsed_df.withColumns(
        {
            "column_count": size(csv_text.parse_header(get("records", 0))),
            "row_count": greatest(size("records") - 1, lit(0)),
        }
    )

    def add_null_count(acc: Column, record: Column) -> Column:
        fields = F.slice(csv_text.split_fields(record), 1, col("column_count"))
        non_empty_fields = F.filter(fields, lambda field: ~csv_text.is_empty(field))
        return acc + col("column_count") - size(non_empty_fields)

    data_records = F.slice("records", 2, col("row_count"))
    counts = struct(
        "column_count",
        col("row_count").cast("bigint").alias("row_count"),
        aggregate(data_records, lit(0).cast("bigint"), add_null_count).alias(
            "null_count"
        ),
    )
    return counts_df.select("drop_name", "table_name", counts.alias("counts"))


def audit_drops(landed_df: DataFrame) -> DataFrame:
    """Return the file status (missing, empty or loaded) for each drop and manifest entry.

    The column, row and null counts are null for a missing file.
    """
    entries = [
        struct(
            lit(name).alias("table_name"),
            F.max(when(col("table_name") == name, col("counts"))).alias("counts"),
        )
        for name in tables.MANIFEST
    ]
    status = (
        when(col("counts").isNull(), "missing")
        .when(col("counts.row_count") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        _measure_files(landed_df)
        .groupBy("drop_name")
        .agg(array(*entries).alias("entries"))
        .select("drop_name", inline("entries"))
        .select("drop_name", "table_name", status.alias("status"), "counts.*")
    )
