"""Test helpers for building small exports and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcart import tables
from starcart.sql import with_shared_tables

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    **{
        spec.name: [(name, pa.string()) for name in spec.columns]
        for spec in tables.EXPORT_TABLES
    },
    "order_updates": [
        ("update_id", pa.int64()),
        ("changed_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        ("is_deleted", pa.bool_()),
        *[(name, pa.string()) for name in tables.ORDERS.columns],
    ],
    "landed_files": [
        ("file_path", pa.string()),
        ("landed_at", _TIMESTAMP_TYPE),
        ("file_text", pa.string()),
    ],
}

# Prevent Spark from coalescing small test datasets into one partition or broadcasting them.
MANY_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_raw_df(spark, spec: tables.TableSpec, rows):
    """Create a DataFrame from dicts using the table's raw schema. Omitted columns are null."""
    return make_df(
        spark, [map(row.get, spec.columns) for row in rows], spec.raw_schema.toDDL()
    )


def write_table(path: Path, table_name: str, rows) -> None:
    """Write dicts to a Parquet file using the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_export(export_dir: Path, **rows) -> str:
    """Write all raw tables to ``export_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            export_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(export_dir)


def write_source_files(source_dir: Path, rows: dict) -> str:
    """Write each of the nine export tables as one CSV file, matching the marketplace's format."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for spec in tables.EXPORT_TABLES:
        with open(
            source_dir / spec.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(spec.columns))
            writer.writeheader()
            writer.writerows(rows.get(spec.name, []))
    return str(source_dir)


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{export_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def query(export_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against an export and the shared tables derived from it."""
    return connect(export_dir).sql(with_shared_tables(sql)).fetchall()


def _sort_key(row: tuple):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(actual_df, expected) -> None:
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df, export_dir: str, sql: str) -> None:
    expected = connect(export_dir).sql(sql)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(rows) -> str:
    """Return the physical plan of a DataFrame."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_final_plan(rows) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return get_physical_plan(rows).split("== Initial Plan ==")[0]


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
