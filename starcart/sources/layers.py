"""Read and write data lake layers. A layer is a directory with one subdirectory per table."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcart.concurrency import map_concurrently
from starcart.sources import files
from starcart.sources.csv_files import read_csv, read_csv_records
from starcart.sources.tally import TableAudit, AuditObserver

TableWriter = Callable[[DataFrame, str], None]

# Most of a layer's data is hexadecimal IDs, which Spark's default codec, Snappy, cannot compress.
_DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class Lake:
    """Data lake paths used by a refresh, under a single root directory or URI."""

    root: str

    @property
    def raw(self) -> str:
        """Path to the unmodified export (CSV)."""
        return files.join(self.root, "raw")

    @property
    def processed(self) -> str:
        """Path to the cleaned and typed tables (Parquet)."""
        return files.join(self.root, "processed")

    @property
    def output(self) -> str:
        """Path to the star schema (Parquet)."""
        return files.join(self.root, "output")

    @property
    def reporting(self) -> str:
        """Path to the tables deduplicated by ID and the zip code centroids (Parquet)."""
        return files.join(self.root, "reporting")

    @property
    def state(self) -> str:
        """Path to the stage completion records and the lock."""
        return files.join(self.root, "state")


def save_parquet(rows: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write ``rows`` to a new Parquet directory, defaulting to the configured codec or zstd."""
    configured_codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    rows.write.parquet(
        folder, compression=compression or configured_codec or _DEFAULT_CODEC
    )


def replace_parquet(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Create or overwrite the Parquet table at ``folder`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    with files.staged(spark, folder) as staging_dir:
        save_parquet(rows, staging_dir, compression)
    return spark.read.schema(rows.schema).parquet(folder)


def save_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    writer: TableWriter = save_parquet,
) -> dict[str, TableAudit]:
    """Write each table to a new subdirectory of ``folder``, auditing it in the same pass."""

    def save_table(name: str, rows: DataFrame) -> TableAudit:
        observer = AuditObserver(rows, count_nulls=True)
        writer(observer.rows, files.join(folder, name))
        return observer.audit()

    files.make_folder(spark, folder)
    return map_concurrently(spark, save_table, tables)


def replace_layer(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    layer_dir: str,
    writer: TableWriter = save_parquet,
) -> dict[str, TableAudit]:
    """Overwrite the entire layer with ``tables``. If any write fails, the layer is unchanged."""
    with files.staged(spark, layer_dir) as staging_dir:
        return save_tables(spark, tables, staging_dir, writer)


def table_paths(
    spark: SparkSession, layer_dir: str, names: Iterable[str] | None = None
) -> dict[str, str]:
    """Return the paths of the named tables (default: all) in a layer, ignoring top-level files."""
    if not files.exists(spark, layer_dir):
        raise FileNotFoundError(f"there is no layer at {layer_dir}")
    existing = files.list_subfolders(spark, layer_dir)
    paths = {
        name: files.join(layer_dir, name)
        for name in (existing if names is None else names)
    }
    missing = [name for name in paths if name not in existing]
    if missing:
        raise FileNotFoundError(f"{layer_dir} lacks {', '.join(missing)}")
    return paths


def read_layer(
    spark: SparkSession, layer_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named Parquet tables (default: all) in a layer with their stored schemas."""
    paths = table_paths(spark, layer_dir, names)
    return map_concurrently(spark, lambda _, path: spark.read.parquet(path), paths)


def read_raw_layer(
    spark: SparkSession, layer_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named CSV tables (default: all) in a layer with every column as a string."""
    paths = table_paths(spark, layer_dir, names)
    return map_concurrently(spark, lambda _, path: read_csv(spark, path), paths)


def read_raw_records(spark: SparkSession, layer_dir: str) -> dict[str, DataFrame]:
    """Read all CSV tables in a layer for row counts, without parsing records into columns."""
    paths = table_paths(spark, layer_dir)
    return map_concurrently(spark, lambda _, path: read_csv_records(spark, path), paths)
