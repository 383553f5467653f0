"""Incremental updates to the star schema from landed files between full refreshes.

For each merge key, all rows come from the latest file containing that key. The result depends only
on the files, so merges are idempotent and independent of batching and order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starcart.functions.columns import quoted
from starcart.operators import star
from starcart.operators.cleaning import clean
from starcart.operators.joins import filter_by_keys
from starcart.operators.per_column import measure_columns, null_count
from starcart.plans.order_changes import changed_dates
from starcart.sources import files, landed
from starcart.sources.keyed_table import IS_DELETED
from starcart.sources.layers import read_layer, replace_layer, save_tables

# Row lineage: landing time, source file and merge batch number. Null for base snapshot rows.
ORIGIN = "origin"
_REJECTED = "refused"
_ORDERS = star.FACT_ORDERS
_DATES = star.DIM_LAST_ORDER_DATE
_MERGE_KEYS = {
    _ORDERS.name: ["order_id"],
    star.FACT_ORDER_ITEMS.name: ["order_id", "order_item_id"],
    star.FACT_PAYMENTS.name: ["order_id", "payment_sequential"],
    star.FACT_REVIEWS.name: ["order_id", "review_id"],
    star.DIM_CUSTOMERS.name: ["customer_id"],
    star.DIM_PRODUCTS.name: ["product_id"],
    star.DIM_SELLERS.name: ["seller_id"],
    star.DIM_GEOLOCATION.name: list(star.DIM_GEOLOCATION.columns),
    _DATES.name: ["customer_id"],
}


def _get_latest_records(changes: DataFrame, merge_keys: list[str]) -> DataFrame:
    latest_origins = changes.groupBy(merge_keys).agg(F.max(ORIGIN).alias(ORIGIN))
    return filter_by_keys(changes, latest_origins, [*merge_keys, ORIGIN])


@dataclass(frozen=True)
class IncrementalStarSchema:
    """A merge-on-read star schema: a snapshot in ``base/`` and per-batch changes in ``batches/``.

    Each batch writes only its own rows and commits all its tables with one rename. Assumes a single
    writer. Reads aggregate over all batches, so reinitialise after each full refresh.
    """

    spark: SparkSession
    folder: str

    def start(self, output_dir: str) -> None:
        """Initialise the base snapshot from an output layer, replacing any existing state."""
        base_dfs = read_layer(self.spark, output_dir, _MERGE_KEYS)
        with files.staged(self.spark, self.folder) as staging:
            save_tables(self.spark, base_dfs, files.join(staging, "base"))

    def merge(self, landed_files: DataFrame) -> None:
        """Clean, model and merge one batch of landed files, rejecting any with missing columns."""
        batch_dirs = self._batches()
        batch_no = lit(len(batch_dirs)).alias("batch_no")

        def build_changes(table: star.StarTable) -> DataFrame:
            meta_cols = ["landed_at", "file_path"]
            records = landed.read_records(
                landed_files, table.source, meta_cols, complete_only=True
            )
            cleaned_df = table.with_flags(
                clean(records, table.source.keeping_unknown_columns())
            )
            return cleaned_df.select(
                *table.columns, struct(*meta_cols, batch_no).alias(ORIGIN)
            )

        dfs = {
            table.name: build_changes(table)
            for table in star.STAR_TABLES
            if table is not _DATES
        }
        rejected_files = landed.check_headers(landed_files).filter("NOT accepted")
        dfs[_REJECTED] = rejected_files.select("file_path", "missing_columns")
        target_dir = files.join(self.folder, "batches", f"{len(batch_dirs):010d}")
        with files.staged(self.spark, target_dir, replace=False) as staging:
            save_tables(self.spark, dfs, staging)
            upserts = self._brought(_ORDERS.name, [staging])
            all_versions = self._brought(_ORDERS.name, [*batch_dirs, staging])
            dates = changed_dates(
                filter_by_keys(
                    self._rows(_ORDERS.name, batch_dirs), upserts, ["order_id"]
                ),
                _get_latest_records(
                    filter_by_keys(all_versions, upserts, ["order_id"]), ["order_id"]
                ),
                self._rows(_DATES.name, batch_dirs).drop(ORIGIN),
                self._rows(_ORDERS.name, [*batch_dirs, staging]),
            )
            dates.withColumn(ORIGIN, batch_no).write.parquet(
                files.join(staging, _DATES.name)
            )

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a fact or dimension table."""
        return self._rows(table, self._batches()).drop(ORIGIN)

    def refused_files(self) -> DataFrame:
        """Return the ``file_path`` and ``missing_columns`` of every file rejected by a merge."""
        return self._brought(_REJECTED, self._batches()).distinct()

    def publish(self, output_dir: str) -> None:
        """Overwrite an output layer with the current star schema tables."""
        replace_layer(
            self.spark, {table: self.read(table) for table in _MERGE_KEYS}, output_dir
        )

    def report(self) -> DataFrame:
        """Report each column's null and distinct counts and its table's total and landed rows."""

        def distinct_count(name: str, _: str) -> str:
            return "NULL" if name == ORIGIN else f"count(DISTINCT {quoted(name)})"

        current_dfs = {
            table: self._rows(table, self._batches()) for table in _MERGE_KEYS
        }
        current_dfs[_DATES.name] = current_dfs[_DATES.name].withColumn(
            ORIGIN, lit(None)
        )
        column_stats = measure_columns(
            current_dfs,
            landed_rows=lambda *_: f"count({ORIGIN})",
            null_count=null_count,
            distinct_count=distinct_count,
        )
        return column_stats.filter(col("column_name") != ORIGIN).drop(
            "ordinal", "data_type"
        )

    def _batches(self) -> list[str]:
        root_dir = files.join(self.folder, "batches")
        return [
            files.join(root_dir, name)
            for name in files.list_subfolders(self.spark, root_dir)
        ]

    def _brought(self, table: str, batch_dirs: list[str]) -> DataFrame:
        return self.spark.read.parquet(
            *[files.join(batch_dir, table) for batch_dir in batch_dirs]
        )

    def _rows(self, table: str, batch_dirs: list[str]) -> DataFrame:
        snapshot = read_layer(self.spark, files.join(self.folder, "base"), [table])[
            table
        ]
        base_df = snapshot.withColumn(ORIGIN, lit(None))
        if not batch_dirs:
            return base_df
        changes = self._brought(table, batch_dirs)
        latest = _get_latest_records(changes, _MERGE_KEYS[table])
        if IS_DELETED in changes.columns:
            latest = latest.filter(~col(IS_DELETED)).drop(IS_DELETED)
        return filter_by_keys(
            base_df, changes, _MERGE_KEYS[table], keep=False
        ).unionByName(latest)
