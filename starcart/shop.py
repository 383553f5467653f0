"""Views of the marketplace tables used by reports and models."""

import hashlib
from collections.abc import Iterable
from datetime import date
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from starcart import tables
from starcart.concurrency import map_concurrently
from starcart.functions.casts import finite
from starcart.functions.columns import quoted
from starcart.functions.times import calendar_days, elapsed_days
from starcart.operators.cleaning import apply_types, clean
from starcart.operators.joins import lookup_join
from starcart.sources import files
from starcart.sources.csv_files import read_csv
from starcart.sources.landed import read_drops
from starcart.sources.layers import Lake
from starcart.tables import ColumnType, TableSpec

# Default as-of date for reports.
EXPORT_DATE = date(2024, 1, 1)

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
CATEGORY = "product_category_name"
MESSAGE = "review_comment_message"
ANSWERED_AT = "review_answer_timestamp"
SOURCE_ROWS = "source_rows"

_HAS_VALID_COORDINATES = "abs(lat) <= 90 AND abs(lng) <= 180"


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery; negative if delivered early."""
    return calendar_days(ESTIMATED_DELIVERY, DELIVERED_AT)


def valid_score() -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    return when(col("review_score").between(1, 5), col("review_score"))


def is_low_score() -> Column:
    return col("review_score").isin(1, 2)


def merge_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key deterministically, taking each column's minimum non-null value."""
    value_columns = [quoted(name) for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *[expr(f"min({name}) AS {name}") for name in value_columns]
    )


def _as_points(geolocation: DataFrame) -> DataFrame:
    columns = list(tables.GEOLOCATION.columns)
    return geolocation.select(columns).toDF(
        *[name.removeprefix("geolocation_") for name in columns]
    )


class Shop:
    """Reads tables from a folder containing a CSV or Parquet export, or a data lake layer.

    String columns from an export or raw layer are cast on read; a processed layer is already typed.
    The views apply the same rules to every source:

    * rows without a key are dropped, and unparseable or non-finite values become null;
    * order items, payments, reviews and geolocation points are not deduplicated;
    * orders, accounts, products and sellers are deduplicated by id, so joins to them never fan
      out. Duplicates are merged by taking each column's minimum non-null value.

    Deduplicated tables are read from the sibling reporting layer if it is up to date.
    """

    def __init__(self, spark: SparkSession, data_dir: str, use_reporting: bool = True):
        self._spark = spark
        self._data_dir = data_dir
        self._use_reporting = use_reporting
        self._opened: dict[str, DataFrame] = {}

    def origin(self) -> str:
        """Return a source fingerprint that changes whenever an export table's files change."""
        listings = [
            files.list_entries(self._spark, files.join(self._data_dir, entry.name))
            for entry in files.list_entries(self._spark, self._data_dir)
            if entry.name.startswith(tuple(tables.MANIFEST))
        ]
        return f"_origin-{hashlib.sha256(repr(listings).encode()).hexdigest()[:16]}"

    @cached_property
    def _reporting_dir(self) -> str | None:
        is_root = not urlsplit(self._data_dir).path.strip("/")
        folder = Lake(files.parent(self._data_dir)).reporting
        if is_root or not (self._use_reporting and files.exists(self._spark, folder)):
            return None
        return (
            folder
            if files.exists(self._spark, files.join(folder, self.origin()))
            else None
        )

    def reporting_table(self, name: str) -> DataFrame | None:
        """Read a reporting table, or return None if the layer is disabled, missing or stale."""
        folder = self._reporting_dir
        return self._spark.read.parquet(files.join(folder, name)) if folder else None

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, without casting or cleaning."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        spark = self._spark
        path = files.join(self._data_dir, name)
        if files.exists(spark, f"{path}.parquet"):
            return spark.read.parquet(f"{path}.parquet")
        if files.exists(spark, path):
            is_csv = files.has_matching_files(spark, path, "*.csv")
            return read_csv(spark, path) if is_csv else spark.read.parquet(path)
        source_file = files.join(self._data_dir, tables.MANIFEST.get(name, name))
        if files.exists(spark, source_file):
            return read_csv(spark, source_file)
        raise FileNotFoundError(f"{self._data_dir} has no table {name}")

    def raw(self, spec: TableSpec) -> DataFrame:
        """Return an export table as stored, without casting or cleaning."""
        return self.table(spec.name)

    def raw_tables(
        self, specs: Iterable[TableSpec] = tables.EXPORT_TABLES
    ) -> dict[str, DataFrame]:
        """Load export tables concurrently and return them keyed by name."""
        specs_by_name = {spec.name: spec for spec in specs}
        return map_concurrently(
            self._spark, lambda _, spec: self.raw(spec), specs_by_name
        )

    def cleaned(self, spec: TableSpec) -> DataFrame:
        """Return a table cleaned as in the processed layer, preserving NaN values."""
        return clean(self.raw(spec), spec)

    def finite(self, spec: TableSpec) -> DataFrame:
        """Return a cleaned table with NaN and infinite values replaced by null."""
        double_cols = [
            name for name, dtype in spec.columns.items() if dtype is ColumnType.DOUBLE
        ]
        return self.cleaned(spec).withColumns(
            {name: finite(name) for name in double_cols}
        )

    def _merged(self, spec: TableSpec) -> DataFrame:
        reporting_df = self.reporting_table(spec.name)
        if reporting_df is None:
            return merge_duplicates(self.finite(spec), spec.key)
        return reporting_df.filter(col(SOURCE_ROWS) > 0).select(*spec.columns)

    def lines(self) -> DataFrame:
        """Return order items, one row per unit sold."""
        return self.finite(tables.ORDER_ITEMS)

    def payments(self) -> DataFrame:
        """Return one row per payment. An order may have multiple payments."""
        return self.finite(tables.PAYMENTS)

    def reviews(self) -> DataFrame:
        """Return one row per review. An order may have multiple reviews."""
        return self.finite(tables.REVIEWS)

    def orders(self) -> DataFrame:
        """Return one row per ``order_id``, regardless of status."""
        return self._merged(tables.ORDERS)

    def accounts(self) -> DataFrame:
        """Return one row per ``customer_id``. A customer may have multiple accounts."""
        return self._merged(tables.CUSTOMERS)

    def products(self) -> DataFrame:
        """Return one row per ``product_id``."""
        return self._merged(tables.PRODUCTS)

    def sellers(self) -> DataFrame:
        """Return one row per ``seller_id``."""
        return self._merged(tables.SELLERS)

    def translations(self) -> DataFrame:
        """Return the English translations of category names."""
        return self.raw(tables.CATEGORY_TRANSLATION).select(
            *tables.CATEGORY_TRANSLATION.columns
        )

    def points(self) -> DataFrame:
        """Return geolocation rows with valid coordinates: zip_code_prefix, lat, lng, city, state."""
        return _as_points(self.cleaned(tables.GEOLOCATION)).filter(
            _HAS_VALID_COORDINATES
        )

    def points_or_nulls(self) -> DataFrame:
        """Return all geolocation rows with invalid coordinates nulled, so counts skip parsing."""
        typed_df = apply_types(self.raw(tables.GEOLOCATION), tables.GEOLOCATION)
        return _as_points(typed_df).withColumns(
            {
                axis: expr(f"IF({_HAS_VALID_COORDINATES}, {axis}, NULL)")
                for axis in ("lat", "lng")
            }
        )

    def dated_orders(self) -> DataFrame:
        """Return orders with a non-null purchase timestamp."""
        return self.orders().filter(col(PURCHASED_AT).isNotNull())

    def delivered_orders(self) -> DataFrame:
        """Return orders delivered at or after their purchase time, adding ``delivery_days``."""
        return (
            self.orders()
            .filter(col(DELIVERED_AT) >= col(PURCHASED_AT))
            .withColumn("delivery_days", elapsed_days(PURCHASED_AT, DELIVERED_AT))
        )

    def with_accounts(self, orders: DataFrame) -> DataFrame:
        """Left join ``orders`` to accounts. Account columns are null for unmatched orders."""
        return lookup_join(orders, self.accounts(), "customer_id")

    def with_persons(self, orders: DataFrame) -> DataFrame:
        """Join ``orders`` to accounts, keeping only rows with a ``customer_unique_id``."""
        return self.with_accounts(orders).filter(col(CUSTOMER_UNIQUE_ID).isNotNull())

    def order_updates(self) -> DataFrame:
        """Return the untyped change feed of order updates since the export."""
        return self.table("order_updates")

    def landed_files(self) -> DataFrame:
        """Return export files from small file drops: file_path, landed_at and the full file_text.

        Reads the subfolders of ``drops`` if it exists, otherwise the ``landed_files`` table.
        """
        drops_dir = files.join(self._data_dir, "drops")
        if files.exists(self._spark, drops_dir):
            return read_drops(self._spark, drops_dir)
        return self.table("landed_files")
