"""Jobs that rebuild a single processed or star schema table without touching the others.

Each job reads one export table from ``data_dir``, overwrites its own tables in the lake at
``lake_dir`` and returns the written data. Without a ``lake_dir`` it writes to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from starcart import tables
from starcart.operators import star
from starcart.operators.cleaning import DEFAULT_RULES, CleaningRules, KeyPolicy, clean
from starcart.shop import Shop
from starcart.sources import files
from starcart.sources.layers import Lake, replace_parquet
from starcart.sources.scratch import scratch_path
from starcart.tables import TableSpec


class Publisher:
    """Publishes individual tables from an export to a data lake."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None = None,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._shop = Shop(spark, data_dir)
        self._lake = Lake(lake_dir or scratch_path(spark, "lake"))
        self._rules = rules

    def cleaned(self, spec: TableSpec) -> DataFrame:
        """Clean one table and overwrite it in the processed layer."""
        return replace_parquet(
            self._clean(spec), files.join(self._lake.processed, spec.name)
        )

    def last_order_dates(self) -> DataFrame:
        """Overwrite the last order date table in the processed layer."""
        dates = star.last_order_dates(self._clean(tables.ORDERS))
        return replace_parquet(
            dates, files.join(self._lake.processed, star.LAST_ORDER_DATE)
        )

    def star_table(self, table: star.StarTable) -> DataFrame:
        """Overwrite one fact or dimension table and its upstream processed table."""
        processed_df = (
            self.last_order_dates() if table.aggregate else self.cleaned(table.source)
        )
        return replace_parquet(
            table.build(processed_df), files.join(self._lake.output, table.name)
        )

    def _clean(self, spec: TableSpec) -> DataFrame:
        return clean(self._shop.raw(spec), spec, self._rules)


def clean_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write customer accounts that have an ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.CUSTOMERS)


def clean_geolocation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write geolocation points with a parseable latitude and longitude to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.GEOLOCATION)


def clean_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed order items that have an order ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.ORDER_ITEMS)


def clean_order_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed payments that have an order ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.PAYMENTS)


def clean_order_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed reviews that have an order ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.REVIEWS)


def clean_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed orders that have an ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.ORDERS)


def clean_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed products that have an ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.PRODUCTS)


def clean_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write sellers that have an ID to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.SELLERS)


def category_translation_passthrough(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the category lookup table to the processed layer unchanged."""
    return Publisher(spark, data_dir, lake_dir).cleaned(tables.CATEGORY_TRANSLATION)


def last_order_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each customer account's latest purchase timestamp to the processed layer."""
    return Publisher(spark, data_dir, lake_dir).last_order_dates()


def fact_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish orders with parsed timestamps; is_delivered depends only on the delivery time."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.FACT_ORDERS)


def fact_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish order items with numeric price and freight."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.FACT_ORDER_ITEMS)


def fact_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish individual payments with typed sequence, installments and value."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.FACT_PAYMENTS)


def fact_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish reviews with typed score and timestamps; has_review flags those with a message."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.FACT_REVIEWS)


def dim_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish customer accounts, keeping zip prefixes as strings to preserve leading zeros."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.DIM_CUSTOMERS)


def dim_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish products with typed counts, weight and size, and untranslated categories."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.DIM_PRODUCTS)


def dim_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish sellers and their addresses."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.DIM_SELLERS)


def dim_geolocation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish geolocation points that have both coordinates; a zip prefix can have many."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.DIM_GEOLOCATION)


def dim_last_order_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish each customer account's latest purchase timestamp."""
    return Publisher(spark, data_dir, lake_dir).star_table(star.DIM_LAST_ORDER_DATE)


def key_presence_flag(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the order fact table, keeping all rows and replacing the ID with a presence flag."""
    rules = CleaningRules(key_policy=KeyPolicy.FLAG)
    return Publisher(spark, data_dir, lake_dir, rules).star_table(star.FACT_ORDERS)
