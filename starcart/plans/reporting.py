"""The reporting layer: precomputed tables shared by all reports.

It has one row per customer account, product, seller and order, plus the zip prefix centres.
``Shop`` uses it instead of the export if it is stored alongside the export and was built
from the same files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, when

from starcart import tables
from starcart.geo.centres import ZIP_CENTRES, get_prefix_centres
from starcart.operators.joins import lookup_join, union_all
from starcart.shop import CATEGORY, SOURCE_ROWS, Shop
from starcart.sources import files
from starcart.sources.layers import Lake, read_layer, save_tables
from starcart.sources.scratch import scratch_path
from starcart.tables import TableSpec


def _build_dimension(shop: Shop, spec: TableSpec, child_df: DataFrame) -> DataFrame:
    """Return one row per key in the source table or ``child_df``, taking each column's minimum."""
    source_df = shop.finite(spec).withColumn("is_own", lit(True))
    attribute_cols = [name for name in spec.columns if name != spec.key]
    conflicts = [when(F.min(name) != F.max(name), name) for name in attribute_cols]
    return (
        source_df.unionByName(
            child_df.select(spec.key).dropna(), allowMissingColumns=True
        )
        .groupBy(spec.key)
        .agg(
            *[F.min(name).alias(name) for name in attribute_cols],
            count("is_own").alias(SOURCE_ROWS),
            concat_ws(",", *conflicts).alias("conflicting_columns"),
        )
    )


def build_reporting_layer(
    spark: SparkSession, data_dir: str, reporting_dir: str
) -> None:
    """Rebuild and overwrite the reporting layer from the tables in ``data_dir``."""
    shop = Shop(spark, data_dir, use_reporting=False)
    source_marker = shop.origin()
    centres = get_prefix_centres(shop)
    order_items = shop.lines()

    def add_coordinates(dim_df: DataFrame, zip_prefix_col: str) -> DataFrame:
        return lookup_join(
            dim_df, centres.toDF(zip_prefix_col, "lat", "lng"), zip_prefix_col
        )

    customers = _build_dimension(shop, tables.CUSTOMERS, shop.cleaned(tables.ORDERS))
    products = _build_dimension(shop, tables.PRODUCTS, order_items)
    sellers = _build_dimension(shop, tables.SELLERS, order_items)
    dfs = {
        tables.CUSTOMERS.name: add_coordinates(customers, "customer_zip_code_prefix"),
        tables.PRODUCTS.name: lookup_join(products, shop.translations(), CATEGORY),
        tables.SELLERS.name: add_coordinates(sellers, "seller_zip_code_prefix"),
        tables.ORDERS.name: _build_dimension(shop, tables.ORDERS, order_items),
        ZIP_CENTRES: centres,
    }
    with files.staged(spark, reporting_dir) as staging:
        save_tables(spark, dfs, staging)
        files.touch(spark, files.join(staging, source_marker))


def conformed_dimensions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the conformed dimensions for reporting and return their members.

    Every foreign key matches exactly one row. An ID referenced by orders or order items but missing
    from its own table gets a placeholder row with null attributes. ``conflicting_columns`` lists
    the columns whose values differ between source rows with the same ID.
    """
    reporting_dir = Lake(lake_dir or scratch_path(spark, "lake")).reporting
    build_reporting_layer(spark, data_dir, reporting_dir)
    reporting_dfs = read_layer(spark, reporting_dir)

    def select_members(
        dimension: str, spec: TableSpec, *attribute_exprs: str
    ) -> DataFrame:
        member_exprs = [f"'{dimension}'", spec.key, SOURCE_ROWS, "conflicting_columns"]
        attribute_cols = [
            "zip_code_prefix",
            "lat",
            "lng",
            "category",
            "category_english",
        ]
        return (
            reporting_dfs[spec.name]
            .selectExpr(*member_exprs, *attribute_exprs)
            .toDF("dimension", "member_id", *member_exprs[2:], *attribute_cols)
        )

    geo_exprs = ["lat", "lng", "NULL", "NULL"]
    null_geo_exprs = ["NULL"] * 3
    return union_all(
        [
            select_members(
                "customer", tables.CUSTOMERS, "customer_zip_code_prefix", *geo_exprs
            ),
            select_members(
                "product",
                tables.PRODUCTS,
                *null_geo_exprs,
                CATEGORY,
                f"{CATEGORY}_english",
            ),
            select_members(
                "seller", tables.SELLERS, "seller_zip_code_prefix", *geo_exprs
            ),
        ]
    )
