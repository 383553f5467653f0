"""Product category and revenue reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from starcart import tables
from starcart.functions.casts import to_cents
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import add_window_columns
from starcart.shop import CATEGORY, Shop

_ENGLISH_CATEGORY = "product_category_name_english"


def products_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English category name and match status for each product dimension row."""
    shop = Shop(spark, data_dir)
    match_status = (
        when(col(CATEGORY).isNull(), "no_category")
        .when(col(_ENGLISH_CATEGORY).isNull(), "untranslated")
        .otherwise("translated")
    )
    return lookup_join(
        shop.cleaned(tables.PRODUCTS), shop.translations(), CATEGORY
    ).select(
        "product_id", CATEGORY, _ENGLISH_CATEGORY, match_status.alias("match_status")
    )


def _aggregate_product_sales(shop: Shop) -> DataFrame:
    return (
        shop.lines()
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(to_cents("price")).alias("revenue_cents"),
        )
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product ID."""
    shop = Shop(spark, data_dir)
    categorised_products = shop.products().filter(col(CATEGORY).isNotNull())
    rank_window = Window.partitionBy(CATEGORY).orderBy(
        desc("revenue_cents"), "product_id"
    )
    # Spark applies this limit per task before the shuffle, so large categories do not cause skew.
    top_products = (
        _aggregate_product_sales(shop)
        .join(categorised_products, "product_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )
    return lookup_join(top_products, shop.translations(), CATEGORY).select(
        col(CATEGORY).alias("category"),
        col(_ENGLISH_CATEGORY).alias("category_english"),
        "position",
        "product_id",
        "line_count",
        "revenue_cents",
    )


def product_abc(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share.

    A product is class A if higher-ranked products account for less than ``a_percent`` of total
    revenue, B if they account for less than ``b_percent``, and C otherwise.
    """
    product_revenue = (
        _aggregate_product_sales(Shop(spark, data_dir))
        .filter(col("revenue_cents") > 0)
        .select("product_id", "revenue_cents")
        .withColumns({"descending": -col("revenue_cents"), "products": lit(1)})
    )
    ranked = add_window_columns(
        product_revenue,
        groups=[],
        order=["descending", "product_id"],
        running={"position": "products", "cumulative": "revenue_cents"},
        total={"total": "revenue_cents"},
    )
    # Use decimals to keep comparisons exact at class boundaries and avoid overflow.
    scaled_prior_revenue = (col("cumulative") - col("revenue_cents")).cast(
        "decimal(30, 0)"
    ) * 100
    total = col("total").cast("decimal(30, 0)")
    abc_class = (
        when(scaled_prior_revenue < total * a_percent, "A")
        .when(scaled_prior_revenue < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue_cents",
        "position",
        (col("cumulative") / col("total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
