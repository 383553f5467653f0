"""Distances between sellers and customers, measured between the centres of their zip prefixes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor

from starcart.functions.columns import coalesce_zero
from starcart.functions.sphere import great_circle_km
from starcart.geo.centres import ZIP_PREFIX, count_by_centre, get_prefix_centres
from starcart.operators.joins import lookup_join
from starcart.operators.nearest import find_nearest_sites
from starcart.shop import Shop
from starcart.sources.scratch import materialize

_CUSTOMER_PREFIX = "customer_zip_code_prefix"
_SELLER_PREFIX = "seller_zip_code_prefix"


def geocode_sellers_and_accounts(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Return sellers and accounts enriched with the coordinates that ``shipping_km`` needs."""
    centres = get_prefix_centres(shop)
    origins = centres.toDF(_SELLER_PREFIX, "from_lat", "from_lng")
    destinations = centres.toDF(_CUSTOMER_PREFIX, "to_lat", "to_lng")
    return (
        lookup_join(shop.sellers(), origins, _SELLER_PREFIX),
        lookup_join(shop.accounts(), destinations, _CUSTOMER_PREFIX),
    )


def shipping_km() -> Column:
    """Return the distance between a geocoded seller and account, or null if either is unknown."""
    return great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")


def lines_with_distance(shop: Shop) -> DataFrame:
    """Return all order lines enriched with their order's columns and ``distance_km``."""
    sellers, accounts = geocode_sellers_and_accounts(shop)
    orders = lookup_join(shop.orders(), accounts, "customer_id")
    lines = lookup_join(shop.lines(), sellers, "seller_id")
    return lookup_join(lines, orders, "order_id").withColumn(
        "distance_km", shipping_km()
    )


def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 100
) -> DataFrame:
    """Compute mean freight and price per distance band, with a null band for unknown distances."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return (
        lines_with_distance(Shop(spark, data_dir))
        .groupBy(band.alias("band_km"))
        .agg(
            count("*").alias("line_count"),
            avg("distance_km").alias("mean_km"),
            avg("freight_value").alias("mean_freight"),
            avg("price").alias("mean_price"),
        )
    )


def nearest_seller(
    spark: SparkSession, data_dir: str, radius_km: int = 50
) -> DataFrame:
    """Find each customer zip prefix's nearest seller prefix and count sellers within the radius."""
    shop = Shop(spark, data_dir)
    centres = get_prefix_centres(shop)
    customer_centres = count_by_centre(
        shop.accounts(), _CUSTOMER_PREFIX, centres, "account_count"
    )
    customer_centres = materialize(
        customer_centres.withColumnRenamed(ZIP_PREFIX, "place")
    )
    seller_centres = count_by_centre(shop.sellers(), _SELLER_PREFIX, centres, "weight")
    nearest = find_nearest_sites(
        customer_centres,
        seller_centres.withColumnRenamed(ZIP_PREFIX, "site"),
        radius_km,
    )
    return customer_centres.join(nearest, "place", "left").select(
        col("place").alias(_CUSTOMER_PREFIX),
        "account_count",
        col("site").alias(_SELLER_PREFIX),
        "distance_km",
        coalesce_zero("weight_within").alias(f"sellers_within_{radius_km}km"),
    )
