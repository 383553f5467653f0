"""City name standardisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, upper

from starcart import tables
from starcart.functions.columns import mode_from_counts
from starcart.functions.text import normalized_text_key
from starcart.operators.joins import lookup_join, union_all
from starcart.shop import Shop
from starcart.sources.scratch import materialize

_ADDRESS_COLUMNS = (
    (tables.CUSTOMERS, "customer_state", "customer_city"),
    (tables.SELLERS, "seller_state", "seller_city"),
    (tables.GEOLOCATION, "geolocation_state", "geolocation_city"),
)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a city to its most frequent spelling within the state.

    Spellings are grouped if they differ only in case, accents, spacing or Unicode form. They are
    aggregated first, so normalisation runs once per spelling rather than once per row.
    """
    shop = Shop(spark, data_dir)
    addresses = union_all(
        [
            shop.raw(spec).select(*columns).toDF("state", "city")
            for spec, *columns in _ADDRESS_COLUMNS
        ]
    )
    spellings = materialize(
        addresses.dropna()
        .groupBy(upper("state").alias("state"), "city")
        .agg(count("*").alias("row_count"))
        .withColumn("city_key", normalized_text_key("city"))
    )
    group_keys = ["state", "city_key"]
    standard_city = mode_from_counts("city", "row_count").alias("standard_city")
    standard_spellings = spellings.groupBy(*group_keys).agg(standard_city)
    return lookup_join(spellings, standard_spellings, group_keys).select(
        "state", "city", "city_key", "row_count", "standard_city"
    )
