"""Zip prefix centres and geolocation outlier detection.

A prefix's centre is the exact median latitude and longitude of its points, which is robust to
outliers. Points are not deduplicated first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from starcart.functions.columns import mode_from_counts
from starcart.functions.sphere import great_circle_km
from starcart.operators.joins import lookup_join
from starcart.operators.quantiles import Quantile, exact_quantiles
from starcart.shop import Shop
from starcart.sources.layers import replace_parquet
from starcart.sources.scratch import materialize, scratch_path

ZIP_PREFIX = "zip_code_prefix"
ZIP_CENTRES = "zip_centres"


def _get_points_with_prefix(shop: Shop) -> DataFrame:
    return shop.points().filter(col(ZIP_PREFIX).isNotNull())


def _compute_median_coordinates(points: DataFrame) -> DataFrame:
    return exact_quantiles(
        points, [ZIP_PREFIX], {axis: Quantile(axis, 0.5) for axis in ("lat", "lng")}
    )


def get_prefix_centres(shop: Shop) -> DataFrame:
    """Read or materialize ``zip_code_prefix``, ``lat`` and ``lng`` for each prefix with points."""
    stored_centres = shop.reporting_table(ZIP_CENTRES)
    if stored_centres is not None:
        return stored_centres
    return materialize(
        _compute_median_coordinates(
            shop.points_or_nulls().filter(isnotnull(ZIP_PREFIX))
        ).dropna()
    )


def count_by_centre(
    df: DataFrame, prefix_column: str, centres: DataFrame, count_column: str
) -> DataFrame:
    """Count the rows of ``df`` per zip prefix and inner join the counts to ``centres``."""
    counts = df.groupBy(col(prefix_column).alias(ZIP_PREFIX)).agg(
        count("*").alias(count_column)
    )
    return centres.join(counts, ZIP_PREFIX)


def zip_centres(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write one row per zip prefix, with its centre and most frequent city and state.

    Unlike the geolocation dimension, this table can be joined without fan-out.
    """
    points = materialize(_get_points_with_prefix(Shop(spark, data_dir)))
    point_counts = points.groupBy(ZIP_PREFIX).agg(
        count("*").alias("row_count"),
        count_distinct("lat", "lng").alias("distinct_points"),
    )
    city_state_modes = (
        points.groupingSets(
            [[ZIP_PREFIX, "city"], [ZIP_PREFIX, "state"]], ZIP_PREFIX, "city", "state"
        )
        .agg(count("*").alias("rows"))
        .groupBy(ZIP_PREFIX)
        .agg(
            mode_from_counts("city", "rows").alias("city"),
            mode_from_counts("state", "rows").alias("state"),
        )
    )
    dimension = point_counts.join(_compute_median_coordinates(points), ZIP_PREFIX).join(
        city_state_modes, ZIP_PREFIX
    )
    return replace_parquet(
        dimension, table_dir or scratch_path(spark, "dim_zip_centres")
    )


def geolocation_outliers(
    spark: SparkSession, data_dir: str, max_km: float = 100.0
) -> DataFrame:
    """List the distinct points that lie more than ``max_km`` from their zip prefix's centre."""
    points = materialize(
        _get_points_with_prefix(Shop(spark, data_dir)).select(ZIP_PREFIX, "lat", "lng")
    )
    centres = materialize(_compute_median_coordinates(points)).toDF(
        ZIP_PREFIX, "centre_lat", "centre_lng"
    )
    return (
        lookup_join(points, centres, ZIP_PREFIX, "inner")
        .withColumn(
            "distance_km", great_circle_km("lat", "lng", "centre_lat", "centre_lng")
        )
        .filter(col("distance_km") > max_km)
        .groupBy(ZIP_PREFIX, "lat", "lng")
        .agg(count("*").alias("row_count"), F.max("distance_km").alias("distance_km"))
    )
