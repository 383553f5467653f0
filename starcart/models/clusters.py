"""K-means clustering of customers and their locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from starcart.geo.centres import count_by_centre, get_prefix_centres
from starcart.operators.kmeans import fit_centres, nearest_centre
from starcart.reports.customers import compute_rfm_metrics
from starcart.shop import EXPORT_DATE, Shop
from starcart.sources.scratch import materialize


def depot_placement(spark: SparkSession, data_dir: str, depots: int = 8) -> DataFrame:
    """Place depots by clustering account locations, and assign each zip prefix to the nearest one.

    Distance is Euclidean in degrees, and each prefix is weighted by its account count. Depots are
    numbered from south to north.
    """
    shop = Shop(spark, data_dir)
    locations = materialize(
        count_by_centre(
            shop.accounts(),
            "customer_zip_code_prefix",
            get_prefix_centres(shop),
            "account_count",
        )
    )
    centres = fit_centres(locations, ["lat", "lng"], col("account_count"), depots)
    coords = lit([list(centre) for centre in centres]).cast("array<array<double>>")[
        col("depot")
    ]
    return locations.withColumn(
        "depot", nearest_centre(["lat", "lng"], centres)
    ).withColumns({"depot_lat": coords[0], "depot_lng": coords[1]})


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM). Segment 0 purchased most recently.

    Each feature is transformed with ``ln(1 + value)`` and standardised, so that neither its scale
    nor a few high-spend outliers dominate the clusters.
    """
    rfm_df = materialize(compute_rfm_metrics(Shop(spark, data_dir), as_of))
    log_features = {
        f"scaled_{name}": log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "paid_cents")
    }
    moments = rfm_df.agg(
        *[
            array(F.round(avg(x), 9), F.round(stddev_pop(x), 9))
            for x in log_features.values()
        ]
    ).first()
    scaled_df = rfm_df.withColumns(
        {
            name: (value - mean) / stddev if stddev else lit(0.0)
            for (name, value), (mean, stddev) in zip(log_features.items(), moments)
        }
    )
    features = list(log_features)
    centres = fit_centres(scaled_df, features, lit(1), segments)
    return scaled_df.select(
        *rfm_df.columns, nearest_centre(features, centres).alias("segment")
    )
