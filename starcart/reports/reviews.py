"""Reports on customer review scores and text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, struct

from starcart.functions.casts import not_null_flag
from starcart.functions.text import extract_terms
from starcart.operators.joins import lookup_join
from starcart.shop import (
    ANSWERED_AT,
    MESSAGE,
    Shop,
    days_late,
    is_low_score,
    valid_score,
)


def get_labelled_reviews(shop: Shop) -> DataFrame:
    """Return non-neutral reviews with a message; ``is_low`` is 1 for scores 1-2 and 0 for 4-5."""
    return (
        shop.reviews()
        .filter(col(MESSAGE).isNotNull() & col("review_score").isin(1, 2, 4, 5))
        .withColumn("is_low", is_low_score().cast("int"))
    )


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently answered review for each order.

    Ties are broken by creation date, review ID, score and then message, all descending, so the
    result is deterministic regardless of row order.
    """
    review_struct = struct(
        ANSWERED_AT, "review_creation_date", "review_id", "review_score", MESSAGE
    )
    return (
        Shop(spark, data_dir)
        .reviews()
        .groupBy("order_id")
        .agg(F.max(review_struct).alias("latest"), count("*").alias("review_rows"))
        .select("order_id", "latest.*", "review_rows")
        .select(
            "order_id",
            "review_id",
            not_null_flag(MESSAGE).alias("has_review"),
            "review_score",
            MESSAGE,
            ANSWERED_AT,
            "review_rows",
        )
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days delivered past the estimated date (negative if early)."""
    shop = Shop(spark, data_dir)
    # Replace the message with a flag before the join to avoid shuffling free text.
    scored_reviews = (
        shop.reviews()
        .filter(valid_score().isNotNull())
        .select("order_id", "review_score", not_null_flag(MESSAGE).alias("has_review"))
    )
    delays = shop.orders().select("order_id", days_late().alias("delay_days"))
    return (
        lookup_join(scored_reviews, delays, "order_id", "inner")
        .groupBy("delay_days")
        .agg(
            count("*").alias("review_count"),
            avg("review_score").alias("mean_score"),
            avg(is_low_score().cast("int")).alias("low_share"),
            avg("has_review").alias("comment_share"),
        )
    )


def compute_term_lift(labelled_reviews: DataFrame, min_messages: int) -> DataFrame:
    """Compute each term's lift in low- versus high-score reviews from ``get_labelled_reviews``."""
    is_low = col("is_low") == 1
    count_aggs = [
        count_if(is_low).alias("low_messages"),
        count_if(~is_low).alias("high_messages"),
    ]
    label_totals = labelled_reviews.agg(struct(*count_aggs)).scalar()

    def smoothed_rate(count_col: str) -> Column:
        return (col(count_col) + 1) / (col("all")[count_col] + 2)

    lift = smoothed_rate("low_messages") / smoothed_rate("high_messages")
    return (
        labelled_reviews.select("is_low", explode(extract_terms(MESSAGE)).alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
        .filter(col("low_messages") + col("high_messages") >= min_messages)
        .withColumn("all", label_totals)
        .withColumn("complaint_lift", lift)
        .drop("all")
    )


def complaint_terms(
    spark: SparkSession, data_dir: str, min_messages: int = 5
) -> DataFrame:
    """Find terms that distinguish negative from positive reviews, ignoring case but not accents."""
    return compute_term_lift(get_labelled_reviews(Shop(spark, data_dir)), min_messages)
