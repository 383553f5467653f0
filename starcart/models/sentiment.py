"""Review sentiment classification based on the terms in the full message text."""

import math
from datetime import date

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, to_date, unwrap_udt

from starcart.functions.text import extract_terms
from starcart.models import CUTOFF
from starcart.reports.reviews import get_labelled_reviews
from starcart.shop import ANSWERED_AT, MESSAGE, Shop

_TERM_BUCKETS = 2**17


def _vectorize_reviews(reviews: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="held", numFeatures=_TERM_BUCKETS, binary=True
    )
    return hashing_tf.transform(reviews.withColumn("terms", extract_terms(MESSAGE)))


def _fit_log_odds(training_df: DataFrame) -> tuple[float, np.ndarray]:
    """Fit Naive Bayes and return the prior log odds of a low score and each term bucket's weight.

    Smoothing adds one pseudocount per term, split between the classes by their share of all terms.
    MLlib smooths both classes equally, which biases every rare term towards the minority class.
    """
    message_counts = np.zeros(2)
    doc_freqs = np.zeros((2, _TERM_BUCKETS))
    class_stats = training_df.groupBy("is_low").agg(
        F.count("*"), Summarizer.numNonZeros(col("held"))
    )
    for is_low, count, bucket_counts in class_stats.collect():
        message_counts[is_low], doc_freqs[is_low] = count, bucket_counts.toArray()
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    high_log_freqs, low_log_freqs = np.log1p(doc_freqs / class_shares)
    return (
        math.log((message_counts[1] + 1) / (message_counts[0] + 1)),
        low_log_freqs - high_log_freqs,
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict low scores from message text alone for reviews answered on or after ``cutoff``.

    The model is trained on earlier reviews in a single pass. Feature hashing keeps its size fixed
    regardless of vocabulary size, and scoring requires no shuffle.
    """
    reviews = _vectorize_reviews(get_labelled_reviews(Shop(spark, data_dir)))
    prior, weights = _fit_log_odds(reviews.filter(to_date(ANSWERED_AT) < cutoff))

    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="held", outputCol="evidence"
    )
    term_weights = unwrap_udt("evidence")["values"]
    log_odds = aggregate(term_weights, lit(prior), lambda acc, weight: acc + weight)
    return scaler.transform(reviews.filter(to_date(ANSWERED_AT) >= cutoff)).select(
        "review_id",
        "order_id",
        "is_low",
        (1 / (1 + exp(-log_odds))).alias("low_probability"),
    )
