"""Topic modelling of complaints with latent Dirichlet allocation (LDA).

All terms are kept and weighted by their association with low scores, so no stop word list is needed.
Terms are hashed into a fixed number of buckets, so the model's size is bounded for any vocabulary.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_sort,
    col,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from starcart.functions.columns import mode_from_counts
from starcart.functions.text import extract_terms
from starcart.operators.joins import literal_rows, lookup_join
from starcart.operators.kmeans import repartition_deterministically
from starcart.reports.reviews import get_labelled_reviews, compute_term_lift
from starcart.shop import MESSAGE, Shop
from starcart.sources.scratch import materialize, materialize_counted

_TERM_BUCKETS = 2**16
# A term gets half weight at this lift (its likelihood in complaints relative to positive reviews).
_MIN_TERM_LIFT = 3.0
# A term in this many complaints also gets half weight, as rare terms may have high lift by chance.
_MIN_TERM_MESSAGES = 10
_ITERATIONS = 25
# A poor initialisation can merge two topics, so try several seeds and keep the best log likelihood.
_SEEDS = range(3)
_LABEL_SCHEMA = "terms array<string>, topic int, topic_terms string, topic_share double"


def _term_bucket(term: Column | str) -> Column:
    return pmod(xxhash64(term), lit(_TERM_BUCKETS)).cast("string")


def _collect_used_buckets(reviews: DataFrame) -> list[Row]:
    """Collect the ID, most frequent term and weight of each bucket that occurs in a complaint."""
    lift_weight = 1 / (1 + (_MIN_TERM_LIFT / col("complaint_lift")) ** 4)
    frequency_weight = col("low_messages") / (col("low_messages") + _MIN_TERM_MESSAGES)
    weight = frequency_weight * when(col("high_messages") == 0, 1.0).otherwise(
        lift_weight
    )
    mean_weight = F.sum(weight * col("low_messages")) / F.sum("low_messages")
    return sorted(
        compute_term_lift(reviews, min_messages=1)
        .filter("low_messages > 0")
        .groupBy(_term_bucket("term").alias("bucket"))
        .agg(mode_from_counts("term", "low_messages"), mean_weight.cast("float"))
        .collect()
    )


def _label_term_sets(
    term_sets: DataFrame, term_set_count: int, buckets: list[Row], topics: int
) -> DataFrame:
    """Fit LDA on all term sets and label each set with its dominant topic."""
    bucket_ids, bucket_terms, weights = zip(*buckets)
    vectorizer = CountVectorizerModel.from_vocabulary(bucket_ids, "buckets", "counts")
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features"
    )
    partitioned_df = repartition_deterministically(term_sets, term_set_count, ["terms"])
    hashed_df = partitioned_df.withColumn(
        "buckets", transform("terms", lambda term: _term_bucket(term))
    )
    vectors = scaler.transform(vectorizer.transform(hashed_df))
    lda = LDA(
        k=topics,
        maxIter=_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
    )
    models = [lda.fit(vectors, {lda.seed: seed}) for seed in _SEEDS]
    best_model = max(models, key=lambda model: model.logLikelihood(vectors))
    topic_names = [
        " ".join(bucket_terms[index] for index in topic.termIndices)
        for topic in sorted(best_model.describeTopics(5).collect())
    ]
    mixture = col("mixture")
    dominant_topic = (array_position(mixture, array_max(mixture)) - 1).cast("int")
    return (
        best_model.transform(vectors)
        .select("terms", vector_to_array(col("topicDistribution")).alias("mixture"))
        .select(
            "terms",
            dominant_topic.alias("topic"),
            lit(topic_names)[dominant_topic].alias("topic_terms"),
            F.round(array_max(mixture), 4).alias("topic_share"),
        )
    )


def complaint_topics(spark: SparkSession, data_dir: str, topics: int = 5) -> DataFrame:
    """Label every review that has a message and a score of 1 or 2 with its dominant topic.

    ``topic_terms`` holds the topic's five most probable terms, and ``topic_share`` is the topic's
    proportion of the message. All three columns are null only if the message contains no letters.
    """
    reviews = get_labelled_reviews(Shop(spark, data_dir))
    sorted_terms = array_sort(extract_terms(MESSAGE)).alias("terms")
    complaints = materialize(
        reviews.filter("is_low = 1").select("review_id", "order_id", sorted_terms)
    )
    # Deduplicate term sets before fitting, so copy-pasted text cannot form its own topic.
    term_sets, term_set_count = materialize_counted(
        complaints.select("terms").filter(size("terms") > 0).distinct()
    )
    if term_set_count:
        labels = _label_term_sets(
            term_sets, term_set_count, _collect_used_buckets(reviews), topics
        )
    else:
        labels = literal_rows(spark, [], _LABEL_SCHEMA)
    return lookup_join(complaints, labels, "terms").drop("terms")
