"""Queries that run each operator with its production settings on the tables in a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from starcart.llm import (
    bpe,
    embedding_dedup,
    extraction,
    lm_scoring,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    toxicity,
)
from starcart.llm.corpus import read_table
from starcart.llm.examples import is_held_out

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3)
NUM_SHARDS = 256
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _select_predictions(
    docs: DataFrame, score: Column, threshold: float, *extra_columns: Column
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return docs.select(
        "doc_id", held_out, score.alias("score"), predicted, *extra_columns
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier, excluding the labels of held-out documents."""
    labels = _read_training_labels(spark, folder, "toxic")
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit the quality classifier, excluding the labels of held-out documents."""
    labels = _read_training_labels(spark, folder, "quality")
    return quality.fit_quality(read_table(spark, folder, "documents"), labels)


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary, by default from ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(folder, RANK_FILE))


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return lm_scoring.cross_entropy_difference(
        read_table(spark, folder, "documents"),
        target_ids=labels.filter("quality = 1 AND toxic = 0"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan each document's word allocation for a data mix the same size as the corpus."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples used as evidence."""
    prediction = toxicity_model(spark, folder).verdict("text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    score = col("verdict.score")
    evidence = col("verdict.evidence")
    return _select_predictions(scored, score, toxicity.THRESHOLD, evidence)


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    vocab = vocabulary(tokenizer_dir)
    return bpe.encode(read_table(spark, folder, "documents"), vocab).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(vocab.decoded("token_ids"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th id, find the top 20 other vectors by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("embedding")
    )
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return search.top_k(queries, vectors, k=20)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, folder, "embeddings")
    ).groups


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    score = quality_model(spark, folder).score("text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", score.alias("score")
    )
    return _select_predictions(scored, col("score"), quality.THRESHOLD)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a slot and a shard to each document."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))
