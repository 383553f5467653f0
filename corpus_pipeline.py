"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. The classifiers are always trained on the
labelled documents in the corpus directory, regardless of which subset they then score.

Every stage processes the full text, treats null text as empty, and returns no rows for empty input.
All stages but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from starcart.llm import bpe, mixing, quality, queries, simhash, toxicity
from starcart.llm.corpus import read_table
from starcart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is classified as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is classified as low quality."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row per group: the lowest id, nulls last.

    Identical rows also count as duplicates, and all blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips, treating null as empty."""
    vocabulary = queries.vocabulary()
    original_bytes = coalesce("text", lit("")).cast("binary")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (vocabulary.decoded("token_ids") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
