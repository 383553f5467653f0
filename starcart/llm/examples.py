"""Sample labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from starcart.sources.scratch import materialize_counted

MAX_EXAMPLES = 40_000


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _majority_label() -> Column:
    return F.round(avg("label")).cast("int").alias("label")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("label").isin(0, 1)).groupBy("doc_id").agg(_majority_label())
    )


def _sample(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    materialized, row_count = materialize_counted(df)
    # Pre-filter to an oversized sample so few rows reach the single task that applies the limit.
    hash_bucket = pmod(xxhash64(lit("sample"), key_col), lit(max(row_count, 1)))
    return (
        materialized.filter(hash_bucket < 2 * sample_size + 50)
        .orderBy(hash_bucket, key_col)
        .limit(sample_size)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and ids missing from ``docs``,
    are ignored. Multiple labels for an id are resolved by majority vote, with ties going to 1. If an
    id has multiple texts, the lexicographically greatest is used.
    """
    valid_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = _sample(valid_labels, "doc_id", max_examples)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Like ``sample_labelled_examples``, but deduplicate by text before sampling.

    Each distinct text gets the minimum ``doc_id`` and majority label of its labelled ids, with ties
    going to 1. An id's label applies to all of its texts, and null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("digest")
    )
    deduplicated = (
        texts.select("doc_id", "digest")
        .distinct()
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), _majority_label())
    )
    sampled = _sample(deduplicated, "digest", max_examples)
    examples = texts.join(broadcast(sampled), ["doc_id", "digest"])
    return examples.select("doc_id", "label", "text").distinct()
