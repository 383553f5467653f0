"""Shared Spark helpers for reading corpus tables, counting words and partitioning work."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, regexp_count, xxhash64

from starcart.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups of about ``group_size`` needed to hold ``total_size``.

    The result is at least the shuffle partition count, to avoid idle tasks.
    """
    return max(
        math.ceil(total_size / group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def hash_group(num_groups: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a group id below ``num_groups`` that is stable across task retries."""
    return pmod(xxhash64(*keys), lit(num_groups)).cast("int")
