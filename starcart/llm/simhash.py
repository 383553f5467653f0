"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Texts are scanned once. Similarity search and connected components then run on distinct fingerprints
only, so any number of exact duplicates collapses to a single node.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    lpad,
    row_number,
    struct,
    xxhash64,
)

from starcart.llm.arrays import map_texts
from starcart.llm.pigeonhole import unpack_bits, find_hamming_links
from starcart.operators.components import connected_components
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Duplicate shingles all count.
    Text shorter than ``shingle_words`` is a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_chunk(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, fingerprint_chunk, "long")


def _row_identity() -> Column:
    """Build a row key from ``place`` and ``text_hash`` that sorts by id, nulls last."""
    sort_key = coalesce("doc_id", lit(2**63 - 1)).alias("place")
    return struct(sort_key, xxhash64("text").alias("text_hash"), "doc_id").alias(
        "identity"
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``identity``, ``fingerprint``) rows and each fingerprint's canonical ``first`` row."""
    fingerprinted = materialize(
        docs.select(
            _row_identity(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(
        find_hamming_links(nodes.select("fingerprint"), max_distance)
    )
    members = materialize(
        lookup_join(
            components.toDF("fingerprint", "component"), nodes, "fingerprint", "inner"
        )
    )
    roots = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_roots = lookup_join(members, roots, "component", "inner").select(
        "fingerprint", "leader"
    )
    canonical = lookup_join(nodes, member_roots, "fingerprint")
    return fingerprinted, canonical.select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group (``doc_id``, ``text``) rows with SimHashes within ``max_distance`` bits.

    Returns each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the minimum
    id in its group). Null and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows and ids are preserved. ``component_id`` is null only if all ids in the group are
    null. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprinted, canonical = _group_fingerprints(docs, shingle_words, max_distance)
    return lookup_join(fingerprinted, canonical, "fingerprint", "inner").select(
        "identity.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per ``simhash_groups`` group, keeping the smallest id (nulls last).

    All input columns are preserved, regardless of their names.
    """
    _, canonical = _group_fingerprints(docs, shingle_words, max_distance)
    join_keys = ["place", "text_hash"]
    return (
        docs.select(
            *[_row_identity()[key].alias(key) for key in join_keys],
            struct("*").alias("row")
        )
        .join(
            canonical.select("first.*").select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .withColumn(
            "copy", row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
        )
        .filter("copy = 1")
        .select("row.*")
    )
