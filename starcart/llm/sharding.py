"""Shard assignment by consistent hashing with a Maglev lookup table.

Based on Eisenbud et al., "Maglev: a fast and reliable software network load balancer" (2016).
Slot counts differ by at most one across shards, and adding or removing a shard moves few rows
between the others. The table size is configured independently of the data, so it is always
broadcast, and assignment needs only built-in functions and no shuffle.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    split,
    xxhash64,
)

from starcart.llm.corpus import hash_group
from starcart.sources import files

DEFAULT_NUM_SLOTS = 65_537
MAX_SLOTS = 2_000_000


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Yield slots in a shard's preference order. Any stride covers all if ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % slots
    stride = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def build_slot_table(
    shards: int | Iterable[int], slots: int = DEFAULT_NUM_SLOTS
) -> list[int]:
    """Build the slot-to-shard table, assigning each shard its preferred free slot round-robin.

    ``shards`` is the shard count, or the active shard ids if some have been removed.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (0 < len(shard_ids) <= slots <= MAX_SLOTS and _is_prime(slots)):
        raise ValueError(
            f"slots must be a prime from the number of shards up to {MAX_SLOTS}"
        )
    preferences = {shard: iter_slot_preferences(shard, slots) for shard in shard_ids}
    assignments = {}
    for shard in islice(cycle(shard_ids), slots):
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
    return [assignments[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: Column | str | None = None,
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column by hashing the key, and a ``shard`` column from the lookup table.

    The key defaults to ``doc_id``, falling back to a hash of ``text`` for null ids to avoid skew.
    Equal keys, including nulls, map to the same shard, and duplicate rows are preserved.
    Existing ``slot`` and ``shard`` columns are replaced. Empty input gives an empty result.
    """
    if key is None:
        key = coalesce("doc_id", xxhash64("text"))
    assignments_csv = lit(",".join(map(str, build_slot_table(shards, slots))))
    slot_table = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(split(assignments_csv, ",").cast("array<int>")).alias(
            "slot", "shard"
        )
    )
    with_slot = df.withColumn("slot", hash_group(slots, key)).drop("shard")
    sharded = with_slot.join(
        broadcast(slot_table), with_slot["slot"] == slot_table["slot"]
    )
    return sharded.drop(slot_table["slot"])


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    Large shards are written by several tasks. Output is staged and only published once complete.
    Returns a manifest of ``shard``, ``file``, ``rows`` and ``bytes``, read back from the files.
    """
    spark = sharded.sparkSession
    with files.staged(spark, folder, replace=False) as staging_path:
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            staging_path
        )
    return (
        spark.read.schema(sharded.select("shard").schema)
        .parquet(folder)
        .groupBy("shard", col("_metadata.file_path").alias("file"))
        .agg(count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    )
