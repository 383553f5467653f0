"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A regex pre-tokenizes each text into words. A fold (``aggregate``) over a word's bytes merges the
lowest-ranked adjacent pair until no pair has a rank, looking ranks up in a map literal embedded in
the query plan. Decoding concatenates the bytes of each token.

Texts are never shuffled. Each distinct recurring word is encoded once and cached in a size-bounded
dictionary that is sent to all tasks. Words missing from the dictionary are encoded inline.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    decode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lpad,
    shiftleft,
    shiftright,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from starcart.llm.arrays import (
    to_binary_array,
    flatten_list_column,
    to_list_array,
    map_texts,
    to_numpy,
    lengths_to_offsets,
    iter_text_chunks,
)
from starcart.llm.splitting import SPLIT_PATTERN, split_words
from starcart.sources.scratch import materialize

# The fold is quadratic in a word's byte length, so longer words are merged with a heap.
_MAX_MERGE_WORD_BYTES = 256
# The (shift, width) of each bit field in a packed token boundary, most significant first.
_RANK = (43, 19)
_START = (35, 8)
_MIDDLE = (27, 8)
_END = (18, 9)
_ID = (0, 18)
_UNRANKED, _NO_SEAM = 2**18, 2**62
_MERGES_PER_MAP = 4
_CHUNK_BYTES = 3 << 20
_SPLIT_SCHEMA = (
    "runs array<array<int>>, packed_runs array<binary>, new_words array<binary>"
)


def _build_array_literal(values: pa.Array) -> Column:
    """Build a large array literal in Spark's binary row format.

    A literal built with ``lit`` is printed in full in every plan description. Spark retains those
    until the application ends, which would cost tens of megabytes per query.
    """
    spark = SparkSession.active()
    jdf = spark.createDataFrame(
        pa.table({"value": to_list_array(values, [len(values)])})
    )._jdf
    [row] = jdf.queryExecution().executedPlan().executeCollect()
    sql = spark._jvm.org.apache.spark.sql
    literal = sql.catalyst.expressions.Literal(
        row.getArray(0), jdf.schema().head().dataType()
    )
    return Column(sql.classic.ExpressionUtils.column(literal))


def _pack_token_ids(ids: Column) -> Column:
    """Pack a short array of token ids as little-endian unsigned 32-bit integers."""

    def to_hex(token_id: Column) -> Column:
        low, middle, high = (
            shiftright(token_id, shift).bitwiseAND(255) for shift in (0, 8, 16)
        )
        little_endian = shiftleft(low, 16) + shiftleft(middle, 8) + high
        return concat(lpad(F.hex(little_endian), 6, "0"), lit("00"))

    return unhex(array_join(transform(ids, to_hex), ""))


class Vocabulary:
    """A mapping from token bytes to ranks, which serve as both merge order and token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if max(ranks.values()) >= _UNRANKED:
            raise ValueError(f"ranks must be below {_UNRANKED}")
        self.ranks, self.pattern = dict(ranks), pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file: one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _merge_maps(self) -> list[dict[int, int]]:
        """Map each mergeable pair of token ids to the rank of the merged token.

        Spark map lookups are linear scans, so the pairs are bucketed into many small maps.
        """
        merges = {
            self.ranks[token[:split_at]] * _UNRANKED
            + self.ranks[token[split_at:]]: rank
            for token, rank in self.ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in self.ranks and token[split_at:] in self.ranks
        }
        buckets = [{} for _ in range(len(merges) // _MERGES_PER_MAP | 1)]
        for pair_key, rank in merges.items():
            buckets[pair_key % len(buckets)][pair_key] = rank
        return buckets

    def merged(self, words: Column) -> Column:
        """Encode each binary word in an array as token ids. Words must be at most 256 bytes."""
        buckets = self._merge_maps()
        byte_ids = _build_array_literal(
            pa.array([self.ranks[bytes([byte])] for byte in range(256)])
        )
        merges = _build_array_literal(
            pa.array(buckets, pa.map_(pa.int64(), pa.int64()))
        )

        def get_rank(left: Column, right: Column) -> Column:
            pair_key = left * _UNRANKED + right
            return merges[(pair_key % len(buckets)).cast("int")][pair_key]

        def to_byte_ids(word: Column) -> Column:
            single_bytes = F.split(decode(word, "ISO-8859-1"), "")
            return transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)])

        return transform(
            transform(words, to_byte_ids), lambda ids: _apply_bpe_merges(ids, get_rank)
        )

    def merged_by_heap(self, word: bytes) -> list[int]:
        """Encode a word too long for ``merged``, using a heap to apply the same merges."""
        ends = list(range(1, len(word) + 1))
        prev_starts = list(range(-1, len(word)))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and ends[start] < len(word):
                middle, end = ends[start], ends[ends[start]]
                if word[start:end] in self.ranks:
                    heapq.heappush(
                        heap, (self.ranks[word[start:end]], start, middle, end)
                    )

        for start in range(len(word)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if (ends[start], ends[middle]) == (middle, end):
                ends[start], ends[middle], prev_starts[end] = end, None, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]

    def decoded(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. An id beyond the vocabulary raises an error."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
        )
        # Only strings can be joined in one step, and Spark strings can hold arbitrary bytes.
        token_strings = _build_array_literal(tokens.view(pa.string()))
        return array_join(
            transform(ids, lambda token_id: token_strings[token_id]), ""
        ).cast("binary")


def _apply_bpe_merges(
    byte_ids: Column, get_rank: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent tokens until no pair is mergeable, and return the remaining token ids.

    The state has one element per byte. The element at each token's start holds a boundary: a long
    that packs the rank of merging that token with the previous one, the pair's start, middle and
    end offsets, and the token's id. All other elements are ``_NO_SEAM``. The minimum boundary is
    therefore the next to merge, and removing it changes only the two adjacent boundaries.
    """

    def unpack(boundary: Column, field: tuple[int, int]) -> Column:
        return shiftright(boundary, field[0]).bitwiseAND(2 ** field[1] - 1)

    def pack(left_id: Column, *offsets_and_id: Column) -> Column:
        rank = coalesce(get_rank(left_id, offsets_and_id[-1]), lit(_UNRANKED))
        fields = zip([rank, *offsets_and_id], [_RANK, _START, _MIDDLE, _END, _ID])
        return reduce(
            add, (shiftleft(value.cast("long"), shift) for value, (shift, _) in fields)
        )

    def merge(boundaries: Column, min_boundary: Column) -> Column:
        new_id, start, end = (
            unpack(min_boundary, field) for field in (_RANK, _START, _END)
        )

        def update_boundary(boundary: Column, pos: Column) -> Column:
            prev_start = unpack(boundary, _START)
            prev_id = when(pos > 0, unpack(boundaries[prev_start.cast("int")], _ID))
            return (
                when((pos > end) | (pos < start), boundary)
                .when(
                    pos == end,
                    pack(
                        new_id,
                        start,
                        end,
                        unpack(boundary, _END),
                        unpack(boundary, _ID),
                    ),
                )
                .when(pos == start, pack(prev_id, prev_start, start, end, new_id))
                .otherwise(_NO_SEAM)
            )

        return when(
            new_id < _UNRANKED, transform(boundaries, update_boundary)
        ).otherwise(boundaries)

    def init_boundary(byte_id: Column, pos: Column) -> Column:
        return pack(
            get(byte_ids, pos - 1), greatest(pos - 1, lit(0)), pos, pos + 1, byte_id
        )

    def merge_next(boundaries: Column, _: Column) -> Column:
        return aggregate(array(array_min(boundaries)), boundaries, merge)

    boundaries = aggregate(byte_ids, transform(byte_ids, init_boundary), merge_next)
    remaining = F.filter(boundaries, lambda boundary: boundary != _NO_SEAM)
    return transform(remaining, lambda boundary: unpack(boundary, _ID).cast("int"))


def _build_word_cache(
    docs: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> pa.Table:
    """Build a ``word`` to ``ids`` table for the most frequent ``max_bytes`` of recurring words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                word_counts = split_words(chunk, vocabulary.pattern)[0].value_counts()
                yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    recurring = materialize(
        docs.select("text")
        .mapInArrow(count_words, "word binary, count long")
        .filter(length("word") <= _MAX_MERGE_WORD_BYTES)
        .groupBy("word")
        .agg(floor(4 * log2(F.sum("count"))).alias("tier"))
        .filter("tier > 0")
    )
    # With four frequency tiers per doubling of the count, this collects at most 256 rows.
    tiers = sorted(
        recurring.groupBy("tier").agg(F.sum(length("word"))).collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in tiers)
    cached_tiers = [
        tier for (tier, _), size in zip(tiers, cumulative_bytes) if size <= max_bytes
    ]
    encoded = (
        recurring.filter(col("tier").isin(cached_tiers))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .select("word", vocabulary.merged(array("word"))[0].alias("ids"))
        .toArrow()
    )
    # A word that is already a token skips merging. Its entry comes first, so it takes precedence.
    vocab_entries = [
        list(vocabulary.ranks),
        [[rank] for rank in vocabulary.ranks.values()],
    ]
    return pa.concat_tables(
        [pa.table(vocab_entries, schema=encoded.schema), encoded]
    ).combine_chunks()


def _split_and_look_up(
    texts: list[bytes], vocabulary: Vocabulary, dictionary: pa.Table
) -> pa.StructArray:
    """Return each text's cache misses (``new_words``) and the ``runs`` of token ids around them."""
    words, word_counts = split_words(texts, vocabulary.pattern)
    long_words = words.filter(
        pc.greater(pc.binary_length(words), _MAX_MERGE_WORD_BYTES)
    ).unique()
    long_ids = [vocabulary.merged_by_heap(word) for word in long_words.to_pylist()]
    long_entries = pa.table([long_words, long_ids], schema=dictionary.schema)
    lookup_table = pa.concat_tables([dictionary, long_entries])

    lookup_indices = pc.index_in(words, lookup_table["word"])
    is_miss = to_numpy(lookup_indices.is_null())
    ids, id_counts = flatten_list_column(
        lookup_table["ids"].take(lookup_indices.drop_null())
    )
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    miss_counts = np.bincount(text_indices[is_miss], minlength=len(texts))
    run_indices = (np.cumsum(is_miss) + text_indices)[~is_miss]
    run_lengths = np.bincount(
        run_indices, id_counts, is_miss.sum() + len(texts)
    ).astype(np.int64)
    run_arrays = to_list_array(ids, run_lengths), to_binary_array(
        ids.astype("<u4"), 4 * lengths_to_offsets(run_lengths)
    )
    return pa.StructArray.from_arrays(
        [
            *[to_list_array(runs, miss_counts + 1) for runs in run_arrays],
            to_list_array(words.filter(is_miss), miss_counts),
        ],
        ["runs", "packed_runs", "new_words"],
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dictionary_bytes: int = 8 << 20
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and their binary form, ``packed_ids``.

    Packed ids are little-endian unsigned 32-bit integers, the format trainers read. No special
    tokens are added. Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD.
    Existing columns with these two names are replaced. Other columns and duplicate rows are
    preserved, and empty input gives empty output. ``dictionary_bytes`` limits the total length of
    the cached words sent to every task and does not affect the ids.
    """
    dictionary = _build_word_cache(docs, vocabulary, dictionary_bytes)
    look_up = partial(_split_and_look_up, vocabulary=vocabulary, dictionary=dictionary)
    split = map_texts("text", look_up, _SPLIT_SCHEMA, _CHUNK_BYTES)
    trailing_padding = array().cast("array<int>")
    new_ids = array_append(vocabulary.merged(col("split.new_words")), trailing_padding)
    ids = flatten(flatten(zip_with("split.runs", "new_ids", lambda a, b: array(a, b))))
    packed = zip_with(
        "split.packed_runs", "new_ids", lambda a, b: concat(a, _pack_token_ids(b))
    )
    token_columns = {
        "token_ids": ids,
        "packed_ids": array_join(packed.cast("array<string>"), "").cast("binary"),
    }
    columns = {name: col("row")[name] for name in docs.columns} | token_columns
    return (
        docs.select(struct("*").alias("row"), split.alias("split"))
        .withColumn("new_ids", new_ids)
        .select(*[column.alias(name) for name, column in columns.items()])
    )
