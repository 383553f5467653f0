"""Extract the main text of web pages by removing boilerplate repeated within each host.

The token streams of a host's pages are concatenated, and a suffix array finds the substrings that
distinct pages share. Articles also quote and copy each other, so a repeated block is boilerplate
only if it appears on most pages, or if its layout slot contains little else. Unique runs are kept.
Markup rules then remove page furniture that repetition cannot detect, such as reader comments and
the menus of a single-page host.

A host too large for one task is sharded but still evaluated on host-wide statistics: its suffixes
are partitioned by a hash of their leading tokens, and page and per-slot word counts are aggregated
across all shards.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log2,
    lower,
    min_by,
    octet_length,
    regexp_extract,
    sqrt,
    struct,
)
from xxhash import xxh3_64_intdigest

from starcart.functions.columns import sum_or_zero
from starcart.llm.arrays import (
    to_numpy,
    lengths_to_offsets,
    iter_text_chunks,
    concat_ranges,
)
from starcart.llm.corpus import compute_group_count, hash_group
from starcart.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    HEADINGS,
    UNDECLARED,
    Block,
    extract_blocks,
)
from starcart.llm.suffix_array import sharing_pages
from starcart.llm.windows import (
    TokenWindows,
    count_pages,
    hash_words,
    splitmix64,
    shared_prefixes,
)
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize, materialize_observed

_HOST_PATTERN = r"^(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_chars long, repeated_words long, furniture_words long"
_SHARD_CONTENT_SCHEMA = "host string, shard int, content long"
_SLOT_COUNTS_SCHEMA = "host string, shard int, slot long, words long, own long, frequent long, repeated long"
_COUNT_COLUMNS = ("words", "own", "frequent", "repeated")
# Target HTML bytes per parsing task. Parsing is far slower per byte than Spark's sizing assumes.
_TASK_BYTES = 4 << 20
# Target HTML bytes per task or bucket when counting token windows after parsing.
_COUNTING_BYTES = 16 << 20
# Extra hash prefix bits beyond log2 of the host's size in bytes. This keeps the collision rate at
# a few percent, and another bit would cost more than it saves.
_SPARE_BITS = 2
# Fraction of a block's or slot's words that must be repeated for it to count as covered.
_MOSTLY, _NEARLY_ALL = 0.5, 0.9


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    Attributes:
        min_tokens: the minimum repeat length. The start and end of a block are tokens too, so the
            default matches a one-word block between the same neighbours.
        min_run: the minimum run of words to remove from a block that is otherwise kept.
        min_pages, min_share: the minimum number and fraction of a host's pages that a repeat must
            appear on to count as site-wide.
    """

    min_tokens: int = 5
    min_run: int = 12
    min_pages: int = 4
    min_share: float = 0.7


class _TokenLayout:
    """Token positions for a batch of pages, derived from words per block and blocks per page."""

    def __init__(self, block_sizes: np.ndarray, blocks: list[int]):
        self.sizes = block_sizes
        page_indices = np.repeat(np.arange(len(blocks)), blocks)
        # Each block is a slot-start token, its words and a slot-end token. A sentinel ends each page.
        self._openings = lengths_to_offsets(block_sizes + 2)[:-1] + page_indices
        self._closings = self._openings + block_sizes + 1
        self.page_sizes = (
            np.bincount(page_indices, block_sizes + 2, len(blocks)).astype(np.int64) + 1
        )
        self.word_places = concat_ranges(self._openings + 1, block_sizes)

    def numbered(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Encode tokens as small integer ids, with a unique sentinel at the end of each page."""
        words = words.dictionary_encode()
        tokens = (
            len(words.dictionary) + 2 * len(slots) + np.arange(self.page_sizes.sum())
        )
        _, slots = np.unique(slots, return_inverse=True)
        tokens[self._openings] = len(words.dictionary) + 2 * slots
        tokens[self._closings] = tokens[self._openings] + 1
        tokens[self.word_places] = to_numpy(words.indices)
        return tokens

    def hashed(self, word_hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Encode tokens as hashes that are consistent across shards."""
        tokens = np.zeros(self.page_sizes.sum(), np.uint64)
        tokens[self._openings] = splitmix64(slots.view(np.uint64))
        tokens[self._closings] = splitmix64(~slots.view(np.uint64))
        tokens[self.word_places] = word_hashes
        return tokens


class _HostStats(NamedTuple):
    """Host-wide statistics. ``tallies`` covers the slots of the current pages, sorted by slot."""

    distinct_pages: int
    main_slot: int
    tallies: pa.Table


def _contents(pages: list[list[Block]]) -> np.ndarray:
    """Hash each page's article text, so that pages with duplicate content are counted once."""
    articles = (
        "\n".join(block.text for block in _select_article_blocks(page)).encode()
        for page in pages
    )
    return np.fromiter(map(xxh3_64_intdigest, articles), np.uint64).view(np.int64)


def _count_covered_per_block(
    is_covered: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(
        is_covered, lengths_to_offsets(block_sizes)[:-1], dtype=np.int64
    )


def _count_words_per_slot(
    slots: np.ndarray,
    regions: np.ndarray,
    block_sizes: np.ndarray,
    page_counts: np.ndarray,
    config: BoilerplateConfig,
) -> pa.Table:
    """Count each ``slot``'s total ``words`` and its page-unique, non-furniture words (``own``).

    ``frequent`` words are counted within declared articles, and ``repeated`` ones outside them.
    """
    slots, slot_indices = np.unique(slots, return_inverse=True)
    repeated, frequent = (
        _count_covered_per_block(page_counts >= min_pages, block_sizes)
        for min_pages in (2, config.min_pages)
    )
    counts = {
        "words": block_sizes,
        "own": (block_sizes - repeated) * (regions >= UNDECLARED),
        "frequent": frequent * (regions >= ARTICLE),
        "repeated": repeated * (regions < ARTICLE),
    }
    sums = {
        name: np.bincount(slot_indices, counts[name]).astype(np.int64)
        for name in _COUNT_COLUMNS
    }
    return pa.table({"slot": slots, **sums})


def _keep_unique_runs(text: str, is_covered: np.ndarray, min_run: int) -> str:
    kept_words = []
    for covered, run in groupby(
        zip(is_covered, text.split(" ")), key=lambda pair: pair[0]
    ):
        words = [word for _, word in run]
        if not covered or len(words) < min_run:
            kept_words += words
    return " ".join(kept_words)


def _remove_boilerplate(
    pages: list[list[Block]],
    block_sizes: np.ndarray,
    page_counts: np.ndarray,
    host_stats: _HostStats,
    config: BoilerplateConfig,
) -> list[list[Block]]:
    """Remove repeated boilerplate from a batch of pages belonging to one host.

    ``page_counts`` gives, for each word, the number of distinct pages of the host that share a repeat
    covering it. A page that has no original content block and would lose most of its content is
    treated as a near duplicate rather than a template, so its article is preserved.
    """
    blocks = list(chain.from_iterable(pages))
    if not blocks:
        return pages
    offsets = lengths_to_offsets(block_sizes)
    is_sitewide = page_counts >= max(
        config.min_pages, config.min_share * host_stats.distinct_pages
    )
    repeated, frequent, sitewide = (
        _count_covered_per_block(covered, block_sizes)
        for covered in (page_counts > 1, page_counts >= config.min_pages, is_sitewide)
    )
    slots = np.array([block.slot for block in blocks])
    slot_rows = host_stats.tallies.take(
        np.searchsorted(to_numpy(host_stats.tallies["slot"]), slots)
    )
    slot_counts = {name: to_numpy(slot_rows[name]) for name in _COUNT_COLUMNS}

    # A slot within a declared article needs stronger evidence to be part of the template.
    in_article = np.array([block.region >= ARTICLE for block in blocks])
    block_score = np.where(in_article, frequent / _NEARLY_ALL, repeated / _MOSTLY)
    slot_score = (
        slot_counts["frequent"] / _NEARLY_ALL + slot_counts["repeated"] / _MOSTLY
    )
    in_template = (slot_score >= slot_counts["words"]) & (slots != host_stats.main_slot)
    is_boilerplate = (in_template & (block_score >= block_sizes)) | (
        sitewide >= _NEARLY_ALL * block_sizes
    )
    is_content = in_article | (slots == host_stats.main_slot)
    is_original = repeated < _MOSTLY * block_sizes
    removed_counts = np.where(is_boilerplate, block_sizes, sitewide)

    def trim_block(i: int) -> Block:
        if sitewide[i] < config.min_run:
            return blocks[i]
        covered = is_sitewide[offsets[i] : offsets[i + 1]]
        text = _keep_unique_runs(blocks[i].text, covered, config.min_run)
        return blocks[i]._replace(text=text)

    cleaned_pages = []
    for block_indices in np.split(
        np.arange(len(blocks)), lengths_to_offsets(list(map(len, pages)))[1:-1]
    ):
        content_indices = block_indices[is_content[block_indices]]
        if (
            removed_counts[content_indices].sum()
            > _MOSTLY * block_sizes[content_indices].sum()
            and not is_original[content_indices].any()
        ):
            cleaned_pages.append(
                [
                    blocks[i]
                    for i in block_indices
                    if is_content[i] or not is_boilerplate[i]
                ]
            )
        else:
            cleaned_pages.append(
                [trim_block(i) for i in block_indices if not is_boilerplate[i]]
            )
    return cleaned_pages


def _select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Select the blocks in the most specific region the markup declares, excluding link lists."""
    prose_regions = (
        block.region
        for block in blocks
        if not block.is_links and block.region <= ARTICLE
    )
    region = max([UNDECLARED, *prose_regions])
    has_title = any(block.tag == "h1" and block.region >= region for block in blocks)

    def is_article_block(block: Block) -> bool:
        if block.region == ARTICLE_HEADER:
            return block.tag in HEADINGS
        if block.region != region:
            return block.tag == "h1" and block.region >= UNDECLARED and not has_title
        return not block.is_links or (
            region == ARTICLE and block.tag not in ("li", "div")
        )

    return list(filter(is_article_block, blocks))


def _blocks(source: bytes) -> list[Block]:
    return extract_blocks(source.decode("utf-8-sig", "replace"))


def _parse_pages(table: pa.Table) -> list[list[Block]]:
    return list(map(_blocks, chain.from_iterable(iter_text_chunks(table["html"]))))


def _build_extracted_table(
    id_columns: dict, pages: list[list[Block]], cleaned_pages: list[list[Block]]
) -> pa.Table:
    articles = list(map(_select_article_blocks, cleaned_pages))
    texts = ["\n\n".join(block.text for block in article) for article in articles]
    total_words, cleaned_words, article_words = (
        np.array(
            [sum(block.text.count(" ") + 1 for block in page) for page in stage],
            np.int64,
        )
        for stage in (pages, cleaned_pages, articles)
    )
    return pa.table(
        {
            "page_id": pa.array(id_columns["page_id"], pa.int64()),
            "url": pa.array(id_columns["url"], pa.string()),
            "text": texts,
            "n_chars": list(map(len, texts)),
            "repeated_words": total_words - cleaned_words,
            "furniture_words": cleaned_words - article_words,
        }
    )


def _extract_host(table: pa.Table, config: BoilerplateConfig) -> pa.Table:
    pages = _parse_pages(table)
    blocks = list(chain.from_iterable(pages))
    slots = np.array([block.slot for block in blocks], np.int64)
    regions = np.array([block.region for block in blocks])
    words = pc.split_pattern(
        pa.array([block.text for block in blocks], pa.large_string()), " "
    )
    layout = _TokenLayout(to_numpy(pc.list_value_length(words)), list(map(len, pages)))
    content_hashes, content_ids = np.unique(_contents(pages), return_inverse=True)
    token_content_ids = np.repeat(content_ids, layout.page_sizes)
    tokens = layout.numbered(words.flatten(), slots)
    page_counts = sharing_pages(tokens, token_content_ids, config.min_tokens)[
        layout.word_places
    ]

    slot_counts = _count_words_per_slot(
        slots, regions, layout.sizes, page_counts, config
    )
    main_slot = (
        to_numpy(slot_counts["slot"])[to_numpy(slot_counts["own"]).argmax()]
        if len(slot_counts)
        else 0
    )
    host_stats = _HostStats(len(content_hashes), main_slot, slot_counts)
    cleaned_pages = _remove_boilerplate(
        pages, layout.sizes, page_counts, host_stats, config
    )
    return _build_extracted_table(
        table.select(["page_id", "url"]).to_pydict(), pages, cleaned_pages
    )


def _serialize_page(row: Row) -> tuple[tuple, tuple]:
    """Parse and compress a page, keyed by ``(host, shard)``, so later passes need not reparse it.

    The payload is one JSON line with the non-text fields of all blocks, then one text line per block.
    """
    blocks = _blocks(row.html or b"")
    texts, *fields = zip(*blocks) if blocks else [()] * len(Block._fields)
    payload = "\n".join(
        [json.dumps(fields, separators=(",", ":")), *texts, ""]
    ).encode()
    compressed = pa.Codec("zstd", 3).compress(payload, asbytes=True), len(payload)
    content_hash = _contents([blocks]).item()
    bucket_params = (row.prefix_bits, row.buckets)
    return (row.host, row.shard), (
        content_hash,
        row.page_id,
        row.url,
        compressed,
        bucket_params,
    )


def _get_shard_content_rows(shard: tuple) -> set[tuple]:
    """Return distinct ``_SHARD_CONTENT_SCHEMA`` rows from a shard's key and serialized pages."""
    key, tagged_pages = shard
    return {(*key, content_hash) for _, (content_hash, *_) in tagged_pages}


class _HostShard:
    """The pages of one ``(host, shard)``, with a method for each pass over a large host.

    ``tagged_values`` holds ``(tag, value)`` pairs: the serialized ``pages`` and the results of earlier
    passes. Bucket responses are tagged ``shared`` for prefixes and ``counted`` for count requests.
    """

    def __init__(
        self, key: tuple, tagged_values: Iterable[tuple], config: BoilerplateConfig
    ):
        self._key = key
        self._repeats = config
        self._known = defaultdict(list)
        for tag, value in tagged_values:
            self._known[tag].append(value)
        content_hashes, ids, urls, compressed, (bucket_params, *_) = zip(
            *self._known["pages"]
        )
        self._names = {"page_id": ids, "url": urls}
        content_hashes = np.array(content_hashes, np.int64)
        payloads = (pa.decompress(*page, "zstd", asbytes=True) for page in compressed)
        fields, _, texts = zip(*(page.partition(b"\n") for page in payloads))
        self._fields = list(map(json.loads, fields))
        self._texts = texts
        _, slots, regions, _ = zip(*self._fields)
        self._slots = np.fromiter(chain.from_iterable(slots), np.int64)
        self._regions = np.fromiter(chain.from_iterable(regions), np.int64)

        word_hashes, self._sizes = hash_words(b"".join(texts))
        layout = _TokenLayout(self._sizes, list(map(len, slots)))
        tokens = layout.hashed(word_hashes, self._slots)
        self._word_places = layout.word_places
        self._windows = TokenWindows(
            tokens, layout.page_sizes, content_hashes, config.min_tokens, *bucket_params
        )

    def _addressed(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        host, shard = self._key
        return (((host, bucket), (shard, message)) for bucket, message in messages)

    def _sharing(self) -> np.ndarray:
        prefix_responses = dict(self._known["shared"])
        count_responses = dict(self._known["counted"])
        return self._windows.sharing_pages(prefix_responses, count_responses)[
            self._word_places
        ]

    def announce(self) -> Iterator[tuple]:
        """Emit the hash prefixes of all token windows, keyed by bucket."""
        return self._addressed(self._windows.prefixes())

    def ask(self) -> Iterator[tuple]:
        """Emit count requests by bucket, given the content duplicated across shards (``copied``)."""
        duplicate_hashes = np.array(
            [row["content"] for row in self._known["copied"]], np.int64
        )
        return self._addressed(
            self._windows.questions(dict(self._known["shared"]), duplicate_hashes)
        )

    def tally(self) -> Iterator[tuple]:
        """Emit this shard's ``_SLOT_COUNTS_SCHEMA`` rows, based on host-wide repeats."""
        slot_counts = _count_words_per_slot(
            self._slots, self._regions, self._sizes, self._sharing(), self._repeats
        )
        return (self._key + row for row in zip(*slot_counts.to_pydict().values()))

    def extract(self) -> Iterator[tuple]:
        """Emit ``_EXTRACTED_SCHEMA`` rows, using the host-wide ``totals`` for this shard's slots."""
        cleaned_pages = pages = [
            list(map(Block, text.decode().split("\n"), *fields))
            for text, fields in zip(self._texts, self._fields)
        ]
        if totals := self._known["totals"]:
            slot_counts = pa.Table.from_pylist(totals).sort_by("slot")
            host_stats = _HostStats(
                totals[0]["distinct_pages"], totals[0]["main_slot"], slot_counts
            )
            cleaned_pages = _remove_boilerplate(
                pages, self._sizes, self._sharing(), host_stats, self._repeats
            )
        return zip(
            *_build_extracted_table(self._names, pages, cleaned_pages)
            .to_pydict()
            .values()
        )


def _build_bucket_responses(
    handler: Callable[[tuple], list[bytes]], key: tuple, requests: Iterable
) -> list[tuple]:
    """Handle the requests for one ``(host, bucket)`` and return non-empty responses keyed by shard."""
    (host, bucket), (shards, messages) = key, zip(*requests)
    responses = zip(shards, handler(messages))
    return [
        ((host, shard), (bucket, response)) for shard, response in responses if response
    ]


def _extract_large_hosts(
    sharded_pages: DataFrame, config: BoilerplateConfig, num_partitions: int
) -> DataFrame:
    """Extract articles for hosts that span multiple shards, using host-wide totals.

    The shards are co-partitioned RDDs, so every pass reuses the same shuffle of the pages.
    A materialized DataFrame would be reshuffled for each pass.
    """
    spark = sharded_pages.sparkSession

    def tag_and_partition(tag: str, pairs: RDD) -> RDD:
        return pairs.mapValues(lambda value: (tag, value)).partitionBy(num_partitions)

    def key_by_shard(df: DataFrame) -> RDD:
        return materialize(df).rdd.map(
            lambda row: ((row.host, row.shard), row.asDict())
        )

    def process_buckets(requests: RDD, handler: Callable) -> RDD:
        buckets = requests.partitionBy(num_partitions).groupByKey(num_partitions)
        return buckets.flatMap(lambda bucket: _build_bucket_responses(handler, *bucket))

    pages = tag_and_partition("pages", sharded_pages.rdd.map(_serialize_page))

    def process_shards(step: Callable, *side_inputs: RDD) -> RDD:
        shards = reduce(RDD.union, side_inputs, pages).groupByKey(num_partitions)
        return shards.flatMap(lambda shard: step(_HostShard(*shard, config)))

    shard_contents = materialize(
        spark.createDataFrame(
            pages.groupByKey(num_partitions).flatMap(_get_shard_content_rows),
            _SHARD_CONTENT_SCHEMA,
        )
    )
    content_counts = shard_contents.groupBy("host", "content").count()
    duplicates = lookup_join(
        shard_contents,
        content_counts.filter("count > 1"),
        ["host", "content"],
        "left_semi",
    )
    prefix_responses = tag_and_partition(
        "shared", process_buckets(process_shards(_HostShard.announce), shared_prefixes)
    )
    count_requests = process_shards(
        _HostShard.ask,
        prefix_responses,
        tag_and_partition("copied", key_by_shard(duplicates)),
    )
    count_responses = tag_and_partition(
        "counted", process_buckets(count_requests, count_pages)
    )

    shard_slot_counts = materialize(
        spark.createDataFrame(
            process_shards(_HostShard.tally, prefix_responses, count_responses),
            _SLOT_COUNTS_SCHEMA,
        )
    )
    slot_totals = shard_slot_counts.groupBy("host", "slot").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    main_slot = min_by("slot", struct(-col("own"), "slot")).alias("main_slot")
    host_stats = content_counts.groupBy("host").agg(count("*").alias("distinct_pages"))
    host_stats = host_stats.join(slot_totals.groupBy("host").agg(main_slot), "host")
    totals = lookup_join(
        shard_slot_counts.select("host", "shard", "slot"), slot_totals, ["host", "slot"]
    )
    totals = tag_and_partition(
        "totals", key_by_shard(lookup_join(totals, host_stats, "host"))
    )
    return spark.createDataFrame(
        process_shards(_HostShard.extract, prefix_responses, count_responses, totals),
        _EXTRACTED_SCHEMA,
    )


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = 256,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Each output row has ``page_id``, ``url``, ``text`` (blocks joined by blank lines), ``n_chars``, and
    the number of words removed as repeats (``repeated_words``) and then by markup rules
    (``furniture_words``).

    Large hosts are split into shards of about ``shard_pages`` pages or ``shard_bytes`` bytes. These
    only bound task memory: repeats are counted over the whole host, so the result does not depend on
    shard size. Null or empty HTML produces empty text, and pages without a URL are treated as one
    host. Duplicate rows are preserved. Other columns are ignored, and empty input produces empty
    output.
    """
    spark = pages.sparkSession
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    host_sizes, input_metrics = materialize_observed(
        pages_with_host.groupBy("host").agg(
            count("*").alias("pages"), F.sum(octet_length("html")).alias("bytes")
        ),
        bytes=sum_or_zero("bytes"),
    )
    num_shards = ceil(greatest(col("pages") / shard_pages, col("bytes") / shard_bytes))
    large_hosts, large_host_metrics = materialize_observed(
        host_sizes.select("host", "bytes", num_shards.alias("shards")).filter(
            "shards > 1"
        ),
        hosts=count("*"),
        bytes=sum_or_zero("bytes"),
    )
    pages_with_host_size = lookup_join(pages_with_host, large_hosts, "host")
    extracted = (
        pages_with_host_size.filter("shards IS NULL")
        .repartition(
            compute_group_count(
                spark, input_metrics["bytes"] - large_host_metrics["bytes"], _TASK_BYTES
            ),
            "host",
        )
        .groupBy("host")
        .applyInArrow(lambda table: _extract_host(table, config), _EXTRACTED_SCHEMA)
    )
    if not large_host_metrics["hosts"]:
        return extracted
    host_bytes = greatest("bytes", lit(1))
    sharded_pages = pages_with_host_size.filter("shards IS NOT NULL").withColumns(
        {
            "shard": hash_group(col("shards"), "page_id", "url", "html"),
            "html": col("html").cast("binary"),
            "prefix_bits": ceil(log2(host_bytes)) + _SPARE_BITS,
            # Every shard writes to every bucket, so use far fewer buckets than shards.
            "buckets": ceil(greatest(sqrt("shards"), host_bytes / _COUNTING_BYTES)),
        }
    )
    num_partitions = compute_group_count(
        spark, large_host_metrics["bytes"], _COUNTING_BYTES
    )
    return extracted.unionByName(
        _extract_large_hosts(sharded_pages, config, num_partitions)
    )
