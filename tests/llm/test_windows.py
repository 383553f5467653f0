"""Tests for counting token windows across shards, and for the packed arrays they exchange."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from starcart.llm.packing import pack_ascending, unpack_ascending
from starcart.llm.suffix_array import sharing_pages
from starcart.llm.windows import TokenWindows, count_pages, hash_words, shared_prefixes

# Each page is a (content ID, tokens) tuple.
PAGES = st.tuples(st.integers(-4, 4), st.lists(st.integers(0, 2), max_size=20))
SHARDS = st.lists(st.lists(PAGES, min_size=1, max_size=4), min_size=1, max_size=5)


@given(st.lists(st.integers(0, 2**64 - 1)).map(sorted))
def test_pack_ascending_round_trips(values):
    packed = pack_ascending(np.array(values, np.uint64))

    assert unpack_ascending(packed, np.uint64).tolist() == values


@given(st.lists(st.lists(st.text("a\0é", min_size=1, max_size=30), min_size=1)))
def test_word_hashes_match_iff_words_are_equal(lines):
    hashes, sizes = hash_words(
        "".join(f"{' '.join(line)}\n" for line in lines).encode()
    )

    words = [word for line in lines for word in line]
    assert sizes.tolist() == list(map(len, lines))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def make_windows(pages: list[tuple], *window_args: int) -> TokenWindows:
    hashes = [
        xxh3_64_intdigest(str(token))
        for _, tokens in pages
        for token in [*tokens, "end"]
    ]
    sizes = np.array([len(tokens) + 1 for _, tokens in pages])
    content_ids = np.array([content_id for content_id, _ in pages], np.int64)
    return TokenWindows(np.array(hashes, np.uint64), sizes, content_ids, *window_args)


def simulate_exchange(requests: list[dict], handler) -> list[dict]:
    responses = [{} for _ in requests]
    for bucket in set().union(*requests):
        senders = [
            shard for shard, messages in enumerate(requests) if bucket in messages
        ]
        for shard, response in zip(
            senders, handler([requests[shard][bucket] for shard in senders])
        ):
            if response:
                responses[shard][bucket] = response
    return responses


@settings(deadline=None)
@given(SHARDS, st.integers(1, 5), st.sampled_from([1, 3, 6, 40]), st.integers(1, 5))
def test_sharded_counts_match_suffix_array_despite_prefix_collisions(
    shards, window_length, prefix_bits, num_buckets
):
    windows = [
        make_windows(pages, window_length, prefix_bits, num_buckets) for pages in shards
    ]
    shard_counts = Counter(content_id for pages in shards for content_id in dict(pages))
    duplicate_ids = np.array(
        [content_id for content_id in shard_counts if shard_counts[content_id] > 1],
        np.int64,
    )

    shared = simulate_exchange(
        [dict(shard.prefixes()) for shard in windows], shared_prefixes
    )
    requests = [
        dict(shard.questions(prefixes, duplicate_ids))
        for shard, prefixes in zip(windows, shared)
    ]
    actual = map(
        TokenWindows.sharing_pages,
        windows,
        shared,
        simulate_exchange(requests, count_pages),
    )

    pages = [page for shard in shards for page in shard]
    tokens = [
        token
        for page_index, (_, page) in enumerate(pages)
        for token in [*page, 3 + page_index]
    ]
    token_content_ids = [
        content_id + 4 for content_id, page in pages for _ in range(len(page) + 1)
    ]
    expected = sharing_pages(
        np.array(tokens), np.array(token_content_ids), window_length
    )
    assert np.concatenate(list(actual)).tolist() == expected.tolist()
