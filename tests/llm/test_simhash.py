"""Tests for SimHash fingerprints and near-duplicate groups against brute-force comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from starcart.llm import queries
from starcart.llm.pigeonhole import (
    allocate_thresholds,
    unpack_bits,
    group_bits,
    find_hamming_links,
    choose_part_count,
)
from starcart.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    prose,
    find_connected_components,
    table,
    write_corpus,
)
from tests.support import assert_rows, make_df


def reference_simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_corpus() -> list[tuple]:
    """Build edge-case rows plus a chain of documents, each a small edit of the previous one."""
    rng = random.Random(0)
    rows = make_edge_case_documents()
    words = prose(rng, 900).split()
    for n in range(40):
        words[rng.randrange(len(words))] = "edit"
        rows.append(make_document(100 - n, " ".join(words)))
    return [*rows, make_document(200, "ONE"), make_document(None, "one")]


def test_simhash_groups_match_brute_force(spark):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in make_corpus()
    ]
    groups = find_connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: hamming_distance(a, b) <= 4
    )
    min_doc_ids = {
        fp: min(
            (
                doc_id
                for doc_id, doc_fp in fingerprints
                if doc_fp in group and doc_id is not None
            ),
            default=None,
        )
        for fp, group in groups.items()
    }
    docs = table(spark, "documents", make_corpus())

    assert any(hamming_distance(a, b) > 4 for a, group in groups.items() for b in group)
    expected = [(doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in fingerprints]
    assert_rows(simhash_groups(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id"),
        [(min_doc_ids[fp],) for fp in {*map(min, groups.values())}],
    )


@pytest.mark.parametrize(("reach", "parts"), [(0, None), (4, None), (4, 2), (3, 7)])
def test_hamming_links_preserve_components_with_skewed_buckets(spark, reach, parts):
    rng, values = random.Random(reach), set()
    for size in [300, 30, *[3] * 40]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            values.add((centre ^ flip_mask) - 2**63)
    fingerprints = make_df(spark, [(value,) for value in values], "fingerprint long")

    links = set(
        map(
            tuple,
            find_hamming_links(
                fingerprints, reach, parts=parts, tile_size=16
            ).collect(),
        )
    )

    expected = find_connected_components(
        values, lambda a, b: hamming_distance(a, b) <= reach
    )
    assert find_connected_components(values, lambda a, b: (a, b) in links) == expected


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(6), repeat=3) if sum(alloc) == 5
    ]

    for row, thresholds in enumerate(allocate_thresholds(costs)):
        optimal = min(
            valid_allocations, key=lambda alloc: costs[range(3), alloc, row].sum()
        )
        assert tuple(thresholds + 1) == optimal


def test_groups_correlated_bits_and_uses_fewer_parts_for_larger_corpora():
    bits = unpack_bits(
        np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    ).astype(int)
    bits[:, [17, 40, 63]] = bits[:, [3]]

    groups = group_bits(bits.T @ bits, len(bits), 4)

    assert sorted(np.concatenate(groups)) == list(range(64))
    assert any({3, 17, 40, 63} <= set(group) for group in groups)
    assert [choose_part_count(size, 4) for size in (10**5, 10**9, 10**11)] == [4, 3, 2]


def test_empty_corpus_returns_no_groups(spark, tmp_path):
    assert queries.simhash_groups(spark, write_corpus(tmp_path)).collect() == []
