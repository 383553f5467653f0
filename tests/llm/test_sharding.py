"""Tests for the slot-to-shard lookup table and shard assignment."""

from collections import Counter

import pytest

from starcart.llm import queries
from starcart.llm.sharding import (
    assign_shards,
    iter_slot_preferences,
    build_slot_table,
    write_shards,
)
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    table,
    write_corpus,
)
from tests.support import assert_rows, get_final_plan


def test_slots_are_assigned_round_robin_in_preference_order():
    preferences = [list(iter_slot_preferences(shard, 13)) for shard in range(3)]
    expected = [None] * 13
    for step in range(13):
        expected[
            next(slot for slot in preferences[step % 3] if expected[slot] is None)
        ] = (step % 3)

    assert all(sorted(permutation) == list(range(13)) for permutation in preferences)
    assert build_slot_table(3, 13) == expected


def test_shards_are_balanced_and_resharding_moves_few_unrelated_slots():
    slot_table = build_slot_table(50)
    sizes = Counter(slot_table).values()

    assert max(sizes) - min(sizes) == 1
    for changed_shard, new_table in [
        (50, build_slot_table(51)),
        (7, build_slot_table(set(range(50)) - {7})),
    ]:
        n_moved = sum(
            old != new and changed_shard not in (old, new)
            for old, new in zip(slot_table, new_table)
        )
        assert n_moved < 0.01 * len(slot_table)


@pytest.mark.parametrize(("shards", "slots"), [(0, 13), (14, 13), (2, 15)])
def test_invalid_shard_or_slot_count_raises(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        build_slot_table(shards, slots)


def test_assigns_shards_from_slot_table_without_shuffle(spark):
    rows = make_edge_case_documents() + [
        make_document(None, f"text {n}") for n in range(200)
    ]

    sharded_df = assign_shards(table(spark, "documents", rows), 4, slots=101)

    actual = sharded_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(rows)
    assert all(row.shard == build_slot_table(4, 101)[row.slot] for row in actual)
    assert len({row.shard for row in actual if row.doc_id == -7}) == 1
    assert min(Counter(row.shard for row in actual).values()) > 30
    assert "hashpartitioning" not in get_final_plan(
        sharded_df
    ) and "Python" not in get_final_plan(sharded_df)


def test_written_shards_match_their_manifest(spark, tmp_path):
    sharded_df = assign_shards(spark.range(300), 3, key="id", slots=101)

    manifest = write_shards(sharded_df, str(tmp_path / "shards"))

    assert_rows(
        manifest["shard", "rows"], sharded_df.groupBy("shard").count().collect()
    )
    assert_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df.collect())


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    sharded_df = queries.document_shards(spark, write_corpus(tmp_path))

    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
