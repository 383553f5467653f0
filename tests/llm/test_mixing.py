"""Tests for source mixing against a reference that iteratively redistributes the word budget."""

import random
from collections import Counter

import pytest

from starcart.llm import queries
from starcart.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    prose,
    table,
    write_corpus,
)
from tests.support import MANY_PARTITIONS_CONFIG, assert_rows, session_settings


def count_words(text) -> int:
    return len((text or "").encode().split())


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["web"] * 150 + ["Zeta"] * 40 + ["é", "\uffff", "😀"] * 3 + ["books"] * 30
    rows = [
        make_document(n, prose(rng, rng.randint(1, 900)), name)
        for n, name in enumerate(sources)
    ]
    return [
        *rows,
        *make_edge_case_documents(),
        make_document(999, "", "blank"),
        *[rows[0]] * 20,
    ]


def expected_targets(
    sizes: Counter, weights: dict, word_budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped_weight = (
            sum(weight for name, weight in weights.items() if name not in capped) or 1
        )
        words_per_weight = (word_budget - sum(capped.values())) / uncapped_weight
        targets = {
            name: capped.get(name, weights.get(name, 0) * words_per_weight)
            for name in sizes
        }
        newly_capped = {
            name: max_epochs * n
            for name, n in sizes.items()
            if targets[name] > max_epochs * n
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((5, 2, 1)),
        MixConfig({"web": 0.1, None: 3, "Zeta": 1}, volume=9, max_epochs=2),
    ],
)
def test_each_source_meets_its_target_word_count(spark, recipe):
    rows = make_corpus()
    sizes = Counter()
    weights = recipe.weights
    for _, text, _, source, _ in rows:
        sizes[source] += count_words(text)
    if not isinstance(weights, dict):
        weights = dict(zip([*sorted(filter(None, sizes)), None], weights * 9))
    targets = expected_targets(
        sizes, weights, recipe.volume * sizes.total(), recipe.max_epochs
    )

    with session_settings(spark, MANY_PARTITIONS_CONFIG):
        plan = plan_mix(table(spark, "documents", rows), recipe).collect()

    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (r[0], count_words(r[1])) for r in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert sum(row.taken for row in source_rows) == int(target + 0.5)
        assert all(
            0 <= row.taken <= recipe.max_epochs * row.size for row in source_rows
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0.0]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(not e.is_integer() for e in epochs) <= 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, "documents", make_corpus())
    config = MixConfig({"web": 1}, volume=0.3)
    plan = plan_mix(docs, config).collect()

    with session_settings(spark, MANY_PARTITIONS_CONFIG):
        assert_rows(plan_mix(docs.repartition(5), config), plan)
    assert Counter(
        plan_mix(docs, MixConfig({"web": 1}, 0.3, seed=1)).collect()
    ) != Counter(plan)


def test_mix_matches_planned_word_counts_and_preserves_schema(spark):
    docs = table(spark, "documents", make_corpus())
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs, queries.MIX_CONFIG).collect():
        planned_counts[row.doc_id, row.source] += row.taken

    mixed_df = mix_documents(docs, queries.MIX_CONFIG)

    assert mixed_df.dtypes == docs.dtypes
    for row in mixed_df.collect():
        actual_counts[row.doc_id, row.source] += count_words(row.text)
        assert row.n_chars == len(row.text)
    assert actual_counts == planned_counts


def test_truncates_only_last_copy_of_long_document_at_word_budget(spark):
    text = " " + "word\n" * 40_000
    docs = table(spark, "documents", [make_document(1, text)] * 2)

    mixed_df = mix_documents(docs, MixConfig([1], volume=1.75), epoch_column="epoch")

    assert_rows(
        mixed_df["text", "epoch"],
        [(text, 0), (text, 0), (text, 1), (text[:100_000], 1)],
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path)).collect() == []
    assert mix_documents(
        table(spark, "documents", [make_document(1, None)]), queries.MIX_CONFIG
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})
