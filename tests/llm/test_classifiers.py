"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import cProfile
import math
import pstats
import random
import tracemalloc
import zlib

import numpy as np
import pytest

from starcart.llm import queries, toxicity
from starcart.llm.block_max import BlockMaxIndex
from starcart.llm.examples import sample_labelled_examples
from starcart.llm.quality import FtrlConfig, fit_quality, filter_by_quality
from tests.llm.support import (
    make_document,
    add_insults,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
    table,
    write_corpus,
)
from tests.support import assert_rows, make_df

DOCUMENTS, LABELS = make_labelled_corpus()
parametrize_classifiers = pytest.mark.parametrize(
    ("query", "column"), [(queries.quality_scores, 1), (queries.toxicity_scores, 2)]
)


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, column: int):
    return make_df(
        spark, [(row[0], row[column]) for row in LABELS], "doc_id long, label int"
    )


@parametrize_classifiers
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, query, column):
    documents = DOCUMENTS + make_edge_case_documents()
    edge_labels = [(None, 1, 1), (-1, None, None), (-7, 1, 0), (9999, 0, 1), LABELS[1]]
    flipped = [(k, 1 - q, 1 - t) if is_held_out(k) else (k, q, t) for k, q, t in LABELS]
    masked_docs = [
        (doc_id, text, None, "elsewhere", None) for doc_id, text, *_ in documents
    ]
    original_dir = write_corpus(
        tmp_path / "a", documents=documents, labels=LABELS + edge_labels
    )
    altered_dir = write_corpus(
        tmp_path / "b", documents=masked_docs, labels=flipped + edge_labels
    )

    actual = query(spark, original_dir).collect()

    assert len(actual) == len(documents)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in actual
    )
    predicted = {
        row.doc_id: row.predicted for row in actual if row.held_out and row.doc_id >= 0
    }
    assert predicted == {row[0]: row[column] for row in LABELS if is_held_out(row[0])}
    assert_rows(query(spark, altered_dir), actual)


@parametrize_classifiers
def test_held_out_accuracy_on_the_sample_corpus(spark, sample_export, query, column):
    labels_df = spark.read.parquet(f"{sample_export}/labels.parquet")
    labels = {row[0]: row[column] for row in labels_df.collect()}

    actual = query(spark, sample_export).filter("held_out").collect()

    assert (
        np.mean([r.predicted == labels[r.doc_id] for r in actual if r.doc_id in labels])
        >= 0.95
    )


@pytest.mark.parametrize(
    ("query", "score"), [(queries.quality_scores, 0.5), (queries.toxicity_scores, 0.05)]
)
def test_returns_default_score_without_labels(spark, tmp_path, query, score):
    actual = query(
        spark, write_corpus(tmp_path / "a", documents=make_edge_case_documents())
    ).collect()

    assert {round(row.score, 2) for row in actual} == {score}
    assert query(spark, write_corpus(tmp_path / "b", labels=LABELS)).collect() == []


def test_labelled_sample_is_capped_and_deduplicated(spark):
    docs = table(spark, "documents", [*DOCUMENTS, make_document(1, "~last")])
    labels = make_df(
        spark, [(1, 0), (1, 0), (1, 1), (2, 7), (9999, 1)], "doc_id long, label int"
    )

    assert sample_labelled_examples(docs, make_labels_df(spark, 1), 40).count() == 40
    assert_rows(sample_labelled_examples(docs, labels, 1), [(1, 0, "~last")])


def test_ftrl_matches_published_update_rule():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    state = np.zeros((2, 4))
    rng = random.Random(0)
    z, n = [0.0] * 4, [0.0] * 4
    for _ in range(60):
        x, label = {
            i: rng.random() for i in rng.sample(range(4), 2)
        }, rng.random() < 0.8
        soft_thresholded = {i: math.copysign(max(abs(z[i]) - 0.3, 0), -z[i]) for i in x}
        w = {i: soft_thresholded[i] / ((1 + n[i] ** 0.5) / 0.5 + 0.2) for i in x}
        prob = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (prob - label) * x[i]
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += g * g

        ftrl.update(state, np.array(list(x)), np.array(list(x.values())), label)

    assert state == pytest.approx(np.array([z, n]))


def test_quality_model_trained_on_multiple_shards_keeps_exactly_the_high_quality_rows(
    spark,
):
    docs = table(spark, "documents", [*DOCUMENTS, DOCUMENTS[1]])
    model = fit_quality(
        docs,
        make_labels_df(spark, 1),
        max_examples=300,
        ftrl=FtrlConfig(shard_bytes=25_000),
    )

    filtered_df = filter_by_quality(docs, model)

    assert filtered_df.dtypes == docs.dtypes and np.count_nonzero(model.weights) < 1000
    assert_rows(
        filtered_df.select("doc_id"),
        [(1,), *[(doc_id,) for doc_id, is_good, _ in LABELS if is_good]],
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_search_matches_brute_force(block_size):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.15) / 4
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0], 30, block_size)

    for query in dense[:60]:
        scores = dense @ query
        top_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row]
        ]
        rows, actual_scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (rows.tolist(), actual_scores.tolist()) == (
            top_rows,
            scores[top_rows].tolist(),
        )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
@pytest.mark.parametrize("k", [1, 7, 500])
def test_batched_search_matches_brute_force(block_size, k):
    rng = np.random.default_rng(1)
    dense, query_vectors = (
        rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.15) / 4
        for count in (400, 4000)
    )
    query_vectors[0], dense[:, 0] = 0, 0
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0], 30, block_size)

    actual = index.nearest_each(
        [(np.flatnonzero(query), query[query > 0]) for query in query_vectors], k
    )

    for scores, (rows, actual_scores) in zip(
        query_vectors @ dense.T, actual, strict=True
    ):
        top_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert (rows.tolist(), actual_scores.tolist()) == (
            top_rows.tolist(),
            scores[top_rows].tolist(),
        )
    assert list(index.nearest_each([], k)) == []


def test_search_memory_is_bounded_when_no_blocks_are_pruned():
    index = BlockMaxIndex(np.arange(5000), np.zeros(5000, np.int64), np.ones(5000), 1)
    vectors = [(np.zeros(1, np.int64), np.ones(1))] * 1000

    tracemalloc.start()
    actual = [rows.tolist() for rows, _ in index.nearest_each(vectors, 3)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert actual == [[0, 1, 2]] * 1000 and peak_bytes < 100e6


def test_knn_voting_batches_numpy_calls_across_texts():
    rng = np.random.default_rng(2)
    term_counts = [
        (
            np.append(np.sort(rng.choice(50, 4, replace=False)), 50),
            rng.integers(1, 9, 5),
        )
        for _ in range(5500)
    ]
    ids = np.arange(5000)
    index = toxicity.KnnIndex(ids, ids % 2, term_counts[:5000], np.ones(51), 10)

    with cProfile.Profile() as profile:
        votes = list(index.votes(term_counts[5000:]))

    assert [len(rows) for _, rows, _ in votes] == [10] * 500
    assert pstats.Stats(profile).total_calls < 50 * len(votes)


def test_drops_toxic_texts_and_reports_exact_nearest_neighbours(spark):
    rng = random.Random(5)
    docs = table(spark, "documents", DOCUMENTS)
    toxic_suffix_text = prose(rng, 9_000) + " grokk snarf" * 150
    texts = [
        add_insults(rng, prose(rng, 80)).upper(),
        toxic_suffix_text,
        prose(rng, 9_000),
        None,
    ]
    eval_docs = table(
        spark, "documents", [make_document(*id_text) for id_text in enumerate(texts)]
    )

    model = toxicity.fit_toxicity(docs, make_labels_df(spark, 2), neighbours=3)

    def vectorize(text: str) -> dict:
        return dict(zip(*model.examples.vector(*model.counted([text.encode()])[0])))

    query = vectorize(texts[0])
    cosines = {
        k: sum(w * query.get(d, 0) for d, w in vectorize(t).items())
        for k, t, *_ in DOCUMENTS
    }
    evidence = (
        eval_docs.filter("doc_id = 0").select(model.verdict("text")).first()[0].evidence
    )
    top_cosines = sorted(set(cosines.values()), reverse=True)[:3]
    assert [example.cosine for example in evidence] == pytest.approx(top_cosines)
    assert all(
        (e.cosine, e.toxic) == (pytest.approx(cosines[e.doc_id]), 1) for e in evidence
    )
    filtered_df = toxicity.drop_toxic(eval_docs, model)
    assert filtered_df.dtypes == eval_docs.dtypes
    assert_rows(filtered_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize("max_examples", [300, 40_000])
def test_duplicate_clean_examples_quoting_an_insult_do_not_mask_toxicity(
    spark, max_examples
):
    rng = random.Random(5)
    # The insult is a word made up for the test.
    clean_text = f"{prose(rng, 80)} grokk"
    toxic_text = f"{prose(rng, 80)} grokk grokk grokk"
    duplicates = [make_document(doc_id, clean_text) for doc_id in range(1000, 4000)]
    clean_labels = make_df(
        spark, [(doc_id, 0) for doc_id, *_ in duplicates], "doc_id long, label int"
    )
    docs = table(spark, "documents", DOCUMENTS + duplicates)
    labels = make_labels_df(spark, 2).union(clean_labels)
    eval_docs = table(
        spark,
        "documents",
        [make_document(0, toxic_text), make_document(1, prose(rng, 80))],
    )

    model = toxicity.fit_toxicity(docs, labels, max_examples=max_examples)

    assert_rows(toxicity.drop_toxic(eval_docs, model).select("doc_id"), [(1,)])


def test_detects_repeated_toxic_term_that_is_common_in_clean_texts(spark):
    rng = random.Random(5)
    # The insult is made up for the test. Toxic texts repeat it; 20% of clean texts contain it once.
    term_counts = [8] * 100 + [1] * 80 + [0] * 320
    texts = [
        prose(rng, rng.randint(60, 90)) + " grokk" * count
        for count in [*term_counts, 8, 1, 0]
    ]
    docs = table(
        spark, "documents", [make_document(*id_text) for id_text in enumerate(texts)]
    )
    labels = make_df(
        spark,
        [(k, int(n == 8)) for k, n in enumerate(term_counts)],
        "doc_id long, label int",
    )

    filtered_df = toxicity.drop_toxic(
        docs.filter("doc_id >= 500"), toxicity.fit_toxicity(docs, labels)
    )

    assert_rows(filtered_df.select("doc_id"), [(501,), (502,)])


def test_fit_raises_when_index_exceeds_max_postings(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_POSTINGS", 100)

    with pytest.raises(ValueError, match="lower max_examples"):
        toxicity.fit_toxicity(
            table(spark, "documents", DOCUMENTS), make_labels_df(spark, 2)
        )
