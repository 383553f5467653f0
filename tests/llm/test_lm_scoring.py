"""Tests for cross-entropy difference scoring against leave-one-out reference n-gram models."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from starcart.llm import counting, queries
from starcart.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import (
    make_document,
    junk,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
    table,
    write_corpus,
)
from tests.support import assert_rows, make_df


def ngrams(text, order: int) -> list[tuple]:
    words = regex.findall(
        r"[\pL\pM\pN]+|[^\pL\pM\pN\s\x1c-\x1f]+", (text or "").lower()
    )
    tokens = ["<start>"] * (order - 1) + words + ["<end>"]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


def count_ngrams(texts, order: int) -> tuple[Counter, Counter]:
    max_order_ngrams = [ngram for text in texts for ngram in ngrams(text, order)]
    ngram_counts = Counter(
        ngram[start:] for ngram in max_order_ngrams for start in range(order)
    )
    return ngram_counts, Counter(ngram[:-1] for ngram in ngram_counts.elements())


def expected_scores(
    rows, target_ids, target_texts, order: int, smoothing: float
) -> list[tuple]:
    corpora = [
        [text for doc_id, text, *_ in rows if doc_id in target_ids] + target_texts,
        [r[1] for r in rows],
    ]
    models = [count_ngrams(texts, order) for texts in corpora]
    vocab_size = len(
        {
            ngram
            for ngram_counts, _ in models
            for ngram in ngram_counts
            if len(ngram) == 1
        }
    )
    sizes = [context_counts[()] for _, context_counts in models]
    expected = []
    for doc_id, text, *_ in rows:
        losses = []
        for (ngram_counts, context_counts), size, in_corpus in zip(
            models, sizes, [doc_id in target_ids, True]
        ):
            doc_ngram_counts, doc_context_counts = count_ngrams(
                [text] * in_corpus, order
            )
            scale, bits = min(sizes) / size, 0
            for ngram in ngrams(text, order):
                prob = 1 / vocab_size
                for suffix in (ngram[-length:] for length in range(1, order + 1)):
                    prior = smoothing if len(suffix) > 1 else vocab_size / 2
                    context_count = (
                        context_counts[suffix[:-1]] - doc_context_counts[suffix[:-1]]
                    ) * scale
                    ngram_count = (
                        ngram_counts[suffix] - doc_ngram_counts[suffix]
                    ) * scale
                    prob = (ngram_count + prior * prob) / (context_count + prior)
                bits -= math.log2(prob)
            losses.append(bits / len(ngrams(text, order)))
        expected.append(
            (doc_id, len(ngrams(text, order)), *losses, losses[0] - losses[1])
        )
    return expected


@pytest.mark.parametrize(
    ("order", "block_tokens"), [(1, 10**6), (2, 10**6), (3, 2_000)]
)
def test_scores_match_reference_ngram_models(spark, order, block_tokens):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        make_document(n, (prose, junk)[n % 2](rng, 40)) for n in range(30)
    ]
    target_ids = {0, 2, 4, -7, 999}
    target_texts = [prose(rng, 80), None]

    actual = cross_entropy_difference(
        table(spark, "documents", rows),
        target_ids=make_df(
            spark, [(doc_id,) for doc_id in [*target_ids, 0, None]], "doc_id long"
        ),
        target_texts=make_df(spark, [(text,) for text in target_texts], "text string"),
        order=order,
        smoothing=5,
        block_tokens=block_tokens,
    )

    assert_rows(actual, expected_scores(rows, target_ids, target_texts, order, 5))


def test_mean_token_score_equals_document_score(spark):
    docs = table(spark, "documents", make_labelled_corpus(20)[0])

    actual = cross_entropy_difference(
        docs, target_ids=docs.filter("doc_id < 9"), per_token=True
    )

    for row in actual.collect():
        assert len(row.token_scores) == row.n_tokens
        assert np.mean(row.token_scores) == pytest.approx(row.score, abs=1e-5)


def test_unlabelled_junk_scores_above_all_clean_prose(spark, tmp_path):
    documents, labels = make_labelled_corpus()
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=labels[:250])

    scores = dict(
        queries.cross_entropy_scores(spark, corpus_dir)["doc_id", "score"].collect()
    )

    clean_scores, junk_scores = (
        [scores[doc_id] for doc_id, q, _ in labels[250:] if q == label]
        for label in (1, 0)
    )
    assert max(clean_scores) < min(junk_scores)


def test_missing_target_scores_zero_and_empty_corpus_returns_no_rows(spark, tmp_path):
    actual = cross_entropy_difference(
        table(spark, "documents", make_edge_case_documents())
    )

    assert_rows(actual.select("score"), [(0.0,)] * len(make_edge_case_documents()))
    assert queries.cross_entropy_scores(spark, write_corpus(tmp_path)).collect() == []


def test_count_exchange_sums_small_and_large_counts_exactly():
    keys = np.array([0, 2**64 - 1, 12345], np.uint64)
    counts = np.array([[0, 127], [128, 2**40], [16_383, 2**61]])

    requests = pa.concat_tables(
        [counting.ask(block, keys, counts, buckets=1) for block in (0, 1)]
    )

    assert (
        counting.read_count_responses(counting.answer(requests)[1:], keys, 1)
        == 2 * counts
    ).all()
