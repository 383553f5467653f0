"""End-to-end pipeline tests on a corpus seeded with toxic, low-quality and duplicate documents."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    make_document,
    make_labelled_corpus,
    make_edge_case_documents,
    prose,
    table,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    documents, labels = make_labelled_corpus()
    original = prose(random.Random(9), 150)
    texts = [original, original, original.replace(" ", "\n")]
    duplicates = [make_document(*id_text) for id_text in enumerate(texts, 900)]
    corpus_dir = write_corpus(
        tmp_path, documents=documents + duplicates, labels=labels[:300]
    )
    docs, id_counts = (
        table(spark, "documents", documents + duplicates + make_edge_case_documents()),
        {},
    )

    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes or name == "tokenizing"
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            row.doc_id for row in docs.filter("doc_id >= 0").collect()
        )

    clean_ids = {
        doc_id for doc_id, is_good, is_toxic in labels if is_good and not is_toxic
    }
    assert set(id_counts["toxicity"]) == {
        doc_id for doc_id, _, is_toxic in labels if not is_toxic
    } | {900, 901, 902}
    assert set(id_counts["quality"]) == clean_ids | {900, 901, 902}
    assert set(id_counts["near_duplicates"]) == clean_ids | {900}
    assert (
        set(id_counts["mixing"]) < clean_ids | {900}
        and 1 < max(id_counts["mixing"].values()) <= 3
    )
    assert id_counts["tokenizing"] == id_counts["mixing"]
    assert docs.filter("NOT round_trips OR n_tokens = 0").isEmpty()


def test_run_handles_edge_case_rows_and_empty_corpus(spark, tmp_path):
    edge_case_dir = write_corpus(tmp_path / "odd", documents=make_edge_case_documents())

    assert {
        row.round_trips for row in corpus_pipeline.run(spark, edge_case_dir).collect()
    } == {True}
    assert corpus_pipeline.run(spark, write_corpus(tmp_path / "none")).collect() == []
