"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from starcart.llm import queries
from starcart.llm.bpe import Vocabulary, encode
from starcart.llm.splitting import SPLIT_PATTERN, split_words
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    table,
    write_corpus,
)
from tests.support import assert_rows, get_final_plan, make_df

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [*"  '\n\xa0\x1cseSé日7½!👍", "'s", "'ll", "'r"]


def tiktoken_ids(vocabulary: Vocabulary, texts) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x10800), *range(0x1F300, 0x1F600)]
    texts = [
        "I'll say it's 3.14159, DON'T  you\r\n\r\n  think?   <|endoftext|> \x1c\x85\u2028 x ",
        *("a" * length for length in (255, 256, 257, 100_000)),
        " " * 5_000 + "=" * 3_001,
        "".join(rng.choices("etaoinshr", k=20_000)),
        " ".join(
            chr(code)
            for code in rng.sample(code_points, 3_000)
            if chr(code).isprintable()
        ),
    ]
    return make_edge_case_documents() + [
        make_document(*id_text) for id_text in enumerate(texts)
    ]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+|\W"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_split_words_matches_regex_findall(pattern, texts):
    expected = [regex.findall(pattern, text) for text in texts]

    words, counts = split_words([text.encode() for text in texts], pattern)

    assert words.cast("string").to_pylist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("dictionary_bytes", [0, 200, 10**6])
def test_token_ids_match_tiktoken_and_round_trip(spark, dictionary_bytes):
    vocabulary = queries.vocabulary()
    texts = [row[1] for row in make_corpus()]
    docs = table(spark, "documents", make_corpus())

    encoded_df = encode(docs, vocabulary, dictionary_bytes=dictionary_bytes)

    actual = encoded_df.select(
        "token_ids", vocabulary.decoded("token_ids").cast("string")
    )
    assert encoded_df.columns == [*docs.columns, "packed_ids"]
    assert_rows(
        actual, zip(tiktoken_ids(vocabulary, texts), [text or "" for text in texts])
    )


def test_fold_and_heap_merges_match_tiktoken_with_shuffled_ranks(spark):
    rng = random.Random(0)
    multibyte_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(60)
    }
    shuffled = rng.sample(sorted(multibyte_tokens), len(multibyte_tokens))
    vocabulary = Vocabulary(
        SINGLE_BYTES | {token: 256 + n for n, token in enumerate(shuffled)}
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(300)]
    expected = tiktoken_ids(vocabulary, words)

    words_df = make_df(spark, [(word.encode(),) for word in words], "word binary")

    assert_rows(words_df.select(vocabulary.merged(array("word"))[0]), zip(expected))
    assert [vocabulary.merged_by_heap(word.encode()) for word in words] == expected


def test_token_digests_hash_ids_and_text_without_shuffle(spark, tmp_path):
    rows = make_edge_case_documents()
    all_ids = tiktoken_ids(queries.vocabulary(), [text for _, text, *_ in rows])
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for (doc_id, text, *_), ids in zip(rows, all_ids)
    ]

    actual = queries.token_digests(spark, write_corpus(tmp_path, documents=rows))

    assert_rows(actual, expected)
    assert "Exchange hashpartitioning" not in get_final_plan(actual)


def test_empty_corpus_returns_no_rows_and_incomplete_vocabulary_raises(spark, tmp_path):
    assert queries.token_digests(spark, write_corpus(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
