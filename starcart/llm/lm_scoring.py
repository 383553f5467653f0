"""Score documents by the cross-entropy difference of two n-gram language models.

Follows Moore and Lewis, "Intelligent selection of language model training data" (2010). The target
model is trained on the target texts and the background model on the whole corpus. To keep them
comparable, both use the same order, smoothing and full vocabulary, and the larger model's counts
are scaled to the size of the smaller. Every n-gram is counted, and the counts stay distributed.

With ``c`` the scaled counts and ``h'`` the history ``h`` without its first word,

    P(w | h) = (c(h w) + m * P(w | h')) / (c(h) + m)

recursing down to the uniform distribution over the vocabulary. Scoring is leave-one-out: a
document's own n-grams are subtracted from the counts, so they cannot bias its score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, xxhash64

from starcart.functions.columns import sum_or_zero
from starcart.llm.arrays import (
    to_list_array,
    to_numpy,
    lengths_to_offsets,
    iter_text_chunks,
)
from starcart.llm.corpus import compute_group_count, hash_group
from starcart.llm.counting import (
    COUNT_RESPONSE_SCHEMA,
    COUNT_REQUEST_SCHEMA,
    answer,
    ask,
    read_count_responses,
)
from starcart.llm.words import TokenizedTexts
from starcart.operators.joins import union_all

# Row roles within a block: a document, an external target text, or the id of a target document.
_DOCUMENT, _TARGET_TEXT, _TARGET_ID = range(3)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double, score double, "
    "token_scores array<float>"
)


class _NgramBlock:
    """A block of texts processed by one task, encoded as n-grams of length 0 to ``order``."""

    def __init__(self, rows: pa.Table, order: int):
        is_id_row = pc.equal(rows["role"], _TARGET_ID)
        target_ids = rows["doc_id"].filter(is_id_row)
        texts = rows.filter(pc.invert(is_id_row))
        self.ids = texts["doc_id"]
        self.is_document = to_numpy(texts["role"]) == _DOCUMENT
        is_target_doc = to_numpy(pc.is_in(self.ids, target_ids, skip_nulls=True))
        self.in_model = [is_target_doc | ~self.is_document, self.is_document]

        ngrams = [np.empty((order, 0), np.uint64)]
        token_counts = [np.empty(0, np.int64)]
        for chunk in iter_text_chunks(texts["text"]):
            tokenized = TokenizedTexts(chunk, lower=True)
            ngrams.append(tokenized.ngrams(order))
            token_counts.append(tokenized.counts + 1)
        self.sizes = np.concatenate(token_counts)
        self.rows = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

        keys = [np.zeros(1, np.uint64)]
        self.codes = [np.zeros(len(self.rows), np.int32)]
        for hashes in np.hstack(ngrams):
            unique_hashes, codes = np.unique(hashes, return_inverse=True)
            self.codes.append((codes + sum(map(len, keys))).astype(np.int32))
            keys.append(unique_hashes)
        self.keys = np.concatenate(keys)

    def counts(self) -> np.ndarray:
        """Return this block's target and background counts for each n-gram key."""
        counts = np.zeros((len(self.keys), 2), np.int64)
        for column, model_mask in zip(counts.T, self.in_model):
            for codes in self.codes:
                column += np.bincount(
                    codes[model_mask[self.rows]], minlength=len(self.keys)
                )
        return counts

    def own_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each token's n-gram within the text that contains it."""
        composite_keys = self.rows * np.int64(len(self.keys)) + codes
        _, inverse, counts = np.unique(
            composite_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


@dataclass(frozen=True)
class _LanguageModels:
    """Parameters and scoring logic shared by both models. Tasks look up the counts separately."""

    order: int
    smoothing: float
    vocabulary: int
    buckets: int
    per_token: bool

    def questions(self, rows: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, self.order)
        return ask(rows["block"][0].as_py(), block.keys, block.counts(), self.buckets)

    def _losses(
        self, block: _NgramBlock, global_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the per-token losses in bits under the target and background models."""
        offsets = lengths_to_offsets(block.sizes)
        own_counts = [block.sizes[block.rows], *map(block.own_counts, block.codes[1:])]
        losses = []
        for model_counts, model_mask in zip(global_counts.T, block.in_model):
            scale, in_model = (
                global_counts[0].min() / max(model_counts[0], 1),
                model_mask[block.rows],
            )
            counts = (
                (model_counts[codes] - in_model * own) * scale
                for codes, own in zip(block.codes, own_counts)
            )
            num_tokens = next(counts)
            lower_order_count = next(counts)
            probability = (lower_order_count + 0.5) / (
                num_tokens + 0.5 * self.vocabulary
            )
            num_texts = lower_order_count[
                offsets[1:] - 1
            ]  # Each text has one start and one EOS token
            for count in counts:
                history_count = np.roll(lower_order_count, 1)
                history_count[offsets[:-1]] = num_texts
                probability = (count + self.smoothing * probability) / (
                    history_count + self.smoothing
                )
                lower_order_count = count
            losses.append(-np.log2(probability))
        return losses

    def scores(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, self.order)
        losses = self._losses(
            block, read_count_responses(responses, block.keys, self.buckets)
        )
        target_loss, background_loss = (
            np.bincount(block.rows, loss) / block.sizes for loss in losses
        )
        token_scores = pa.nulls(len(block.sizes), pa.list_(pa.float32()))
        if self.per_token:
            token_scores = to_list_array(
                np.subtract(*losses).astype(np.float32), block.sizes
            )
        columns = {
            "doc_id": block.ids,
            "n_tokens": block.sizes,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
            "token_scores": token_scores,
        }
        return pa.table(columns).filter(pa.array(block.is_document))


def _count_vocabulary_and_tokens(texts: DataFrame) -> tuple[int, int]:
    """Return the vocabulary size and the total token count."""

    def count_words(batches):
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                words, counts = np.unique(
                    TokenizedTexts(chunk, lower=True).ngrams(1), return_counts=True
                )
                yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    word_counts = texts.select("text").mapInArrow(count_words, "word long, count long")
    return tuple(word_counts.agg(count_distinct("word"), sum_or_zero("count")).first())


def cross_entropy_difference(
    docs: DataFrame,
    *,
    target_ids: DataFrame | None = None,
    target_texts: DataFrame | None = None,
    order: int = 2,
    smoothing: float = 100.0,
    per_token: bool = False,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Score each (``doc_id``, ``text``) row. Lower scores mean greater similarity to the target.

    Returns one row per input row with ``doc_id``, ``n_tokens``, the mean ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. Tokens are lowercased
    words, runs of symbols and an end-of-sequence (EOS) token; null or empty text has only the EOS
    token. Duplicate rows are each counted and scored, and a null id never matches a target id. If
    the target is empty, every row scores 0. Other columns are ignored, and empty input produces
    empty output.

    Args:
        target_ids: the ``doc_id`` of corpus documents to use as target examples.
        target_texts: the ``text`` of external target examples, which are not scored themselves.
        order: the maximum n-gram length.
        smoothing: the pseudo-count given to the lower-order model when interpolating. Unigrams
            use additive smoothing with a pseudo-count of 0.5.
        per_token: whether to add each token's loss difference as ``token_scores``.
        block_tokens: the approximate number of tokens per block. Does not affect the result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    doc_id = col("doc_id").cast("long")
    null_id = lit(None).cast("long")
    inputs = [
        (docs, doc_id, col("text"), _DOCUMENT),
        (target_texts, null_id, col("text"), _TARGET_TEXT),
        (target_ids, doc_id, lit(None).cast("string"), _TARGET_ID),
    ]
    rows = union_all(
        [
            df.select(id_col, text_col, lit(role)).toDF("doc_id", "text", "role")
            for df, id_col, text_col, role in inputs
            if df is not None
        ]
    )
    vocab_size, num_tokens = _count_vocabulary_and_tokens(
        rows.filter(col("role") != _TARGET_ID)
    )
    num_blocks = compute_group_count(docs.sparkSession, num_tokens, block_tokens)
    models = _LanguageModels(
        order, smoothing, max(vocab_size, 1), num_blocks * order, per_token
    )

    def group_by_block():
        # A target id hashes to the same block as its document, avoiding a join against the texts.
        block_id = hash_group(num_blocks, coalesce("doc_id", xxhash64("text")))
        return (
            rows.withColumn("block", block_id)
            .toDF(*rows.columns, "block")
            .groupBy("block")
        )

    count_requests = group_by_block().applyInArrow(
        lambda block: models.questions(block), COUNT_REQUEST_SCHEMA
    )
    count_responses = count_requests.groupBy("bucket").applyInArrow(
        answer, COUNT_RESPONSE_SCHEMA
    )
    scores = (
        group_by_block()
        .cogroup(count_responses.groupBy("block"))
        .applyInArrow(
            lambda block, responses: models.scores(block, responses), _SCORES_SCHEMA
        )
    )
    return scores if per_token else scores.drop("token_scores")
