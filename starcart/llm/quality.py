"""Quality classifier using logistic regression over hashed word n-grams.

Training uses FTRL-Proximal, from McMahan et al., "Ad click prediction: a view from the trenches"
(2013). Shards are trained in parallel with online updates, and their accumulators are averaged
after each epoch. Scoring is a sparse dot product computed while scanning the texts and needs no
shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from starcart.functions.columns import sum_or_zero
from starcart.llm.arrays import (
    AMOUNTS_SCHEMA,
    collect_sums,
    map_texts,
    to_numpy,
    iter_text_chunks,
    sigmoid,
)
from starcart.llm.corpus import hash_group
from starcart.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from starcart.llm.words import TokenizedTexts, count_cells
from starcart.sources.scratch import materialize_observed

THRESHOLD = 0.3
# Accumulators are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_STEP = 2.0**-32


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes case-sensitive words and symbol runs into n-gram features up to length ``order``.

    Each n-gram length has ``buckets`` columns, plus one for its fraction of repeated n-grams.
    Without that feature, repetitive text could only be recognised by its vocabulary.
    """

    order: int = 2
    buckets: int = 1 << 17

    @property
    def width(self) -> int:
        """The number of feature columns. The last is the intercept."""
        return self.order * (self.buckets + 1) + 1

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (rows, columns, values), weighting n-grams by sqrt(relative frequency)."""
        words = TokenizedTexts(texts, lower=False)
        all_rows = np.arange(len(texts))
        num_ngrams = words.counts + 1
        entries = [(all_rows, np.full(len(texts), self.width - 1), np.ones(len(texts)))]
        for order_index, hashes in enumerate(words.ngrams(self.order)):
            offset = order_index * (self.buckets + 1)
            buckets = (hashes % self.buckets).astype(np.int64)
            rows, buckets, counts = count_cells(
                np.repeat(all_rows, num_ngrams), buckets, self.buckets
            )
            entries.append((rows, offset + buckets, np.sqrt(counts / num_ngrams[rows])))
            repeat_ratios = 1 - np.bincount(rows) / num_ngrams
            entries.append(
                (all_rows, np.full(len(texts), offset + self.buckets), repeat_ratios)
            )
        return tuple(map(np.concatenate, zip(*entries)))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal training hyperparameters.

    Attributes:
        alpha, beta: a feature's learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``.
        l1, l2: regularisation strengths. ``l1`` keeps uninformative weights at exactly 0.
        epochs: number of training rounds; the shards are averaged after each.
        passes: number of passes over each shard's examples per epoch.
        shard_bytes: approximate bytes of text per shard.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 3
    passes: int = 2
    shard_bytes: int = 8 << 20

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss for accumulators ``z`` and ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ):
        """Update ``state``, the paper's ``z`` and ``n`` accumulators, in place for one example."""
        z, n = state[0][columns], state[1][columns]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0][columns], state[1][columns] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one weight per feature, so its size is independent of the data."""

    features: NgramFeaturizer
    weights: np.ndarray

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, columns, values = self.features.of(texts)
        return sigmoid(np.bincount(rows, self.weights[columns] * values))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""
        return map_texts(text, lambda texts: pa.array(self.chances(texts)), "double")


def train_shard(
    shard: pa.Table,
    initial_state: np.ndarray,
    featurizer: NgramFeaturizer,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Train one epoch on a shard of ``doc_id``, ``text`` and ``label``; return the accumulators."""
    shard, vectors = shard.sort_by("doc_id"), []
    for chunk in iter_text_chunks(shard["text"]):
        rows, columns, values = featurizer.of(chunk)
        order = np.argsort(rows, kind="stable")
        offsets = np.cumsum(np.bincount(rows))[:-1]
        vectors += zip(
            np.split(columns[order], offsets), np.split(values[order], offsets)
        )

    state = initial_state.copy()
    labels = to_numpy(shard["label"])
    rng = np.random.default_rng(0)
    for _ in range(ftrl.passes):
        for index in rng.permutation(len(vectors)):
            ftrl.update(state, *vectors[index], labels[index])
    return state


def _sum_shard_updates(
    sharded: DataFrame, state: np.ndarray, featurizer: NgramFeaturizer, ftrl: FtrlConfig
) -> np.ndarray:
    def compute_delta(shard: pa.Table) -> pa.Table:
        delta = np.rint(
            (train_shard(shard, state, featurizer, ftrl) - state).ravel()
            / _FIXED_POINT_STEP
        )
        indices = np.flatnonzero(delta)
        return pa.table({"place": indices, "amount": delta[indices].astype(np.int64)})

    shard_deltas = sharded.groupBy("shard").applyInArrow(compute_delta, AMOUNTS_SCHEMA)
    return (
        collect_sums(shard_deltas, state.size).reshape(state.shape) * _FIXED_POINT_STEP
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit the classifier on the ``text`` of ``docs``, using ``labels`` (``doc_id``, ``label``).

    Uses at most ``max_examples`` documents; see ``sample_labelled_examples`` for sampling, null and
    duplicate handling. Other columns are ignored. With no examples, every text scores 0.5.
    """
    examples, metrics = materialize_observed(
        sample_labelled_examples(docs, labels, max_examples),
        size=sum_or_zero(octet_length("text")),
    )
    num_shards = max(math.ceil(metrics["size"] / ftrl.shard_bytes), 1)
    sharded = examples.withColumn("shard", hash_group(num_shards, "doc_id"))
    sharded = sharded.repartitionById(num_shards, "shard")
    state = np.zeros((2, featurizer.width))
    for _ in range(ftrl.epochs):
        state = (
            state + _sum_shard_updates(sharded, state, featurizer, ftrl) / num_shards
        )
    return QualityModel(featurizer, ftrl.weights(*state))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving columns and duplicates."""
    return docs.filter(model.score("text") >= threshold)
