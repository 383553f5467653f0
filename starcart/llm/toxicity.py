"""A k-nearest-neighbours toxicity classifier using exact TF-IDF cosine similarity.

Toxicity comes from a few percent of a text's words, so topic would dominate a similarity computed
over the full vocabulary. Only discriminative terms are therefore used as features, weighted by
lift: their frequency in toxic examples relative to clean ones. Text length is one extra feature.
Document frequencies come from the whole corpus. Scores are calibrated on out-of-fold predictions:
each example is held out of both the term weighting and the index used to score it.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    size,
    try_divide,
    when,
)

from starcart.functions.columns import sum_or_zero
from starcart.llm.arrays import (
    flatten_list_column,
    to_list_array,
    map_texts,
    to_numpy,
    iter_text_chunks,
    sigmoid,
    sum_counters,
)
from starcart.llm.block_max import BlockMaxIndex
from starcart.llm.corpus import hash_group
from starcart.llm.examples import MAX_EXAMPLES, sample_distinct_examples
from starcart.llm.words import TokenizedTexts, count_cells
from starcart.sources.scratch import materialize_observed

THRESHOLD = 0.5
# Maximum number of example vector entries collected to the driver and shipped to tasks.
MAX_POSTINGS = 5_000_000

_STEM_LENGTH = 6
_NUM_FOLDS = 5
# A discriminative term must be more frequent in toxic examples by a G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
# A term's weight rises linearly from 0 at a lift of 1, to 1 at this lift.
_FULL_LIFT = 10
# Epsilon added to every distance, so an identical example gets a large but finite weight.
_NEAREST = 1e-3
# Prior slope and intercept for Platt scaling, used as is when there are no examples.
_CALIBRATION_PRIOR = (6.0, -3.0)
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, cosine: double, toxic: double>>"
)

TermCounts = tuple[np.ndarray, np.ndarray]


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of every long word's stem."""
    is_long = words.lengths >= _STEM_LENGTH
    hashes = np.append(words.hashes(), words.hashes(_STEM_LENGTH)[is_long])
    return np.append(words.rows, words.rows[is_long]), hashes.view(np.int64)


def _count_terms(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse (rows, dimensions, counts). The last dimension is the word count plus one."""
    words = TokenizedTexts(texts, lower=True)
    rows, hashes = _hash_terms(words)
    term_ids = to_numpy(pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1))
    rows, dimensions, counts = count_cells(
        np.append(rows[term_ids >= 0], np.arange(len(texts))),
        np.append(term_ids[term_ids >= 0], np.full(len(texts), len(vocabulary))),
        len(vocabulary) + 1,
    )
    counts[dimensions == len(vocabulary)] += words.counts
    return rows, dimensions, counts


def _split_counts_by_text(
    dimensions: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> list[TermCounts]:
    ends = np.cumsum(lengths)
    return [
        (dimensions[start:end], counts[start:end])
        for start, end in zip(ends - lengths, ends)
    ]


class KnnIndex:
    """Index of labelled unit vectors. Duplicate vectors are merged and their labels averaged.

    Dimensions with an ``idf`` of 0 are dropped.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        counted: list[TermCounts],
        idf: np.ndarray,
        k: int,
    ):
        self._idf, self._k = idf, k
        examples_by_vector = defaultdict(list)
        vectors = [self.vector(*counts) for counts in counted]
        for example, (dimensions, weights) in enumerate(vectors):
            # Sorting by the highest-weight dimension first puts similar examples in the same blocks.
            key = dimensions[weights.argmax()], dimensions.tobytes(), weights.tobytes()
            examples_by_vector[key].append(example)
        groups = [examples_by_vector[key] for key in sorted(examples_by_vector)]
        self.ids = np.array([ids[group].min() for group in groups], np.int64)
        self.toxic = np.array([labels[group].mean() for group in groups])

        distinct = [vectors[group[0]] for group in groups]
        self._index = BlockMaxIndex(
            np.repeat(
                np.arange(len(groups)), [len(weights) for _, weights in distinct]
            ),
            np.concatenate(
                [np.empty(0, np.int64), *(dimensions for dimensions, _ in distinct)]
            ),
            np.concatenate([np.empty(0), *(weights for _, weights in distinct)]),
            len(idf),
        )

    def vector(self, dimensions: np.ndarray, counts: np.ndarray) -> TermCounts:
        """Return the L2-normalised TF-IDF vector, using square-root term frequencies.

        The word count is log-scaled so that a long text does not dilute a few toxic terms.
        """
        weights = (
            np.append(np.sqrt(counts[:-1]), np.log1p(counts[-1]))
            * self._idf[dimensions]
        )
        return dimensions[weights > 0], weights[weights > 0] / np.sqrt(
            weights @ weights
        )

    def votes(
        self, counted: list[TermCounts]
    ) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Yield each text's inverse-distance-weighted vote, neighbour indices and similarities."""
        keys = [
            (dimensions.tobytes(), counts.tobytes()) for dimensions, counts in counted
        ]
        distinct, results = dict(zip(keys, counted)), {}
        vectors = [self.vector(*counts) for counts in distinct.values()]
        for key, (rows, cosines) in zip(
            distinct, self._index.nearest_each(vectors, self._k)
        ):
            weights = 1 / (1 - cosines + _NEAREST)
            results[key] = (
                weights @ self.toxic[rows] / (weights.sum() or 1),
                rows,
                cosines,
            )
        return (results[key] for key in keys)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: discriminative term hashes, example index and Platt scaling coefficients."""

    telling: np.ndarray
    examples: KnnIndex
    calibration: np.ndarray

    def counted(self, texts: list[bytes]) -> list[TermCounts]:
        """Return each text's sparse term counts as (dimensions, counts)."""
        rows, dimensions, counts = _count_terms(texts, self.telling)
        return _split_counts_by_text(dimensions, counts, np.bincount(rows))

    def _verdicts(self, texts: list[bytes]) -> pa.StructArray:
        votes, neighbours, cosines = zip(*self.examples.votes(self.counted(texts)))
        rows = np.concatenate(neighbours)
        evidence = pa.StructArray.from_arrays(
            [
                self.examples.ids[rows],
                np.concatenate(cosines),
                self.examples.toxic[rows],
            ],
            ["doc_id", "cosine", "toxic"],
        )
        scores = sigmoid(np.polyval(self.calibration, np.array(votes)))
        evidence_per_text = to_list_array(evidence, list(map(len, neighbours)))
        return pa.StructArray.from_arrays(
            [scores, evidence_per_text], ["score", "evidence"]
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's toxicity probability (``score``) and ``evidence``.

        The evidence lists the nearest examples with their ``cosine`` and their ``toxic`` label.
        Null is treated as empty text, which scores like any text with no discriminative terms.
        """
        return map_texts(text, self._verdicts, _PREDICTION_SCHEMA)


def _g_statistic(
    toxic: Column, clean: Column, total_toxic: int, total_clean: int
) -> Column:
    def entropy(*counts: Column) -> Column:
        total, *parts = (n * log(greatest(n, lit(1))) for n in (sum(counts), *counts))
        return total - sum(parts)

    absent_entropy = entropy(total_toxic - toxic, total_clean - clean)
    return 2 * (
        entropy(lit(total_toxic), lit(total_clean))
        - entropy(toxic, clean)
        - absent_entropy
    )


def _select_discriminative_terms(
    examples: DataFrame, cell_sizes: list[int]
) -> DataFrame:
    """Return each selected ``term`` and its weights (``tells``): per held-out fold, then overall.

    An example's ``cell`` is ``2 * fold + label``; ``cell_sizes`` holds the example count per cell.
    """
    cells = [f"cell_{cell}" for cell in range(len(cell_sizes))]

    def count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = to_numpy(batch["cell"])
            for chunk in iter_text_chunks(batch["text"]):
                rows, hashes = _hash_terms(TokenizedTexts(chunk, lower=True))
                terms, term_ids = np.unique(hashes, return_inverse=True)
                rows, term_ids, _ = count_cells(rows, term_ids, max(len(terms), 1))
                counts = np.zeros((len(cells), len(terms)), np.int32)
                np.add.at(counts, (cell_ids[rows], term_ids), 1)
                cell_ids = cell_ids[len(chunk) :]
                yield pa.record_batch([terms, *counts], ["term", *cells])

    doc_freqs, cell_totals = materialize_observed(
        examples.select("text", "cell")
        .mapInArrow(
            count_examples, ", ".join(["term long", *[f"{cell} int" for cell in cells]])
        )
        .groupBy("term")
        .agg(*[F.sum(cell).alias(cell) for cell in cells]),
        **{cell: sum_or_zero(cell) for cell in cells},
    )

    def compute_term_weight(held_out_fold: int) -> Column:
        def sum_by_label(per_cell: list) -> list:
            train_folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
            return [
                sum(per_cell[2 * f + label] for f in train_folds) for label in (0, 1)
            ]

        clean, toxic = sum_by_label([col(cell) for cell in cells])
        clean_terms, toxic_terms = sum_by_label([cell_totals[cell] for cell in cells])
        total_clean, total_toxic = sum_by_label(cell_sizes)
        # Correct for length bias: if toxic texts are longer, even neutral terms occur in more of them.
        total_toxic = max(
            total_toxic, total_clean * toxic_terms / clean_terms if clean_terms else 0
        )
        is_significant = (
            _g_statistic(toxic, clean, total_toxic, total_clean) >= _MIN_G_STATISTIC
        )
        lift = least(
            try_divide(toxic * total_clean, clean * total_toxic), lit(_FULL_LIFT)
        )
        return when(
            is_significant & (lift > 1), (lift - 1) / (_FULL_LIFT - 1)
        ).otherwise(0.0)

    weights = array(*map(compute_term_weight, range(_NUM_FOLDS + 1)))
    # Terms absent from all toxic examples cannot qualify, so skip the expensive tests for them.
    candidates = doc_freqs.filter(sum(map(col, cells[1::2])) > 0)
    return candidates.select("term", weights.alias("tells")).filter(
        array_max("tells") > 0
    )


def _collect_with_size_check(rows: DataFrame, postings: Column) -> pa.Table:
    materialized, metrics = materialize_observed(rows, postings=sum_or_zero(postings))
    if metrics["postings"] > MAX_POSTINGS:
        raise ValueError(
            f"the index would exceed {MAX_POSTINGS} postings; lower max_examples"
        )
    return materialized.toArrow()


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    num_features = len(vocabulary) + 1

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        chunk_dims = (
            _count_terms(chunk, vocabulary)[1]
            for chunk in iter_text_chunks(batch["text"])
        )
        return sum(
            np.bincount(dimensions, minlength=num_features) for dimensions in chunk_dims
        )

    doc_freqs = sum_counters(docs.select("text"), count_documents, num_features)
    return 1 + np.log(
        (1 + doc_freqs[-1]) / (1 + doc_freqs)
    )  # every text has the last dimension


def _collect_example_term_counts(
    examples: DataFrame, vocabulary: np.ndarray
) -> pa.Table:
    def vectorize(texts: list[bytes]) -> pa.StructArray:
        rows, *columns = _count_terms(texts, vocabulary)
        per_text = [to_list_array(column, np.bincount(rows)) for column in columns]
        return pa.StructArray.from_arrays(per_text, ["dimensions", "counts"])

    term_counts = map_texts(
        "text", vectorize, "dimensions array<long>, counts array<long>"
    )
    counts_df = examples.withColumn("counted", term_counts).select(
        "doc_id", "cell", "counted.*"
    )
    return _collect_with_size_check(counts_df, size("counts")).sort_by("doc_id")


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to the votes and labels by Newton's method."""
    inputs = np.vander(votes, 2)
    coefs = np.array(_CALIBRATION_PRIOR)
    l2_penalty = 0.1
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (probs - labels) + l2_penalty * (
            coefs - _CALIBRATION_PRIOR
        )
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.linalg.norm(step), 1)
    return coefs


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a classifier on the ``text`` of ``docs``, using ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` distinct texts are used; see ``sample_distinct_examples`` for sampling
    and null and duplicate handling. Every row of ``docs`` counts towards the document frequencies.
    Other columns are ignored. With no examples, every text scores 0.05 and has no evidence.
    """
    cell = 2 * hash_group(_NUM_FOLDS, "text") + col("label")
    size_aggs = {str(i): count_if(col("cell") == i) for i in range(2 * _NUM_FOLDS)}
    examples, metrics = materialize_observed(
        sample_distinct_examples(docs, labels, max_examples).withColumn("cell", cell),
        **size_aggs,
    )
    terms = _collect_with_size_check(
        _select_discriminative_terms(examples, [metrics[name] for name in size_aggs]),
        lit(1),
    )
    terms = terms.sort_by("term")
    vocabulary = to_numpy(terms["term"])
    weights = flatten_list_column(terms["tells"])[0].reshape(-1, _NUM_FOLDS + 1)
    idf = _compute_idf(docs, vocabulary)

    table = _collect_example_term_counts(examples, vocabulary)
    ids, (folds, toxic) = to_numpy(table["doc_id"]), np.divmod(
        to_numpy(table["cell"]), 2
    )
    term_counts = _split_counts_by_text(
        flatten_list_column(table["dimensions"])[0],
        *flatten_list_column(table["counts"]),
    )

    def build_index_excluding(fold: int) -> KnnIndex:
        train_idx = np.flatnonzero(folds != fold)
        fold_idf = idf * np.append(weights[:, fold], 1)
        train_counts = [term_counts[example] for example in train_idx]
        return KnnIndex(
            ids[train_idx], toxic[train_idx], train_counts, fold_idf, neighbours
        )

    votes = np.zeros(len(ids))
    for fold in range(_NUM_FOLDS):
        test_idx = np.flatnonzero(folds == fold)
        votes[test_idx] = [
            vote
            for vote, *_ in build_index_excluding(fold).votes(
                [term_counts[i] for i in test_idx]
            )
        ]
    return ToxicityModel(
        vocabulary, build_index_excluding(_NUM_FOLDS), _fit_platt_scaling(votes, toxic)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving columns and duplicates."""
    return docs.filter(model.verdict("text")["score"] < threshold)
