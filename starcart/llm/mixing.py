"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudo-random sampling key. A source's documents are range-sorted by that key,
and a distributed prefix sum of their word counts finds the budget cutoff. A budget larger than the
source is filled with full epochs first. Only built-in functions are used, and neither a large
source nor a large number of sources creates a single-task bottleneck.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    least,
    lit,
    regexp_substr,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcart.functions.columns import coalesce_zero, sum_or_zero
from starcart.llm.corpus import word_count
from starcart.operators.joins import literal_rows, lookup_join
from starcart.operators.ordered import add_window_columns
from starcart.sources.scratch import materialize, materialize_observed


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        volume: the word count of the mix, as a multiple of the total input word count.
        max_epochs: the maximum number of passes over a source. Any shortfall is redistributed to
            the other sources by weight.
        seed: the random seed for the order in which a source's documents are sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _assign_source_weights(
    sources: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = literal_rows(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        joined = lookup_join(
            sources,
            weight_lookup.select(_null_safe_source_key(), "weight"),
            "source_key",
        )
        return joined.withColumn("weight", coalesce_zero("weight"))
    ranked_sources = add_window_columns(
        sources.withColumns({"is_null": isnull("source_key.source"), "one": lit(1)}),
        groups=[],
        order=["is_null", "source_key"],
        running={"place": "one"},
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked_sources.withColumn(
        "weight", weight_array[((col("place") - 1) % len(weights)).cast("int")]
    )


def _allocate_word_budgets(
    sources: DataFrame, total_budget: float, config: MixConfig
) -> DataFrame:
    """Split ``total_budget`` by weighted water-filling: each source gets min(level * weight, cap).

    Sources are sorted by the level at which they reach their cap. Each gives a candidate level: the
    budget left after capping all earlier sources, divided by the remaining weight. The maximum
    candidate is the level that iterative redistribution would converge to.
    """
    cap = when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0)
    running_totals = add_window_columns(
        _assign_source_weights(sources, config.weights).withColumns(
            {"most": cap, "full_at": coalesce_zero(try_divide(cap, "weight"))}
        ),
        groups=[],
        order=["full_at", "source_key"],
        running={"most_so_far": "most", "weight_so_far": "weight"},
        total={"all_weight": "weight"},
    )
    candidate_level = try_divide(
        total_budget - expr("most_so_far - most"),
        expr("all_weight - weight_so_far + weight"),
    )
    running_totals, metrics = materialize_observed(
        running_totals, level=coalesce_zero(F.max(candidate_level))
    )
    target = least(col("most").cast("double"), col("weight") * metrics["level"])
    return running_totals.select("source_key", "source_size", target.alias("target"))


def _add_epochs_and_remaining_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the budget left before each row (``wanted``)."""
    doc_sizes, metrics = materialize_observed(
        docs.select(
            "doc_id",
            "source",
            _sampling_hash(config.seed),
            word_count("text").alias("size"),
        ),
        words=sum_or_zero("size"),
    )
    sources = doc_sizes.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    budgets = _allocate_word_budgets(
        sources, float(config.volume * metrics["words"]), config
    )
    running_totals = add_window_columns(
        doc_sizes,
        ["source"],
        ["draw", "doc_id", "size"],
        running={"size_so_far": "size"},
    )
    return (
        lookup_join(
            running_totals.select("*", _null_safe_source_key()),
            budgets,
            "source_key",
            "inner",
        )
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn(
            "wanted", expr("budget - epochs * source_size - (size_so_far - size)")
        )
    )


def _sampled_word_count() -> Column:
    return expr("epochs * size + least(greatest(wanted, 0), size)").alias("taken")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each (``doc_id``, ``source``, ``text``) row.

    Returns one row per input row with ``doc_id``, its word count ``size``, its source's
    ``source_size`` and ``target``, the sampled word count ``taken`` (including repeats), and
    ``source``. For each source, ``taken`` sums to the rounded target. The result is independent of
    the input partitioning.

    Null text has size 0, a null source is treated as a separate source, and null ids get no special
    handling. Duplicate rows are each counted. Other columns are ignored, and empty input produces
    empty output.
    """
    plan = _add_epochs_and_remaining_budget(docs, config)
    return plan.select(
        "doc_id", "size", "source_size", "target", _sampled_word_count(), "source"
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    # Possessive quantifiers keep the regex engine from recursing once per word.
    return regexp_substr(text, format_string(r"^(?:\s*+\S++){%d}+", num_words))


def mix_documents(
    docs: DataFrame, config: MixConfig, epoch_column: str | None = None
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per time it is sampled.

    The row that crosses a source's budget is truncated after its last sampled word, and its
    ``n_chars`` is updated if that column exists. Rows without words are never sampled. All other
    columns pass through, regardless of name; ``epoch_column`` adds or replaces a column with each
    row's zero-based repeat index. The texts are shuffled only once, to join with the sampling plan.
    """
    doc_key = xxhash64("source", "doc_id").alias("origin")
    join_keys = ["origin", "draw"]
    plan = materialize(
        _add_epochs_and_remaining_budget(docs, config)
        .filter(_sampled_word_count() > 0)
        .groupBy(doc_key, "draw")
        .agg(*[F.max(name).alias(name) for name in ("size", "epochs", "wanted")])
    )
    # Duplicate rows share the same join keys and are adjacent in the source's sampling order.
    duplicate_index = (
        row_number().over(Window.partitionBy(join_keys).orderBy(join_keys)) - 1
    )
    exploded = (
        docs.select(doc_key, _sampling_hash(config.seed), struct("*").alias("row"))
        .join(plan, join_keys)
        .withColumn("wanted", col("wanted") - duplicate_index * col("size"))
        .select("row", "size", _sampled_word_count())
        .filter("taken > 0")
        .withColumn("epoch", expr("explode(sequence(0, int((taken - 1) div size)))"))
    )
    remaining_words = expr("taken - epoch * size")
    truncated_text = _truncate_to_words(col("row.text"), remaining_words)
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        length = F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", length)
    row = when(remaining_words < col("size"), truncated_row).otherwise(col("row"))
    if epoch_column:
        row = row.withField(epoch_column, col("epoch"))
    return exploded.select(row.alias("row")).select("row.*")
