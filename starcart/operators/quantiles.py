"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module caps the number
of values per task. Small groups are sorted directly. For large groups, a quantile sketch finds a
bracket (an interval guaranteed to contain the quantile) and narrows it until it fits the cap. Only
values inside the bracket are shuffled and sorted; the rest are counted map-side.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starcart.functions.columns import quoted
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# The sketch splits a bracket into this many buckets; each boundary is off by at most half a bucket.
_NUM_BUCKETS = 500
# The next bracket spans three buckets, and the error at its two bounds may add a fourth.
_RETAINED_FRACTION = 4 / _NUM_BUCKETS
# Each bucket must hold a few values, or rounding a rank could skip it.
_MIN_VALUES_PER_TASK = 4 * _NUM_BUCKETS
_GROUP = "_group"


class Quantile(NamedTuple):
    """A quantile of ``column`` to compute, where ``fraction`` is between 0 and 1."""

    column: str
    fraction: float


class _QuantileSearch:
    """Aggregate expressions that locate one quantile, given rows tagged with their group's bracket."""

    def __init__(self, name: str, quantile: Quantile):
        self.name, self.bracket = name, f"_bracket_{name}"
        value = quoted(quantile.column)
        low = f"coalesce({self.bracket}.low, double('-Infinity'))"
        high = f"coalesce({self.bracket}.high, double('Infinity'))"
        self._low = f"min({low})"
        self._high = f"min({high})"
        self._inside = (
            f"IF({value} > {low} AND {value} < {high}, double({value}), NULL)"
        )
        self._count = f"count({value})"
        # Offset from the first value inside the bracket. If out of range, the quantile is a bound.
        self._position = (
            f"({self._count} - 1) * {quantile.fraction}D - count_if({value} <= {low})"
        )

    def narrowed(self, max_values: int) -> Column:
        """Narrow a bracket exceeding ``max_values`` to the quantile's bucket and its two neighbours."""
        fractions = ", ".join(f"{i / _NUM_BUCKETS}D" for i in range(_NUM_BUCKETS + 1))
        sketch = (
            f"percentile_approx({self._inside}, array({fractions}), {2 * _NUM_BUCKETS})"
        )
        boundaries = f"IF(count({self._inside}) > {max_values}, {sketch}, NULL)"
        relative_rank = f"try_divide({self._position}, count({self._inside}))"
        bucket = f"int(least(greatest({relative_rank} * {_NUM_BUCKETS}, 0), {_NUM_BUCKETS - 1}))"
        low = f"coalesce(get({boundaries}, {bucket} - 1), {self._low})"
        high = f"coalesce(get({boundaries}, {bucket} + 2), {self._high})"
        return expr(f"struct({low} AS low, {high} AS high) AS {self.bracket}")

    def gathered(self) -> Column:
        """Collect the bracket's sorted values, including both bounds, and the quantile's position."""
        sorted_values = f"sort_array(collect_list({self._inside}))"
        values = f"concat(array({self._low}), {sorted_values}, array({self._high}))"
        position = f"least(greatest({self._position}, -1), count({self._inside})) + 1"
        result = f"struct({values} AS values, {position} AS position)"
        return expr(f"IF({self._count} > 0, {result}, NULL) AS {self.name}")

    def interpolated(self) -> Column:
        """Linearly interpolate the quantile from the result of ``gathered``."""
        values = f"{self.name}.values"
        position = f"{self.name}.position"
        lower = f"{values}[int(floor({position}))]"
        upper = f"{values}[int(ceil({position}))]"
        weight = f"({position} % 1)"
        return expr(f"{lower} * (1 - {weight}) + {upper} * {weight} AS {self.name}")


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    quantiles: Mapping[str, Quantile],
    values_per_task: int = 250_000,
) -> DataFrame:
    """Return one row per group with a column per named quantile, null if there are no values.

    For n sorted values, a quantile is at the zero-based position (n - 1) * fraction, with linear
    interpolation. Nulls are ignored; all other values must be finite.

    The grouping columns are scanned once to compute group sizes. ``df`` is then scanned once, plus
    once for each factor of 125 by which the largest group exceeds ``values_per_task``.
    """
    if values_per_task < _MIN_VALUES_PER_TASK:
        raise ValueError(f"values_per_task must be at least {_MIN_VALUES_PER_TASK}")
    searches = [_QuantileSearch(name, quantile) for name, quantile in quantiles.items()]
    unbounded = expr("CAST(NULL AS struct<low: double, high: double>)")
    initial_brackets = {search.bracket: unbounded for search in searches}

    group_sizes = df.groupBy(*groups).count()
    max_bracket_size = group_sizes.agg(F.max("count")).first()[0] or 0
    if max_bracket_size <= values_per_task:
        bracketed_df = df.withColumns(initial_brackets)
    else:
        group_key = struct(*groups).alias(
            _GROUP
        )  # A struct makes the join key null-safe
        keyed_df = df.select("*", group_key)
        large_groups = materialize(
            group_sizes.filter(col("count") > values_per_task).select(group_key)
        )
        brackets = large_groups.withColumns(initial_brackets)
        while max_bracket_size > values_per_task:
            brackets = materialize(
                lookup_join(keyed_df, brackets, _GROUP, "inner")
                .groupBy(_GROUP)
                .agg(*[search.narrowed(values_per_task) for search in searches])
            )
            max_bracket_size = math.ceil(max_bracket_size * _RETAINED_FRACTION)
        bracketed_df = lookup_join(keyed_df, brackets, _GROUP)

    return (
        bracketed_df.groupBy(*groups)
        .agg(*[search.gathered() for search in searches])
        .select(*groups, *[search.interpolated() for search in searches])
    )
