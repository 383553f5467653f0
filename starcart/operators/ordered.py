"""Window functions for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from starcart.functions.columns import coalesce_zero
from starcart.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


def add_window_columns(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums, totals and lag/lead values within ordered groups.

    A standard window processes each group in a single task. This function range-partitions the rows
    evenly instead, so a large group spans many partitions. Each is scanned independently, and a
    summary with one row per partition and group carries sums and lag/lead values across boundaries.

    Args:
        groups: the grouping columns. If empty, all rows form one group.
        order: ascending sort columns, which must order each group's rows without ties.
        running: maps an output column to the column to sum up to and including the current row.
        total: maps an output column to the column to sum over the whole group.
        previous: maps an output column to the column to lag by one row; null for the first row.
        following: maps an output column to the column to lead by one row; null for the last row.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*groups, *order).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    local_window = Window.partitionBy(_SLICE, *groups).orderBy(*order)
    summary_window = Window.partitionBy(*groups).orderBy(_SLICE)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    sort_key = struct(*order)

    # Per output column: the partition summary, the value from other partitions, and the result.
    summary_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, column in (running or {}).items():
        summary_exprs[name] = F.sum(column)
        carry_exprs[name] = F.sum(name).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_sum = F.sum(column).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        output_exprs[name] = coalesce_zero(name) + coalesce_zero(running_sum)
    for name, column in (total or {}).items():
        summary_exprs[name] = F.sum(column)
        carry_exprs[name] = F.sum(name).over(summary_window.rowsBetween(*full_frame))
        output_exprs[name] = coalesce(
            name, F.sum(column).over(local_window.rowsBetween(*full_frame))
        )
    for mapping, boundary_agg, offset_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, column in (mapping or {}).items():
            value_struct = struct(
                column
            )  # Distinguishes a null value from a missing row
            summary_exprs[name] = boundary_agg(value_struct, sort_key)
            carry_exprs[name] = offset_fn(name).over(summary_window)
            output_exprs[name] = coalesce(
                offset_fn(value_struct).over(local_window), name
            )[column]

    join_key = struct(_SLICE, *groups).alias(_GROUP)
    carry_df = (
        partitioned_df.groupBy(_SLICE, *groups)
        .agg(*[expr.alias(name) for name, expr in summary_exprs.items()])
        .withColumns(
            {**carry_exprs, "_is_cut": count("*").over(Window.partitionBy(*groups)) > 1}
        )
        .filter("_is_cut")
        .select(join_key, *carry_exprs)
    )
    # Only a partition's first and last groups can cross a boundary, so the broadcast has at most
    # two rows per partition.
    return (
        partitioned_df.select("*", join_key)
        .join(broadcast(carry_df), _GROUP, "left")
        .select(
            *rows.columns, *[expr.alias(name) for name, expr in output_exprs.items()]
        )
    )
