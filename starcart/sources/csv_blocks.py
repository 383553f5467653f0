"""Parallel detection of record boundaries in large CSV files.

Quoted fields may contain newlines, so a task that starts mid-file cannot tell where a record
begins. However, each line can be treated as a state transition: whether it ends inside quotes
depends only on its text and whether it starts inside quotes. A single scan composes these
transitions per block for both start states, and the block summaries then determine each block's
actual start state.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    shiftright,
    when,
)

from starcart.functions.csv_text import ends_inside_quotes
from starcart.session import is_local
from starcart.sources.scratch import materialize, materialize_observed

_BLOCK_KEYS = ["file", "block"]
# Placeholder for the start line of a record that began in an earlier block.
_EARLIER_BLOCK_SENTINEL = -1
_IS_NOT_BLANK = r"text NOT IN ('', '\r')"


def unclosed_quote_error() -> Column:
    """Return an expression that fails the job for a ``file`` ending inside a quoted field."""
    return raise_error(concat("file", lit(" ends inside a quoted field")))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with IDs that are unique, consecutive within a block and stable across scans."""
    config_key = "spark.sql.files.minPartitionNum"
    if not is_local(spark) and spark.conf.get(config_key, None) is None:
        # Pin the input splits, which by default change as executors are added or removed.
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's line range, first non-blank line and state transitions (``turns``).

    A transition is a line that can change the quote state. It is encoded as 4 * line ID, plus 1 if
    it opens a multiline record and 2 if it leaves an already open record open.
    """
    opens = ends_inside_quotes(col("text"))
    stays_open = ends_inside_quotes(col("text"), starts_inside=True)
    transition = (
        "IF(opens OR NOT stays_open, 4 * line + int(opens) + 2 * int(stays_open), NULL)"
    )
    range_aggs = [
        "min(line) AS first_line",
        "max(line) AS last_line",
        f"min(IF({_IS_NOT_BLANK}, line, NULL)) AS first_filled",
    ]
    block_aggs = [
        "min(first_line) AS first_line",
        "max(last_line) AS last_line",
        "min(first_filled) AS first_filled",
        "bool_or(turn & 1 > 0) AS any_opens",
        "sort_array(collect_list(turn)) AS turns",
    ]
    flagged_df = lines.withColumns({"opens": opens, "stays_open": stays_open})
    # collect_list does not support whole-stage codegen, so pre-aggregate the lines first.
    transitions = flagged_df.groupBy(*_BLOCK_KEYS, expr(transition).alias("turn")).agg(
        *map(expr, range_aggs)
    )
    return transitions.groupBy(*_BLOCK_KEYS).agg(*map(expr, block_aggs))


def _open_record_after(initial: int | None) -> Column:
    """Return the start line of the record open at a block's end, given the ``initial`` one."""
    step = "IF(open IS NULL, IF(turn & 1 > 0, turn div 4, NULL), IF(turn & 2 > 0, open, NULL))"
    return expr(
        f"aggregate(turns, bigint({initial or 'NULL'}), (open, turn) -> {step})"
    )


def _ends_inside_quotes(
    opens: Column, stays_open: Column, window: WindowSpec
) -> Column:
    """Return whether the transitions up to each row end inside quotes, starting from outside.

    A transition with the same result for both start states resets the state. Any other transition
    preserves or toggles it.
    """
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    is_toggled = count_if(opens & ~stays_open).over(cumulative) % 2 == 1
    last_reset = last(when(opens == stays_open, opens != is_toggled), True).over(
        cumulative
    )
    return coalesce(last_reset, lit(False)) != is_toggled


def _find_carryover_records(blocks: DataFrame) -> DataFrame:
    """Return the start line of the record ``carried`` into each block, or null if there is none."""
    file_window = Window.partitionBy("file").orderBy("block")
    end_states = {
        "if_outside": _open_record_after(None),
        "if_inside": _open_record_after(_EARLIER_BLOCK_SENTINEL),
    }
    starts_inside = lag("ends_inside", default=False).over(file_window)
    open_record = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    start_line = last(nullif(open_record, lit(_EARLIER_BLOCK_SENTINEL)), True).over(
        preceding
    )
    is_unclosed = col("ends_inside") & lead("block").over(file_window).isNull()
    carryover = when(is_unclosed, unclosed_quote_error()).when(
        col("starts_inside"), start_line
    )
    return (
        blocks.select(
            *_BLOCK_KEYS, *[state.alias(name) for name, state in end_states.items()]
        )
        .withColumn(
            "ends_inside", _ends_inside_quotes(*map(isnotnull, end_states), file_window)
        )
        .withColumn("starts_inside", starts_inside)
        .select(*_BLOCK_KEYS, carryover.alias("carried"))
    )


def _find_multiline_parts(blocks: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to that record's start line (``record``)."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("turn")
    # Prepend a synthetic transition to set the block's start state.
    transitions = (
        "array_prepend(turns, 4 * (first_line - 1) + IF(carried IS NULL, 0, 3))"
    )
    is_inside = _ends_inside_quotes(
        expr("turn & 1 > 0"), expr("turn & 2 > 0"), block_window
    )
    start_line = last(expr("IF(is_inside AND NOT was_inside, line, NULL)"), True).over(
        block_window
    )
    return (
        blocks.join(_find_carryover_records(blocks), _BLOCK_KEYS)
        .selectExpr(
            *_BLOCK_KEYS, "last_line", "carried", f"explode({transitions}) AS turn"
        )
        .withColumns({"line": shiftright("turn", 2), "is_inside": is_inside})
        .withColumn("was_inside", lag("is_inside", default=True).over(block_window))
        .select(
            "is_inside",
            coalesce(start_line, "carried").alias("record"),
            expr("line + int(was_inside) AS first"),
            coalesce(lead("line").over(block_window), "last_line").alias("last"),
        )
        .filter("is_inside AND first <= last")
        .selectExpr("explode(sequence(first, last)) AS line", "record")
    )


def _count_occurrences(character: str) -> Column:
    return octet_length("text") - octet_length(replace("text", lit(character)))


def _tag_multiline_parts(
    lines: DataFrame, parts: DataFrame, num_columns: int
) -> DataFrame:
    """Add the ``record`` ID to the ``lines`` that appear in the multiline ``parts``.

    Almost every part has an unbalanced quote or too few commas, so only those lines are joined to
    all parts. The other lines are joined to the few unmatched parts, if any.
    """
    looks_complete = (_count_occurrences('"') % 2 == 0) & (
        _count_occurrences(",") >= num_columns - 1
    )
    joined_df, metrics = materialize_observed(
        lines.filter(~looks_complete).join(parts, "line", "full"),
        any_left=bool_or(isnull("text")),
    )
    other_lines = lines.filter(looks_complete)
    if metrics["any_left"]:
        unmatched_parts = materialize(
            joined_df.filter("text IS NULL").select(*parts.columns)
        )
        other_lines = other_lines.join(unmatched_parts, "line", "left")
    return other_lines.unionByName(
        joined_df.filter("text IS NOT NULL"), allowMissingColumns=True
    )


def _reassemble_records(lines: DataFrame) -> DataFrame:
    text_agg = "array_join(sort_array(collect_list(struct(block, line, text))).text, '\\n') AS text"
    multiline_df = (
        lines.filter("record IS NOT NULL").groupBy("file", "record").agg(expr(text_agg))
    )
    return (
        lines.filter("record IS NULL")
        .select("file", "line", "text")
        .unionByName(multiline_df.withColumnRenamed("record", "line"))
    )


def split_records(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Split CSV files into rows of ``file``, ``is_header`` and ``record`` (line ending removed).

    Lines that look like complete records with ``num_columns`` fields are not shuffled, unless so
    many of them fall inside quoted fields that their IDs exceed the broadcast threshold.
    """
    lines = _read_numbered_lines(spark, path)
    # Safe to collect: three numbers per block is less than Spark already holds to plan the scan.
    block_start = (
        "IF(first_filled IS NULL, NULL, array(xxhash64(file), block, first_filled))"
    )
    blocks, metrics = materialize_observed(
        _summarise_blocks(lines),
        any_opens=bool_or("any_opens"),
        starts=expr(f"to_json(collect_list({block_start}))"),
    )
    if metrics["any_opens"]:
        lines = _reassemble_records(
            _tag_multiline_parts(lines, _find_multiline_parts(blocks), num_columns)
        )
    starts_desc = sorted(json.loads(metrics["starts"]), reverse=True)
    header_ids = ", ".join(
        {file_hash: str(line) for file_hash, _, line in starts_desc}.values()
    )
    record = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    return lines.filter(_IS_NOT_BLANK).selectExpr(
        "file", f"line IN ({header_ids}) AS is_header", record
    )
