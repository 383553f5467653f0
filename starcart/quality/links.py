"""Referential integrity audits of the cleaned tables: orphaned and repairable foreign keys."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    when,
)

from starcart import tables
from starcart.operators import star
from starcart.operators.joins import filter_by_keys, union_all
from starcart.shop import CATEGORY, Shop
from starcart.sources.scratch import materialize
from starcart.tables import TableSpec

_PREFIX_DIGITS = 5


class ReferencedKey(NamedTuple):
    """A parent key column and the (child table, foreign key column) pairs that reference it."""

    table: TableSpec
    column: str
    links: list[tuple[TableSpec, str]]


REFERENCED_KEYS = (
    ReferencedKey(
        tables.ORDERS,
        "order_id",
        [
            (spec, "order_id")
            for spec in (tables.ORDER_ITEMS, tables.PAYMENTS, tables.REVIEWS)
        ],
    ),
    ReferencedKey(tables.CUSTOMERS, "customer_id", [(tables.ORDERS, "customer_id")]),
    ReferencedKey(tables.PRODUCTS, "product_id", [(tables.ORDER_ITEMS, "product_id")]),
    ReferencedKey(tables.SELLERS, "seller_id", [(tables.ORDER_ITEMS, "seller_id")]),
    ReferencedKey(
        tables.GEOLOCATION,
        "geolocation_zip_code_prefix",
        [
            (tables.CUSTOMERS, "customer_zip_code_prefix"),
            (tables.SELLERS, "seller_zip_code_prefix"),
        ],
    ),
    ReferencedKey(tables.CATEGORY_TRANSLATION, CATEGORY, [(tables.PRODUCTS, CATEGORY)]),
)


def audit_foreign_keys(
    cleaned_dfs: Mapping[str, DataFrame], parent: ReferencedKey
) -> DataFrame:
    """Count nulls, orphans and inner join output rows for each foreign key to ``parent``.

    One aggregation counts parent and child rows per key value, so the joins are never executed.
    """
    sides = [(parent.table, parent.column), *parent.links]
    key_values = union_all(
        [
            cleaned_dfs[spec.name].selectExpr(f"{column} AS value", f"{side} AS side")
            for side, (spec, column) in enumerate(sides)
        ]
    )
    key_counts = key_values.groupBy("value").agg(
        *[expr(f"count_if(side = {side}) AS rows_{side}") for side in range(len(sides))]
    )

    def build_stats_expr(side: int, child: TableSpec, column: str) -> str:
        child_count = f"rows_{side}"
        orphan_count = f"IF(value IS NOT NULL AND rows_0 = 0, {child_count}, 0)"
        return f"""struct(
            '{child.name}' AS child_table,
            '{column}' AS child_column,
            '{parent.table.name}' AS parent_table,
            coalesce(sum({child_count}), 0) AS child_rows,
            coalesce(sum(IF(value IS NULL, {child_count}, 0)), 0) AS null_links,
            coalesce(sum({orphan_count}), 0) AS orphan_rows,
            count_if({orphan_count} > 0) AS orphan_values,
            coalesce(sum(IF(value IS NULL, 0, {child_count}) * rows_0), 0) AS joined_rows
        )"""

    exprs = [build_stats_expr(side, *fk) for side, fk in enumerate(parent.links, 1)]
    return key_counts.selectExpr(f"array({', '.join(exprs)}) AS links").selectExpr(
        "inline(links)"
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every foreign key in the cleaned tables matches exactly one parent row.

    ``joined_rows`` is the inner join row count, including fan-out from duplicate parent keys.
    """
    cleaned_dfs = star.build_processed(Shop(spark, data_dir).raw_tables())
    return union_all(
        [audit_foreign_keys(cleaned_dfs, parent) for parent in REFERENCED_KEYS]
    )


def _normalise_key(column: str) -> Column:
    """Trim and lowercase a key, restoring leading zeros if it is a zip prefix."""
    normalised = lower(regexp_replace(column, r"^\s+|\s+\z", ""))
    if not column.endswith("zip_code_prefix"):
        return normalised
    needs_padding = normalised.rlike(rf"^[0-9]{{1,{_PREFIX_DIGITS - 1}}}\z")
    return when(needs_padding, lpad(normalised, _PREFIX_DIGITS, "0")).otherwise(
        normalised
    )


def repairable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys orphaned only by surrounding whitespace, case or missing leading zeros.

    Each ``raw_value`` is returned with the ``repaired_value`` found in the parent table and the
    number of rows the repair would match. Already normalised foreign keys are never shuffled.
    """
    cleaned_dfs = star.build_processed(Shop(spark, data_dir).raw_tables())
    foreign_key_dfs = [
        cleaned_dfs[child.name].select(
            lit(parent.table.name).alias("parent_table"),
            lit(child.name).alias("child_table"),
            lit(column).alias("child_column"),
            col(column).alias("raw_value"),
            _normalise_key(column).alias("repaired_value"),
        )
        for parent in REFERENCED_KEYS
        for child, column in parent.links
    ]
    malformed = union_all(foreign_key_dfs).filter(
        col("raw_value") != col("repaired_value")
    )
    candidates = materialize(
        malformed.groupBy(malformed.columns).agg(count("*").alias("row_count"))
    )

    join_keys = ["parent_table", "value"]
    parent_dfs = [
        cleaned_dfs[parent.table.name]
        .select(lit(parent.table.name), parent.column)
        .toDF(*join_keys)
        for parent in REFERENCED_KEYS
    ]
    lookups = candidates.select(
        "parent_table", explode(array("raw_value", "repaired_value"))
    )
    matches = materialize(
        filter_by_keys(
            union_all(parent_dfs), lookups.toDF(*join_keys), join_keys
        ).distinct()
    )

    def filter_by_parent_match(df: DataFrame, column: str, *, keep: bool) -> DataFrame:
        return filter_by_keys(
            df.withColumn("value", col(column)), matches, join_keys, keep=keep
        )

    orphans = filter_by_parent_match(candidates, "raw_value", keep=False)
    return filter_by_parent_match(orphans, "repaired_value", keep=True).drop(*join_keys)
