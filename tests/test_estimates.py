"""Tests that sketch-based estimates match exact results within their error bounds."""

import math

import pytest

from starcart.quality.completeness import approx_column_cardinality
from starcart.quality.keys import SKEW_PRONE_COLUMNS, approx_hot_keys, find_hot_keys
from starcart.reports.customers import approx_buyers
from starcart.reports.delivery import approx_delivery_quantiles
from tests.support import query

parametrize_exports = pytest.mark.parametrize(
    "export", ["sample", "odd"], indirect=True
)


def assert_counts_and_estimates(actual_df, expected_rows):
    """Assert that, per two-column key, counts are exact and distinct counts are within 5% or 2."""
    actual = {tuple(row[:2]): row[2:] for row in actual_df.collect()}
    assert len(actual) == len(expected_rows)
    for *key, count, distinct_count in expected_rows:
        assert actual[tuple(key)] == (
            count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )
        assert (actual[tuple(key)][1] == 0) == (count == 0)


@parametrize_exports
def test_column_cardinality(spark, export):
    exact_sql = """SELECT table_name, column_name, count(value), count(DISTINCT value)
               FROM raw_cells GROUP BY ALL"""

    assert_counts_and_estimates(
        approx_column_cardinality(spark, export), query(export, exact_sql)
    )


@parametrize_exports
def test_buyers(spark, export):
    exact_sql = """SELECT customer_state, purchase_month, count(*), count(DISTINCT customer_unique_id)
               FROM person_orders WHERE customer_state IS NOT NULL
               GROUP BY CUBE (customer_state, purchase_month)"""

    assert_counts_and_estimates(approx_buyers(spark, export), query(export, exact_sql))


@parametrize_exports
def test_delivery_quantiles(spark, export):
    exact_sql = """SELECT customer_state, list(delivery_days ORDER BY delivery_days)
               FROM merged_orders LEFT JOIN accounts USING (customer_id)
               WHERE delivery_days >= 0 GROUP BY ALL"""
    durations = dict(query(export, exact_sql))

    actual = approx_delivery_quantiles(spark, export).collect()

    assert len(actual) == len(durations)
    for state, count, *estimates in actual:
        assert count == len(durations[state])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                durations[state][min_rank - 1] - 1e-9
                <= estimate
                <= durations[state][max_rank - 1] + 1e-9
            )


@parametrize_exports
def test_hot_keys(spark, export):
    exact_sql = """SELECT table_name, column_name, value, count(*),
                      sum(count(*)) OVER (PARTITION BY table_name, column_name)
               FROM raw_cells WHERE value IS NOT NULL GROUP BY 1, 2, 3"""
    monitored_columns = {(spec.name, column) for spec, column in SKEW_PRONE_COLUMNS}

    actual = {
        tuple(row[:3]): row[3:] for row in approx_hot_keys(spark, export).collect()
    }

    for *key, count, total in query(export, exact_sql):
        if tuple(key) in actual:
            assert count >= 0.005 * total
            assert actual.pop(tuple(key)) == (
                total,
                pytest.approx(count, abs=0.005 * total),
            )
        elif tuple(key[:2]) in monitored_columns:
            assert count < 0.01 * total
    assert not actual


def test_finds_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 202 = 1 THEN 'warm' ELSE string(id) END"

    [actual] = find_hot_keys(
        spark.range(400_000).selectExpr(f"{value_expr} AS v"), "v", 0.01
    ).collect()

    assert actual == ("hot", 400_000, pytest.approx(4_000, abs=400))
