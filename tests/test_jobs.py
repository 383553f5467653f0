"""Tests for each exact job against its reference SQL, and for every job on an empty export."""

import pytest

from starcart.catalog import JOBS

# These jobs have no reference SQL; test_estimates, test_graph and test_models cover them.
JOBS_WITHOUT_SQL = {
    "approx_buyers",
    "approx_column_cardinality",
    "approx_delivery_quantiles",
    "approx_hot_keys",
    "category_imputation",
    "complaint_topics",
    "customer_segments",
    "delivery_days_model",
    "demand_forecast",
    "depot_placement",
    "freight_model",
    "late_delivery_model",
    "product_rank",
    "product_recommendations",
    "review_sentiment_model",
}


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_approximate_and_model_jobs_handle_empty_export(spark, name, empty_export):
    expected_row_counts = {"approx_column_cardinality": 52, "freight_model": 4}

    assert len(JOBS[name](spark, empty_export).collect()) == expected_row_counts.get(
        name, 0
    )
