"""Tests for market basket analysis on bulk orders, and PageRank against a direct linear solve."""

import numpy as np
import pytest

from starcart.graph.baskets import Baskets, join_within_baskets, product_pairs
from starcart.graph.centrality import count_neighbours, product_rank
from starcart.shop import Shop
from starcart.sql import expected_sql
from tests.odd_export import make_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, query, write_export


@pytest.fixture(scope="module")
def bulk_export(tmp_path_factory):
    """Export the edge-case order items plus three overlapping bulk orders spanning several blocks."""
    baskets = {
        "bulk": range(1500),
        "other": range(1480, 2100),
        "third": range(0, 2100, 70),
    }
    order_items = [
        {"order_id": order_id, "product_id": f"p{product_number}"}
        for order_id, product_numbers in baskets.items()
        for product_number in product_numbers
    ]
    isolated_item = {"order_id": "single", "product_id": "lonely"}
    order_items += [*make_edge_case_tables()["shop_order_items"], isolated_item]
    return write_export(tmp_path_factory.mktemp("bulk"), shop_order_items=order_items)


def test_product_pairs_counts_bulk_orders_without_join_explosion(spark, bulk_export):
    probe_df = Baskets(Shop(spark, bulk_export).lines()).outside_largest()

    assert_matches_sql(
        product_pairs(spark, bulk_export), bulk_export, expected_sql(product_pairs)
    )
    assert join_within_baskets(probe_df, probe_df).count() < 1500**2 / 100


@pytest.mark.parametrize("links_per_task", [1_000, 1_000_000])
def test_product_rank_matches_exact_pagerank(spark, bulk_export, links_per_task):
    edges = query(
        bulk_export,
        """SELECT a.product_id, b.product_id, count(*)
           FROM baskets AS a JOIN baskets AS b USING (order_id)
           WHERE a.product_id <> b.product_id GROUP BY ALL""",
    )
    node_index = {
        product: i for i, product in enumerate({product for product, _, _ in edges})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )

    ranked_df = product_rank(spark, bulk_export, links_per_task=links_per_task)

    actual = sorted(ranked_df.collect(), key=lambda row: node_index[row.product_id])
    assert [row.neighbour_count for row in actual] == np.count_nonzero(
        weights, axis=0
    ).tolist()
    assert [row.rank_score for row in actual] == pytest.approx(
        expected_scores, rel=1e-7
    )


def test_counts_neighbours_in_heavily_overlapping_bulk_orders(spark):
    basket_size = 8_000
    order_items_df = spark.range(2 * basket_size).selectExpr(
        f"string(id DIV {basket_size}) AS order_id",
        f"string(IF(id < {basket_size}, id, id - {basket_size // 2})) AS product_id",
    )

    counts_df = (
        count_neighbours(Baskets(order_items_df)).groupBy("neighbour_count").count()
    )

    assert_rows(
        counts_df,
        [(basket_size - 1, basket_size), (basket_size * 3 // 2 - 1, basket_size // 2)],
    )
