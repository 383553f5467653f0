"""Tests for reports and audits against hand-computed results on small synthetic datasets."""

from datetime import date, timedelta

import pytest

from starcart import tables
from starcart.catalog import JOBS
from starcart.shop import Shop
from starcart.sql import expected_sql
from tests.odd_export import make_edge_case_tables
from tests.support import (
    MANY_PARTITIONS_CONFIG,
    assert_matches_sql,
    assert_rows,
    session_settings,
    write_export,
    write_table,
)


def order(order_id, purchased_at, **columns) -> dict:
    return {
        "order_id": order_id,
        "order_purchase_timestamp": str(purchased_at),
        **columns,
    }


def line(order_id, price, seller_id=None, product_id=None, freight=None) -> dict:
    amounts = {"price": price, "freight_value": freight}
    return {
        "order_id": order_id,
        "seller_id": seller_id,
        "product_id": product_id,
        **amounts,
    }


def payment(order_id, value, payment_type="card") -> dict:
    return {"order_id": order_id, "payment_value": value, "payment_type": payment_type}


def parse_table_rows(spec: tables.TableSpec, *records: str) -> dict[str, list[dict]]:
    """Parse comma-separated records into ``{table_name: rows}``, treating empty fields as null."""
    rows = [[value or None for value in record.split(",")] for record in records]
    return {spec.name: [dict(zip(spec.columns, values)) for values in rows]}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory):
    """Write an export with three orders by Ann (two accounts), one by Bo and one orphaned line."""
    return write_export(
        tmp_path_factory.mktemp("tiny"),
        **parse_table_rows(
            tables.ORDERS,
            "o1,a1,delivered,2023-11-01,,2023-11-02,2023-11-03 12:00,2023-11-03",
            "o2,a2,delivered,2023-11-30,,2023-12-03,2023-12-04 12:00,2023-12-02",
            "o3,a1,canceled,2023-12-01",
            "o4,b1,shipped,2023-12-29,,,,2023-12-30",
        ),
        **parse_table_rows(
            tables.ORDER_ITEMS,
            *["o1,1,p1,s1,2023-11-02,40"] * 2,
            "o2,1,p2,s1,2023-12-02,15",
            "o3,1,p3,s1,,3",
            "o4,1,p3,s2,,NaN",
            "lost,1,p4,s2,,2",
        ),
        **parse_table_rows(
            tables.PAYMENTS, "o1,1,card,3,60", "o1,2,voucher,1,25", "o2,1,card,0,15"
        ),
        **parse_table_rows(
            tables.REVIEWS,
            *["r1,o1,5,,fine box,,2023-11-05"] * 3,
            "r2,o2,1,,BOX box torn,,2023-12-06",
            "r3,o2,2,,Box,,2023-12-06",
            "r4,o2,9",
        ),
        **parse_table_rows(
            tables.CUSTOMERS, "a1,ann,,,SP", "a2,ann,,,SP", "a2,zoe,,,TO", "b1,bo"
        ),
        **parse_table_rows(tables.PRODUCTS, "p1,toys", "p2,toys", "p3,TOYS", "p4"),
        **parse_table_rows(tables.SELLERS, "s1,,,RJ"),
        **parse_table_rows(tables.CATEGORY_TRANSLATION, "toys,Toys", "unused,Unused"),
    )


NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
# Report name -> (filter condition, columns to compare, expected rows) for the tiny_shop fixture.
HAND_COMPUTED_CASES = {
    "revenue_cube": (
        "NOT by_month AND NOT by_category",
        "by_state customer_state line_count order_count revenue",
        [(False, None, 6, 5, 100.0), (True, "SP", 4, 3, 98.0), (True, None, 2, 2, 2.0)],
    ),
    "payment_mix": (
        "true",
        "*",
        [
            (NOVEMBER, "card", 2, 2, 75.0, 0.75, 1, 3.0),
            (NOVEMBER, "voucher", 1, 1, 25.0, 0.25, 0, 1.0),
        ],
    ),
    "products_translated": (
        "product_id != 'p1'",
        "product_category_name_english match_status",
        [("Toys", "translated"), (None, "untranslated"), (None, "no_category")],
    ),
    "top_products_per_category": (
        "true",
        "category position product_id line_count revenue_cents",
        [
            ("toys", 1, "p1", 2, 8000),
            ("toys", 2, "p2", 1, 1500),
            ("TOYS", 1, "p3", 2, 300),
        ],
    ),
    "product_abc": (
        "true",
        "product_id cumulative_share abc_class",
        [("p1", 0.8, "A"), ("p2", 0.95, "B"), ("p3", 0.98, "C"), ("p4", 1.0, "C")],
    ),
    "seller_scorecard": (
        "true",
        "*",
        [("s1", 4, 98.0, 3, 1, 1, 3.25), ("s2", 2, 2.0, 2, 0, 0, None)],
    ),
    "seller_rolling_revenue": (
        "true",
        "seller_id day_cents window_cents window_customers",
        [
            ("s1", 8000, 8000, 1),
            ("s1", 1500, 9500, 2),
            ("s1", 300, 1800, 2),
            ("s2", 0, 0, 1),
        ],
    ),
    "customer_rfm": (
        "true",
        "*",
        [("ann", 31, 3, 10_000, 1, 3, 3), ("bo", 3, 1, 0, 3, 1, 1)],
    ),
    "cohort_retention": (
        "true",
        "cohort_month months_since active_persons",
        [(NOVEMBER, 0, 1), (NOVEMBER, 1, 1), (DECEMBER, 0, 1)],
    ),
    "last_order_per_person": (
        "true",
        "account_count last_order_id last_gap_days longest_gap_days",
        [(2, "o3", 1, 29), (1, "o4", None, None)],
    ),
    "delivery_lanes": ("true", "*", [("RJ", "SP", 2, 3.5, 3.5, 4.3, 1)]),
    "open_order_backlog": (
        "backlog_date IN (DATE '2023-12-03', DATE '2023-12-04', DATE '2023-12-30')",
        "customer_state open_orders overdue_orders oldest_days",
        [("SP", 1, 1, 3), (None, 1, 0, 1)],
    ),
    "latest_review_per_order": (
        "true",
        "review_id review_score review_rows",
        [("r1", 5, 3), ("r3", 2, 3)],
    ),
    "review_score_by_delay": (
        "true",
        "*",
        [(0, 3, 5.0, 0.0, 1.0), (2, 2, 1.5, 1.0, 1.0)],
    ),
    "complaint_terms": ("true", "*", [("box", 2, 3, (3 / 4) / (4 / 5))]),
    "order_lines_wide": (
        "order_id IN ('o2', 'lost')",
        "is_delivered customer_unique_id customer_state product_category_name_english seller_state",
        [(1, "ann", "SP", "Toys", "RJ"), (None,) * 5],
    ),
    "order_funnel": (
        "true",
        "order_count handed_over_orders transit_days",
        [(2, 2, 1.5), (2, 0, None)],
    ),
}


@pytest.mark.parametrize("name", HAND_COMPUTED_CASES)
def test_report_matches_hand_computed_results(spark, tiny_shop, name):
    condition, columns, expected = HAND_COMPUTED_CASES[name]

    assert_rows(
        JOBS[name](spark, tiny_shop).filter(condition).select(columns.split()), expected
    )


def test_flags_duplicated_and_missing_days_without_gap_filling_to_outlier_date(
    spark, tmp_path
):
    days = [date(2023, 1, 1) + timedelta(days=i) for i in range(50)]
    duplicated_day, missing_day = days[35], days[40]
    exported_days = [day for day in [*days, duplicated_day] if day != missing_day]
    orders = [order(f"{day} {i}", day) for day in exported_days for i in range(100)]
    export = write_export(tmp_path, shop_orders=[*orders, order("stray", "1900")])

    result = JOBS["daily_volume_anomalies"](spark, export)

    anomalies = result.filter("verdict != 'normal'").select(
        *result.columns[:3], "verdict"
    )
    assert_rows(
        anomalies, [(duplicated_day, 100, 200, "high"), (missing_day, 0, 0, "low")]
    )
    assert_rows(result.select("purchase_date"), zip([date(1900, 1, 1), *days]))


def test_payments_are_allocated_to_the_cent(spark, tmp_path):
    lines = [
        *[line("thirds", "1", seller) for seller in ("b", None, "a")],
        line("uneven", "1", "a"),
        line("uneven", "1", "b", freight="1"),
        line("uneven", "-5", "c"),
        *[line("free", "0", "a"), line("free", "NaN", "b"), line("unpaid", "9", "a")],
    ]
    payments = [
        *[payment("thirds", "0.50")] * 2,
        payment("thirds", "-1", None),
        payment("uneven", "1"),
        payment("free", "0.03"),
        payment("no lines", "2"),
    ]
    export = write_export(
        tmp_path, shop_order_items=lines, shop_order_payments=payments
    )

    assert_rows(
        JOBS["payment_allocation"](spark, export),
        [
            *[
                ("thirds", "card", seller, 100, 33 + (not seller))
                for seller in (None, "a", "b")
            ],
            *[
                ("thirds", None, seller, 100, -33 - (seller == "b"))
                for seller in (None, "a", "b")
            ],
            ("uneven", "card", "a", 100, 33),
            ("uneven", "card", "b", 200, 67),
            ("uneven", "card", "c", -500, 0),
            ("free", "card", "a", 0, 2),
            ("free", "card", "b", 0, 1),
            ("no lines", "card", None, 0, 200),
        ],
    )


def test_payments_are_reconciled_without_rounding_errors(spark, tmp_path):
    lines = [
        line("even", "0.1", freight="0.2"),
        *[line("short", "5")] * 2,
        line("unpaid", "n/a"),
    ]
    payments = [payment("even", "0.3"), payment("short", "9.99"), payment("stray", "1")]
    export = write_export(
        tmp_path, shop_order_items=lines, shop_order_payments=payments
    )

    assert_rows(
        JOBS["payment_reconciliation"](spark, export),
        [
            ("even", 30, 30, 0, "matched"),
            ("short", 1000, 999, -1, "underpaid"),
            ("unpaid", 0, None, None, "no_payments"),
            ("stray", None, 100, None, "no_lines"),
        ],
    )


def test_duplicate_orders_do_not_fan_out_and_empty_months_are_included(spark, tmp_path):
    export = write_export(
        tmp_path,
        shop_orders=[
            order("a", "2023-01-31"),
            order("a", "2023-02-01"),
            order("b", "2023-03"),
        ],
        shop_order_items=[
            line("a", "2", "s"),
            line("a", "2", "s"),
            line("b", "1"),
            line("x", "9"),
        ],
        shop_order_payments=[payment("a", "1"), payment("a", "3"), payment("a", "NaN")],
        shop_order_reviews=[
            {"order_id": "a", "review_score": score} for score in ("1", "4", "9")
        ],
    )

    summary = JOBS["order_summary"](spark, export).filter("order_id = 'a'")
    monthly_revenue = JOBS["monthly_revenue"](spark, export)

    metrics = "line_count seller_count goods_value payment_count paid_value mean_score".split()
    assert_rows(summary[metrics], [(2, 1, 4.0, 3, 4.0, 2.5)])
    assert_rows(
        monthly_revenue[
            "purchase_month", "order_count", "running_revenue", "ratio_to_previous"
        ],
        [
            (date(2023, 1, 1), 1, 4.0, None),
            (date(2023, 2, 1), 0, 4.0, 0.0),
            (date(2023, 3, 1), 1, 5.0, None),
        ],
    )


def test_reports_use_reporting_layer_until_stale(spark, tmp_path, written_plans):
    export = write_export(tmp_path / "export", **make_edge_case_tables())
    wide_job = JOBS["order_lines_wide"]
    JOBS["conformed_dimensions"](spark, export, str(tmp_path))

    with session_settings(spark, MANY_PARTITIONS_CONFIG):
        assert_matches_sql(wide_job(spark, export), export, expected_sql(wide_job))

    assert (
        "SortAggregate" not in written_plans[-1]
        and written_plans[-1].count("Exchange") <= 10
    )
    distance_bands = JOBS["freight_by_distance"](spark, export)
    assert_matches_sql(
        distance_bands, export, expected_sql(JOBS["freight_by_distance"])
    )
    assert any("zip_centres" in path for path in distance_bands.inputFiles())
    sellers_path = tmp_path / "export" / "shop_sellers.parquet"
    write_table(sellers_path, "shop_sellers", [{"seller_id": "new"}])
    assert_rows(Shop(spark, export).sellers().select("seller_id"), [("new",)])
