"""Tests for type casting and data cleaning. All malformed values are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import PySparkException

from starcart import tables
from starcart.functions.casts import cast_text, cast_text_strictly
from starcart.operators import star
from starcart.operators.cleaning import CleaningRules, KeyPolicy, clean
from starcart.shop import Shop
from starcart.tables import ColumnType
from tests.support import (
    assert_rows,
    get_final_plan,
    make_df,
    make_raw_df,
    session_settings,
)

SAMPLE_TIMESTAMP = datetime(2023, 5, 17, 21, 46, 59)
PARSE_CASES = {
    ColumnType.INT: {
        " 5\t": 5,
        "007": 7,
        "+3": 3,
        "4.0": 4,
        "-4.7": -4,
        "2147483647.9": 2147483647,
        "2147483648": None,
        ".5": None,
        "1e2": None,
        "4.x": None,
        "n/a": None,
        "": None,
        "٣": None,
    },
    ColumnType.WHOLE_INT: {
        "\n5 ": 5,
        "-007": -7,
        "4.0": None,
        "4.": None,
        "great": None,
    },
    ColumnType.DOUBLE: {
        "12.50": 12.5,
        " -.5 ": -0.5,
        "7.19e+01": 71.9,
        "1.5d": 1.5,
        "2F": 2.0,
        "nAn": nan,
        "-Inf": -inf,
        " INFINITY ": inf,
        "12,5": None,
        "$9.90": None,
        "0x1p3": None,
        "": None,
    },
    ColumnType.TIME: {
        "2023-05-17 21:46:59": SAMPLE_TIMESTAMP,
        " 2023-05-17T21:46:59Z ": SAMPLE_TIMESTAMP,
        "2023-05-17 21:46:59-03:00": SAMPLE_TIMESTAMP,
        "2023-05-17 21:46:59.250": SAMPLE_TIMESTAMP.replace(microsecond=250_000),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-5-7 1:2": datetime(2023, 5, 7, 1, 2),
        "2023-05-17": datetime(2023, 5, 17),
        "2023": datetime(2023, 1, 1),
        "20230": None,
        "2023-02-30 00:00:00": None,
        "0000-00-00 00:00:00": None,
        "17/05/2023 21:46": None,
        "21:46:59": None,
        "today": None,
    },
}
NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "US/Pacific",
}


@pytest.mark.parametrize("settings", [{}, NON_DEFAULT_SESSION_CONFIG])
@pytest.mark.parametrize("kind", PARSE_CASES)
def test_cast_text_is_independent_of_session_config(spark, kind, settings):
    cases = {**PARSE_CASES[kind], None: None}
    with session_settings(spark, settings):
        raw_df = make_df(spark, [(text,) for text in cases], "text string")

        assert_rows(raw_df.select("text", cast_text("text", kind)), cases.items())


@pytest.mark.parametrize("settings", [{}, NON_DEFAULT_SESSION_CONFIG])
@pytest.mark.parametrize(
    ("kind", "text"),
    [(ColumnType.INT, "4.0"), (ColumnType.DOUBLE, ""), (ColumnType.TIME, "x")],
)
def test_strict_cast_error_reports_invalid_value(spark, kind, text, settings):
    with session_settings(spark, settings):
        typed_df = make_df(spark, [(text,)], "cell string").select(
            cast_text_strictly("cell", kind, "t")
        )

        message = f"t.cell is not a valid {kind.data_type}: {text}"
        with pytest.raises(PySparkException, match=message):
            typed_df.collect()


def test_cast_ignores_time_zone_in_timestamps_without_seconds(spark):
    raw_values = [
        "2023-05-17T21:46Z",
        "2023-05-17 21+02:00 ",
        "2023-5-17 UTC",
        "2023-02-30T21:46Z",
    ]

    typed_df = make_df(spark, zip(raw_values), "cell string").select(
        cast_text("cell", ColumnType.TIME)
    )

    expected = [
        datetime(2023, 5, 17, 21, 46),
        datetime(2023, 5, 17, 21),
        datetime(2023, 5, 17),
        None,
    ]
    assert_rows(typed_df, zip(expected))


def test_strict_mode_rejects_invalid_value_in_row_with_null_key(spark):
    order_items_df = make_raw_df(
        spark, tables.ORDER_ITEMS, [{"price": "junk"}]
    ).repartition(1)

    with pytest.raises(PySparkException, match="price is not a valid double"):
        clean(order_items_df, tables.ORDER_ITEMS, CleaningRules(strict=True)).collect()


def test_strict_mode_accepts_nulls_nan_and_malformed_reviews(spark):
    strict_rules = CleaningRules(strict=True)
    order_items_df = make_raw_df(
        spark, tables.ORDER_ITEMS, [{"order_id": "o1", "price": "NaN"}]
    )
    reviews_df = make_raw_df(
        spark, tables.REVIEWS, [{"order_id": "o1", "review_score": "great"}]
    )

    assert_rows(
        clean(order_items_df, tables.ORDER_ITEMS, strict_rules)[
            "price", "freight_value"
        ],
        [(nan, None)],
    )
    assert_rows(
        clean(reviews_df, tables.REVIEWS, strict_rules).select("review_score"),
        [(None,)],
    )


@pytest.mark.parametrize("spec", [spec for spec in tables.EXPORT_TABLES if spec.key])
def test_key_policy_drops_or_flags_null_keys(spark, spec):
    raw_df = make_raw_df(
        spark, spec, [{spec.key: "a"}, {spec.key: "a"}, {spec.key: ""}, {}]
    )

    filtered_df = clean(raw_df, spec)
    flagged_df = clean(raw_df, spec, CleaningRules(key_policy=KeyPolicy.FLAG))

    assert_rows(filtered_df.select(spec.key), [("a",), ("a",), ("",)])
    assert_rows(flagged_df.select(spec.key), [(True,), (True,), (True,), (False,)])
    assert flagged_df.columns == list(spec.columns)


def test_only_geolocation_and_category_translation_keep_extra_columns(spark):
    specs_with_extra_column = [
        spec
        for spec in tables.EXPORT_TABLES
        if "odd.name"
        in clean(
            make_raw_df(spark, spec, []).selectExpr("'x' AS `odd.name`", "*"), spec
        ).columns
    ]

    assert specs_with_extra_column == [tables.GEOLOCATION, tables.CATEGORY_TRANSLATION]


def test_missing_column_error_reports_column_name(spark):
    with pytest.raises(ValueError, match="shop_sellers lacks the columns seller_city"):
        clean(
            make_raw_df(spark, tables.SELLERS, []).drop("seller_city"), tables.SELLERS
        )


def test_geolocation_requires_parseable_coordinates_without_range_check(spark):
    coordinates = [("1", "2"), ("1", "2"), ("NaN", "999"), ("n/a", "2"), ("1", None)]
    raw_rows = [
        {"geolocation_lat": lat, "geolocation_lng": lng} for lat, lng in coordinates
    ]

    cleaned_df = clean(
        make_raw_df(spark, tables.GEOLOCATION, raw_rows), tables.GEOLOCATION
    )

    assert_rows(
        cleaned_df.select(*tables.GEOLOCATION.required),
        [(1.0, 2.0), (1.0, 2.0), (nan, 999.0)],
    )


def test_fact_flags_derive_from_delivery_date_and_review_message(spark):
    orders = [
        {
            "order_id": "a",
            "order_status": "delivered",
            "order_delivered_customer_date": "soon",
        },
        {
            "order_id": "b",
            "order_status": "canceled",
            "order_delivered_customer_date": "2023",
        },
    ]
    reviews = [
        {"order_id": "a", "review_score": "5", "review_comment_title": "fine"},
        {"order_id": "b", "review_comment_message": " "},
    ]

    for table, rows in ((star.FACT_ORDERS, orders), (star.FACT_REVIEWS, reviews)):
        fact_df = table.build(
            clean(make_raw_df(spark, table.source, rows), table.source)
        )
        assert_rows(fact_df.select("order_id", *table.flags), [("a", 0), ("b", 1)])


def test_star_schema_shuffles_once_and_pushes_down_key_filters(spark, odd_export):
    star_tables = star.build_star(
        star.build_processed(Shop(spark, odd_export).raw_tables())
    )
    plans = {name: get_final_plan(df) for name, df in star_tables.items()}

    assert [name for name, plan in plans.items() if "Exchange" in plan] == [
        "dim_last_order_date"
    ]
    assert "PushedFilters: [IsNotNull(order_id)]" in plans["fact_orders"]
    assert "order_status" not in plans["dim_last_order_date"]
