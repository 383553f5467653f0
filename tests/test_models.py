"""Tests for model accuracy on held-out data and robustness to edge-case rows."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from starcart import tables
from starcart.models.categories import category_imputation
from starcart.models.clusters import customer_segments, depot_placement
from starcart.models.delivery import delivery_days_model, late_delivery_model
from starcart.models.demand import demand_forecast
from starcart.models.freight import freight_model, fit_least_squares
from starcart.models.recommendations import (
    POPULARITY_WEIGHT,
    product_recommendations,
    recommend,
)
from starcart.models.sentiment import review_sentiment_model
from starcart.models.topics import complaint_topics
from starcart.operators import kmeans
from starcart.reports.customers import customer_rfm
from starcart.sql import expected_sql
from tests.odd_export import make_edge_case_tables
from tests.support import (
    assert_rows,
    connect,
    make_df,
    query,
    session_settings,
    write_export,
)

parametrize_exports = pytest.mark.parametrize(
    "export", ["sample", "odd"], indirect=True
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_delivery_days_model_beats_median_baseline(spark, sample_export):
    delivered_sql = "FROM merged_orders WHERE delivery_days >= 0 AND"
    train_filter = "delivered < '2023-09-01'"
    test_filter = "purchased >= '2023-09-01'"
    [(median,)] = query(
        sample_export, f"SELECT median(delivery_days) {delivered_sql} {train_filter}"
    )
    holdout = query(
        sample_export, f"SELECT order_id, delivery_days {delivered_sql} {test_filter}"
    )

    result = delivery_days_model(spark, sample_export).toPandas()

    assert dict(zip(result.order_id, result.actual_days)) == pytest.approx(
        dict(holdout)
    )
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.85 * (median - result.actual_days).abs().mean()


def test_late_delivery_model_meets_auc_threshold(spark, sample_export):
    result = late_delivery_model(spark, sample_export).toPandas()

    assert result.late_probability.between(0, 1).all()
    assert area_under_curve(result.is_late, result.late_probability) >= 0.70


def test_delivery_days_model_learns_seller_and_distance_despite_edge_cases(
    spark, tmp_path
):
    """Synthetic orders take 3 days, 9 from the slow seller, and double to the distant customer."""
    rows = make_edge_case_tables()
    rows["shop_orders"] = rows["shop_orders"][:20]
    rows["shop_sellers"] += [
        {"seller_id": name, "seller_zip_code_prefix": "00100"}
        for name in ("quick", "slow")
    ]
    rows["shop_customers"] += [
        {"customer_id": name, "customer_zip_code_prefix": prefix}
        for name, prefix in (("near", "00101"), ("far", "00106"))
    ]
    for i in range(700):
        seller, handling = [("quick", 1), ("slow", 3)][i % 2]
        customer_id, factor = [("near", 3), ("far", 6)][i // 2 % 2]
        purchased_at = datetime(2022, 1, 1) + timedelta(days=i)
        rows["shop_order_items"].append(
            {"order_id": f"planted {i}", "seller_id": seller}
        )
        rows["shop_orders"].append(
            {
                "order_id": f"planted {i}",
                "customer_id": customer_id,
                "order_purchase_timestamp": str(purchased_at),
                "order_delivered_carrier_date": str(
                    purchased_at + timedelta(days=handling)
                ),
                "order_delivered_customer_date": str(
                    purchased_at + timedelta(days=handling * factor)
                ),
            }
        )

    result = delivery_days_model(spark, write_export(tmp_path, **rows)).toPandas()

    synthetic = result[result.order_id.str.startswith("planted")]
    assert len(synthetic) == 92 and result.predicted_days.between(0, 1000).all()
    assert synthetic.predicted_days.tolist() == pytest.approx(
        synthetic.actual_days.tolist(), rel=0.2
    )


def test_slow_second_seller_increases_predicted_delivery_days(spark, tmp_path):
    """Synthetic orders take 3 days, or 9 if any order line is from the slow seller."""
    baskets = [["quick"], ["slow"], ["quick", "brisk"], ["quick", "slow"]]
    orders = []
    lines = []
    for i in range(700):
        sellers, purchased_at = baskets[i % 4], datetime(2022, 1, 1) + timedelta(days=i)
        handling = timedelta(days=3 if "slow" in sellers else 1)
        timestamps = [
            str(ts)
            for ts in (
                purchased_at,
                purchased_at,
                purchased_at + handling,
                purchased_at + 3 * handling,
            )
        ]
        orders.append(
            dict(zip(tables.ORDERS.columns, [str(i), "c", "delivered", *timestamps]))
        )
        for item_id, seller in enumerate(sellers, 1):
            lines.append(
                {"order_id": str(i), "order_item_id": str(item_id), "seller_id": seller}
            )
    export = write_export(tmp_path, shop_orders=orders, shop_order_items=lines)

    result = delivery_days_model(spark, export).toPandas()

    assert result.predicted_days.tolist() == pytest.approx(
        result.actual_days.tolist(), rel=0.05
    )


def test_post_purchase_data_does_not_leak_into_predictions(spark, tmp_path):
    base_tables = make_edge_case_tables()
    line = {"order_id": "probe", "seller_id": "s0"}
    predictions = []
    for status, handover_day, delivery_day in [
        ("delivered", "02", "03"),
        ("canceled", "20", "28"),
    ]:
        order = {
            "order_id": "probe",
            "customer_id": "c0",
            "order_status": status,
            "order_purchase_timestamp": "2023-10-01",
            "order_delivered_carrier_date": f"2023-10-{handover_day}",
            "order_delivered_customer_date": f"2023-10-{delivery_day}",
            "order_estimated_delivery_date": "2023-10-10",
        }
        overrides = {
            "shop_orders": [*base_tables["shop_orders"], order],
            "shop_order_items": [*base_tables["shop_order_items"], line],
        }
        export = write_export(tmp_path / status, **(base_tables | overrides))
        predictions.append(
            dict(late_delivery_model(spark, export).drop("is_late").collect())
        )

    assert predictions[0] == predictions[1]
    assert "probe" in predictions[0] and all(
        0 <= prob <= 1 for prob in predictions[0].values()
    )


def test_freight_model_matches_numpy_least_squares(spark, odd_export):
    lines = query(
        odd_export,
        """FROM (SELECT 1.0::DOUBLE, product_weight_g / 1000, volume_cm3 / 1000, distance_km / 100,
                        freight_value
                 FROM shipped_lines JOIN products USING (product_id))
           WHERE COLUMNS(*) IS NOT NULL""",
    )
    features = np.array(lines)[:, :4]
    freight = np.array(lines)[:, 4]
    coefficients, [residual], *_ = np.linalg.lstsq(features, freight, rcond=None)
    r_squared = float(1 - residual / (len(lines) * freight.var()))
    terms = zip(
        ["intercept", "weight_kg", "volume_l", "distance_100km"], coefficients.tolist()
    )
    expected = [(*term, len(lines), r_squared) for term in terms]

    assert_rows(freight_model(spark, odd_export), expected)


@pytest.mark.parametrize(
    "second", [lambda x: 0.1 * x + 3, lambda _: 0.7, lambda _: 0.0]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, second):
    points = [(x, second(x), x * x) for x in np.arange(9.0).tolist()]

    fit = fit_least_squares(
        make_df(spark, points, "a double, b double, y double"), ["a", "b"], "y"
    )

    assert_rows(fit, [(term, None, 9, None) for term in ("intercept", "a", "b")])


def test_sentiment_model_meets_auc_threshold(spark, sample_export):
    result = review_sentiment_model(spark, sample_export).toPandas()

    assert area_under_curve(result.is_low, result.low_probability) >= 0.85


def review(review_id, score, message, year="2022") -> dict:
    """Build a synthetic review row."""
    return {
        "review_id": str(review_id),
        "order_id": "o",
        "review_score": score,
        "review_comment_message": message,
        "review_answer_timestamp": year,
    }


def test_sentiment_normalizes_case_whitespace_and_unicode_without_truncating(
    spark, tmp_path
):
    training = [review(0, "1", "péssimo"), review(0, "5", "bom")] * 5
    variants = ["péssimo", " PÉSSIMO\n", "péssimo", "1 " * 20_000 + "péssimo"]
    holdout = [review("bad", "5", text, "2024") for text in variants]
    holdout.append(review("blank", "1", " ", "2024"))
    export = write_export(tmp_path, shop_order_reviews=training + holdout)

    result = review_sentiment_model(spark, export)

    probs = result.toPandas().groupby("review_id").low_probability.agg(list)
    assert probs["bad"] == [probs["bad"][0]] * 4 and probs["bad"][0] > 0.9
    assert probs["blank"] == [pytest.approx(0.5)]


def test_out_of_vocabulary_words_do_not_favour_minority_class(spark, tmp_path):
    training = [review(0, "1", "broken")] * 4 + [review(0, "5", "fine")] * 14
    unseen_text = " ".join(first + second for first in "uvwxyz" for second in "uvwxyz")
    holdout = [review(0, "5", text, "2024") for text in ("", unseen_text)]
    export = write_export(tmp_path, shop_order_reviews=training + holdout)

    assert_rows(
        review_sentiment_model(spark, export).select("low_probability"), [(0.25,)] * 2
    )


def test_recovers_synthetic_complaint_topics(spark, tmp_path):
    rng = random.Random(0)
    topics = [
        [f"{topic}{letter}" for letter in "abcdefghij"]
        for topic in ("late", "torn", "fake")
    ]
    reviews = [
        review(n % 3, "1", " ".join(["the", "parcel", *rng.sample(topics[n % 3], 4)]))
        for n in range(300)
    ]
    reviews += [review("happy", "5", "the parcel")] * 300 + [
        review("vague", "2", "the parcel")
    ]

    result = complaint_topics(
        spark, write_export(tmp_path, shop_order_reviews=reviews), topics=3
    )

    labels = Counter((row.review_id, row.topic_terms[:4]) for row in result.collect())
    assert labels >= Counter(
        {("0", "late"): 100, ("1", "torn"): 100, ("2", "fake"): 100}
    )
    assert labels.total() == 301


def test_assigns_topic_to_every_complaint_with_terms_in_large_vocabulary(
    spark, tmp_path
):
    words = ["".join(letters) for letters in itertools.product("abcdefghi", repeat=4)]
    reviews = [review(n, "1", " ".join(words[n::1500])) for n in range(1500)]
    export = write_export(
        tmp_path, shop_order_reviews=[*reviews, review("mute", "1", "?!")]
    )

    result = complaint_topics(spark, export).collect()

    assert len(result) == 1501 and [
        row.review_id for row in result if row.topic is None
    ] == ["mute"]


@parametrize_exports
def test_imputation_predicts_known_categories_and_beats_majority_baseline(
    spark, export
):
    products = dict(
        query(export, "SELECT product_id, product_category_name FROM products")
    )
    holdout = {
        key: name for key, name in products.items() if name is None or key[-1] in "012"
    }
    train_counts = Counter(name for key, name in products.items() if key not in holdout)

    result = category_imputation(spark, export).collect()

    assert {row.product_id: row.known_category for row in result} == holdout
    assert all(row.predicted_category in train_counts for row in result)
    if len(result) >= 100:
        num_correct = sum(
            row.known_category == row.predicted_category for row in result
        )
        assert num_correct >= 2 * list(holdout.values()).count(
            train_counts.most_common(1)[0][0]
        )


def test_imputation_handles_missing_and_invalid_features(spark, tmp_path):
    rng = random.Random(0)

    def make_product(index: int) -> dict:
        """Build a synthetic product with at most one of its two features missing or invalid."""
        category, size = [("pins", 1), ("books", 30), ("sofas", 900)][index % 3]
        features = [f"{size * rng.uniform(0.7, 1.3):.2f}" for _ in range(3)]
        features[rng.randrange(3)] = rng.choice([None, "NaN", "0", "12,5"])
        return {
            "product_id": str(index),
            "product_category_name": category,
            "product_weight_g": features[0],
            "product_length_cm": features[1],
        }

    export = write_export(tmp_path, shop_products=[make_product(i) for i in range(200)])
    result = category_imputation(spark, export).collect()

    assert len(result) == 60 and all(
        row.predicted_category == row.known_category for row in result
    )


def test_imputation_predicts_rare_categories_in_large_table_across_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starcart.models.categories._CATEGORIES_PER_PAGE", 1)
    samples = [("books", 400)] * 60_000 + [("pianos", 250_000)] * 5 + [("pins", 1)]
    rows = [(f"{n}x", name, grams + n % 3) for n, (name, grams) in enumerate(samples)]
    rows += [("a", None, 240_000), ("b", None, 401), ("c", None, 2)]
    columns = ["product_id", "product_category_name", "product_weight_g"]
    products = [
        dict(zip(columns, [key, name, str(grams)])) for key, name, grams in rows
    ]

    result = category_imputation(spark, write_export(tmp_path, shop_products=products))

    assert_rows(
        result, [("a", None, "pianos"), ("b", None, "books"), ("c", None, "pins")]
    )


def make_sale(
    sale_id, product_id: str, purchased_at: str, customer_id: str = "c0"
) -> dict:
    """Build a synthetic row that serves as both an order and its only order line."""
    order = {"order_id": f"sale {sale_id}", "customer_id": customer_id}
    return order | {"order_purchase_timestamp": purchased_at, "product_id": product_id}


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (category_imputation, "known_category"),
        (demand_forecast, "actual_units"),
        (product_recommendations, "none"),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, odd_export, tmp_path, model, outcome
):
    rows = make_edge_case_tables()
    if model is category_imputation:
        for row in rows["shop_products"]:
            if (
                row["product_category_name"] is not None
                and (row["product_id"] or "x")[-1] in "012"
            ):
                row["product_category_name"] = "leak"
    else:
        product_id = rows["shop_order_items"][0]["product_id"]
        holdout = [make_sale(i, product_id, "2023-12-05") for i in range(300)]
        rows |= {
            table: rows[table] + holdout
            for table in ("shop_orders", "shop_order_items")
        }

    expected = model(spark, odd_export).drop(outcome).collect()

    assert expected
    assert_rows(model(spark, write_export(tmp_path, **rows)).drop(outcome), expected)


def test_forecast_gives_old_sales_lower_but_nonzero_weight(spark, tmp_path):
    days = [date(2023, 12, 3) - timedelta(days=age) for age in range(700)] + [
        date(1900, 1, 1)
    ]
    sales = [
        make_sale(age, "new" if age < 400 else "old", str(day))
        for age, day in enumerate(days)
    ]
    products = [
        {"product_id": name, "product_category_name": name} for name in ("new", "old")
    ]
    rows = {"shop_orders": sales, "shop_order_items": sales, "shop_products": products}
    export = write_export(tmp_path, **rows)

    units = (
        demand_forecast(spark, export)
        .toPandas()
        .groupby("category")
        .forecast_units.sum()
    )

    assert 1 < units["old"] < units["new"] / 3 and units.sum() == pytest.approx(
        28, rel=0.01
    )


@pytest.mark.parametrize("ranks_per_page", [1, 4, 1000])
def test_recommendations_match_brute_force_scoring(spark, ranks_per_page):
    rng = random.Random(0)
    categories = {
        f"p{n}": rng.choice(["toys", "toys", "books", None]) for n in range(60)
    }
    sizes = [60, 58, 50, 30, *[1, 2, 5] * 10]
    history = {
        f"c{n}": set(rng.sample(list(categories), size)) for n, size in enumerate(sizes)
    }
    purchases = [
        (person, key, categories[key]) for person in history for key in history[person]
    ]
    buyer_counts = Counter(product for _, product, _ in purchases)
    category_sales = Counter(category for _, _, category in purchases)
    expected = []
    for person, products in history.items():
        affinity = Counter(filter(None, map(categories.get, products)))
        scores = sorted(
            (
                -buyer_counts[key]
                * (
                    affinity[name] / category_sales[name]
                    + POPULARITY_WEIGHT / len(purchases)
                ),
                key,
            )
            for key, name in categories.items()
            if key not in products
        )
        expected += [(person, rank, key) for rank, (_, key) in enumerate(scores[:5], 1)]

    schema = (
        "customer_unique_id string, product_id string, product_category_name string"
    )
    assert_rows(
        recommend(make_df(spark, purchases, schema), 5, ranks_per_page), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_recommend_limits_candidates_per_task(spark, broadcast_limit):
    purchases = spark.range(2000).selectExpr(
        "string(id) AS customer_unique_id",
        "string(id % 20) AS product_id",
        "string(NULL) AS product_category_name",
    )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result = recommend(purchases, 5, candidates_per_task=250)
        rows_per_task = Counter(
            task for (task,) in result.select(spark_partition_id()).collect()
        )

    assert rows_per_task.total() == 10_000 and max(rows_per_task.values()) <= 2 * 250


@parametrize_exports
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, export
):
    purchases_sql = """SELECT customer_unique_id, product_id, purchased < '2023-09-01'
                   FROM baskets JOIN person_orders USING (order_id)"""
    training = defaultdict(set)
    holdout = defaultdict(set)
    for person, product, is_training in query(export, purchases_sql):
        (training if is_training else holdout)[person].add(product)
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for person, position, product in product_recommendations(spark, export).collect():
        recommendations[person][product] = position

    assert set(recommendations) <= set(training)
    hits = baseline_hits = 0
    for person, purchased in training.items():
        candidates = [product for product in best_sellers if product not in purchased]
        assert set(recommendations[person]) <= set(candidates)
        assert sorted(recommendations[person].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        hits += bool(holdout[person] & set(recommendations[person]))
        baseline_hits += bool(holdout[person] & set(candidates[:10]))
    assert hits > baseline_hits or len(training) < 200


@parametrize_exports
def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, export):
    daily_sql = """SELECT product_category_name, CAST(purchased AS DATE), count(*)
               FROM lines JOIN merged_orders USING (order_id) JOIN products USING (product_id)
               WHERE product_category_name IS NOT NULL AND purchased IS NOT NULL GROUP BY ALL"""
    sales = Counter(
        {(category, day): units for category, day, units in query(export, daily_sql)}
    )
    start_date = date(2023, 12, 4)

    result = demand_forecast(spark, export).collect()

    assert len(result) == 28 * len(
        {category for category, day in sales if day < start_date}
    )
    assert all(actual == sales[name, day] for name, day, actual, _ in result)
    actual, forecast = np.array([row[2:] for row in result]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    last_week = {
        day.weekday(): day for day in (start_date - timedelta(n) for n in range(1, 8))
    }
    seasonal_naive = [sales[name, last_week[day.weekday()]] for name, day, *_ in result]
    if actual.sum() >= 150:
        error, *baselines = (
            np.linalg.norm(actual - pred) for pred in (forecast, 0, seasonal_naive)
        )
        assert error < min(baselines)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids[None], axis=2).argmin(axis=1)


@parametrize_exports
def test_depot_placement_converges_to_weighted_centroids(spark, export):
    result = depot_placement(spark, export).toPandas()

    locations_sql = """SELECT zip_code_prefix, lat, lng, count(*) FROM accounts
               JOIN centres ON zip_code_prefix = customer_zip_code_prefix GROUP BY ALL ORDER BY 1"""
    locations = result[["zip_code_prefix", "lat", "lng", "account_count"]]
    locations = locations.sort_values("zip_code_prefix")
    assert list(locations.values.ravel()) == pytest.approx(
        sum(map(list, query(export, locations_sql)), [])
    )
    depots = result.groupby("depot")[["depot_lat", "depot_lng"]].first()
    assert list(depots.index) == list(range(min(8, len(result))))
    assert (nearest(result[["lat", "lng"]].values, depots.values) == result.depot).all()
    for depot, locations in result.groupby("depot"):
        centroid = np.average(
            locations[["lat", "lng"]], axis=0, weights=locations.account_count
        )
        assert np.linalg.norm(centroid - depots.loc[depot].values) <= 0.01


@parametrize_exports
def test_customer_segments_converge(spark, export):
    result = customer_segments(spark, export).toPandas()

    rfm_columns = ["customer_unique_id", "recency_days", "order_count", "paid_cents"]
    expected = (
        connect(export).sql(expected_sql(customer_rfm)).select(*rfm_columns).fetchall()
    )
    assert sorted(map(tuple, result[rfm_columns].values)) == sorted(expected)
    log_features = np.log1p(
        result[["recency_days", "order_count", "paid_cents"]].clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest(features.values, centroids.values) == result.segment).mean() >= 0.99


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 1)

    with pytest.raises(RuntimeError, match="not converged"):
        kmeans.fit_centres(
            spark.range(200).selectExpr("double(id * id) AS x"), ["x"], lit(1), 5
        )
