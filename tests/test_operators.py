"""Tests comparing distributed operators with brute-force results across many partitions."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from starcart.operators.components import connected_components
from starcart.operators.joins import lookup_join
from starcart.operators.kmeans import fit_centres
from starcart.operators.nearest import find_nearest_sites
from starcart.operators.ordered import add_window_columns
from starcart.operators.quantiles import Quantile, exact_quantiles
from tests.support import (
    MANY_PARTITIONS_CONFIG,
    assert_rows,
    get_final_plan,
    make_df,
    session_settings,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(spark, MANY_PARTITIONS_CONFIG):
        yield


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "rand(1) AS x"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    with session_settings(spark, low_skew_thresholds):
        baseline, result = (
            joined.groupBy("key").agg(F.sum(col("x") * col("count")))
            for joined in (
                skewed_df.join(lookup_df, "key", "left"),
                lookup_join(skewed_df, lookup_df, "key"),
            )
        )

        assert "skew=true" in get_final_plan(result)
        assert "skew=true" not in get_final_plan(baseline)
        assert_rows(result, baseline.collect())


@pytest.mark.parametrize("groups", [["group"], []])
def test_add_window_columns_matches_native_window_functions(spark, groups):
    df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS group",
        "hash(id) AS place",
        "id AS n",
        "IF(id % 4 = 0, NULL, string(id)) AS text",
    )
    window = Window.partitionBy(*groups).orderBy("place")
    expected = df.select(
        "*",
        F.sum("n").over(window),
        F.sum("n").over(Window.partitionBy(*groups)),
        lag("text").over(window),
        lead("text").over(window),
    )

    result = add_window_columns(
        df,
        groups,
        ["place"],
        running={"so_far": "n"},
        total={"all": "n"},
        previous={"before": "text"},
        following={"after": "text"},
    )

    assert_rows(result, expected.collect())


@pytest.mark.parametrize("values_per_task", [2_000, 100_000])
def test_quantiles_are_exact_across_group_sizes_and_distributions(
    spark, values_per_task
):
    rng = np.random.default_rng(0)
    sizes = [*range(1, 70), 285, 286, *range(1998, 2005)]
    groups = {f"size {size}": rng.normal(size=size) for size in sizes}
    groups["hot"] = np.concatenate([rng.lognormal(size=30_000), [-1e300, 1e300]])
    groups["sorted"] = np.arange(9_000.0)
    groups["two values"] = np.repeat([0.0, 1.0], 2_500)
    groups["one value"] = np.repeat(7.0, 2_500)
    groups[None] = rng.integers(20, size=5_000).astype(float)
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    probabilities = [0.0, 0.01, 0.5, 0.9, 1.0]

    result = exact_quantiles(
        make_df(spark, [*rows, ("only nulls", None)], "name string, x double"),
        ["name"],
        {f"q{i}": Quantile("x", prob) for i, prob in enumerate(probabilities)},
        values_per_task,
    )

    expected = [
        (name, *np.quantile(x, probabilities).tolist()) for name, x in groups.items()
    ]
    assert_rows(result, [*expected, ("only nulls", *[None] * len(probabilities))])


def test_quantiles_are_exact_for_group_far_above_per_task_limit(spark):
    df = spark.range(600_000, numPartitions=12).selectExpr(
        "'all' AS name", "IF(id % 3 = 0, 0, double(hash(id))) AS x"
    )
    probabilities = [0.1, 1 / 3, 0.5, 0.999]
    quantiles = {f"q{i}": Quantile("x", prob) for i, prob in enumerate(probabilities)}

    result = exact_quantiles(df, ["name"], quantiles, values_per_task=2_000)

    assert_rows(
        result, [("all", *np.quantile(df.toArrow()["x"], probabilities).tolist())]
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(1200, leaf) for leaf in range(1000, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = make_df(
        spark, [*chain, *star, *cycle, (3000, 3000), (3001, None)], "a int, b int"
    )

    members = defaultdict(set)
    for node, component in connected_components(edges).collect():
        members[component].add(node)

    assert all(label in nodes for label, nodes in members.items())
    expected = [set(range(101)), set(range(1000, 1201)), {2000, 2001, 2002}]
    assert sorted(members.values(), key=min) == expected


def great_circle_km(a, b) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


@pytest.mark.parametrize("spots_per_cell", [32, 512])
def test_nearest_sites_in_a_city_at_the_poles_and_across_the_date_line(
    spark, spots_per_cell
):
    rng = random.Random(0)

    def generate_points():
        city = [
            (rng.gauss(-23, stddev), rng.gauss(-46, stddev))
            for stddev in [0.002, 0.3] * 90
        ]
        worldwide = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)]
        pole = (89.9, rng.uniform(-180, 180))
        date_line = (0.0, rng.choice([-1, 1]) * rng.uniform(179.8, 180))
        return [*city, *worldwide, pole, date_line, (5.0, 5.0), (5.0, 5.0)]

    places = [(i, *point) for i, point in enumerate(generate_points())]
    sites = [(i, *point, 1 + i % 3) for i, point in enumerate(generate_points())]
    expected = []
    for place, *origin in places:
        candidates = [
            (great_circle_km(origin, dest), site, weight)
            for site, *dest, weight in sites
        ]
        distance, site, _ = min(candidates)
        expected.append(
            (
                place,
                site,
                distance,
                sum(weight for km, _, weight in candidates if km <= 50),
            )
        )

    result = find_nearest_sites(
        make_df(spark, places, "place int, lat double, lng double"),
        make_df(spark, sites, "site int, lat double, lng double, weight int"),
        radius_km=50,
        spots_per_cell=spots_per_cell,
    )

    assert_rows(result, expected)


def test_kmeans_is_partition_invariant_and_caps_clusters_at_distinct_points(spark):
    points = spark.range(300).selectExpr(
        "double(hash(id) % 100) AS x", "double(id % 7) AS y"
    )

    fits = [fit_centres(points.repartition(n), ["x", "y"], lit(1), 4) for n in (1, 5)]

    assert fits[0] == fits[1] and len(fits[0]) == 4
    assert fit_centres(points, ["y"], lit(1), 8) == [(float(y),) for y in range(7)]
