"""Exact nearest-neighbour search and radius counts on the globe, without a cross join.

Sites are indexed in a hierarchical grid of cubic cells, each with a bounding box and total weight.
Each query point (``place``) traverses the grid top-down. It prunes cells that are provably farther
than another, adds the weight of cells entirely within the radius, and expands only the rest. The
cost per query point therefore depends on the number of cells along the radius boundary, not on the
number of sites inside it or the distance to the nearest site.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct, when

from starcart.functions.columns import sum_or_zero
from starcart.functions.sphere import chord_length, great_circle_km, unit_vector
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# Cells per axis at each grid level, from the globe's eight octants down to cells 24 m wide.
_GRID_DIVISIONS = [2 * 8**level for level in range(7)]
_AXES = ("x", "y", "z")
# A 6 mm margin on bounding box comparisons, so floating-point error cannot affect the result.
_DISTANCE_TOLERANCE = 1e-9


def _cell_id_sql(divisions: int) -> str:
    """Return a SQL expression for the ID of the grid cell containing a point."""
    return " + ".join(
        f"least(floor(({axis} + 1) / 2 * {divisions}), {divisions - 1}) * {divisions**axis_index}L"
        for axis_index, axis in enumerate(_AXES)
    )


def _length(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its ``{axis}`` component."""
    squares = [f"pow({component_template.format(axis=axis)}, 2)" for axis in _AXES]
    return expr(f"sqrt({' + '.join(squares)})")


def _build_bounding_boxes(locations: DataFrame) -> DataFrame:
    """Return the parent, bounding box and weight of each non-empty cell below the top level."""
    level_exprs = [
        f"struct({fine} AS divisions, {_cell_id_sql(coarse)} AS cell, {_cell_id_sql(fine)} AS child)"
        for coarse, fine in pairwise(_GRID_DIVISIONS)
    ]
    bound_exprs = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in _AXES
    ]
    return (
        locations.selectExpr(
            *_AXES, "weight", f"inline(array({', '.join(level_exprs)}))"
        )
        .groupBy("divisions", "cell", "child")
        .agg(*map(expr, ["count(*) AS spots", "sum(weight) AS weight", *bound_exprs]))
    )


def _may_be_within_radius(chord_radius: float) -> Column:
    return col("undecided") & (col("near") <= chord_radius + _DISTANCE_TOLERANCE)


def _may_be_nearest() -> Column:
    return col("near") <= col("bound") + _DISTANCE_TOLERANCE


def _expand_frontier(
    frontier: DataFrame, boxes: DataFrame, chord_radius: float
) -> DataFrame:
    """Replace each query point's frontier cells with the child cells that cannot be pruned.

    ``counted`` is the weight known to be within the radius, repeated on all rows of a query point.
    ``undecided`` flags cells whose weight has not yet been counted or excluded.
    ``bound`` is an upper bound on the distance to the nearest site.
    """
    # Minimum and maximum Euclidean distance from the query point to any point in the bounding box.
    min_distance = _length("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
    max_distance = _length("least(min_{axis} - {axis}, {axis} - max_{axis})")
    is_contained = col("undecided") & (col("far") < chord_radius - _DISTANCE_TOLERANCE)
    place_window = Window.partitionBy("place")
    contained_weight = F.sum(when(is_contained, col("weight")).otherwise(0)).over(
        place_window
    )
    return (
        lookup_join(frontier, boxes, "cell", "inner")
        .withColumns({"near": min_distance, "far": max_distance})
        .filter(_may_be_within_radius(chord_radius) | _may_be_nearest())
        .withColumns(
            {
                "cell": col("child"),
                "counted": col("counted") + contained_weight,
                "undecided": _may_be_within_radius(chord_radius) & ~is_contained,
                "bound": F.min("far").over(place_window),
            }
        )
        .filter(col("undecided") | _may_be_nearest())
        .select(*frontier.columns)
    )


def _evaluate_candidates(
    frontier: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the final result from exact distances to the locations in the remaining cells."""
    distance = great_circle_km("lat", "lng", "site_lat", "site_lng")
    chord_radius = chord_length(radius_km)
    is_within_radius = col("undecided") & (
        (col("near") < chord_radius - _DISTANCE_TOLERANCE) | (distance <= radius_km)
    )
    # Locations that cannot be the nearest share one null group, so only a few rows are sorted.
    candidate = when(_may_be_nearest(), struct(distance.alias("distance_km"), "site"))
    return (
        lookup_join(frontier, locations, "cell", "inner")
        .withColumn("near", _length("site_{axis} - {axis}"))
        .filter(_may_be_within_radius(chord_radius) | _may_be_nearest())
        .groupBy("place", "counted", candidate.alias("contender"))
        .agg(sum_or_zero(when(is_within_radius, col("weight"))).alias("weight"))
        .groupBy("place")
        .agg(
            F.min("contender").alias("nearest"),
            (F.max("counted") + F.sum("weight")).alias("weight_within"),
        )
        .select("place", "nearest.site", "nearest.distance_km", "weight_within")
    )


def find_nearest_sites(
    query_points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    spots_per_cell: int = 128,
) -> DataFrame:
    """Find each query point's nearest site at any distance and the site weight within the radius.

    Args:
        query_points: ``place`` (unique), ``lat`` and ``lng``.
        sites: ``site``, ``lat``, ``lng`` and ``weight``. Co-located sites count as one location.
        spots_per_cell: traversal stops at the first level where no cell has more locations than
            this, because computing that many distances is cheaper than expanding another level.

    Returns:
        ``place``, ``site``, ``distance_km`` and ``weight_within``, the total weight within
        ``radius_km`` (inclusive). Ties go to the smallest ``site``. Empty if there are no sites.
    """
    locations = materialize(
        sites.groupBy(col("lat").alias("site_lat"), col("lng").alias("site_lng"))
        .agg(F.min("site").alias("site"), F.sum("weight").alias("weight"))
        .withColumns(unit_vector("site_lat", "site_lng"))
    )
    boxes = materialize(_build_bounding_boxes(locations))
    max_cell_counts = dict(boxes.groupBy("divisions").max("spots").collect())

    octants = explode(sequence(lit(0).cast("bigint"), lit(7)))
    initial_state = {"counted": lit(0), "undecided": lit(True), "bound": lit(math.inf)}
    # Query points are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_partitions = int(
        query_points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    frontier = (
        query_points.repartition(num_partitions, "place")
        .select("place", "lat", "lng", octants.alias("cell"))
        .withColumns(unit_vector("lat", "lng") | initial_state)
    )
    for divisions in _GRID_DIVISIONS[1:]:
        level_boxes = boxes.filter(col("divisions") == divisions)
        frontier = _expand_frontier(frontier, level_boxes, chord_length(radius_km))
        if max_cell_counts.get(divisions, 0) <= spots_per_cell:
            break

    leaves = locations.withColumn("cell", expr(_cell_id_sql(divisions)))
    return _evaluate_candidates(
        frontier,
        leaves.withColumnsRenamed({axis: f"site_{axis}" for axis in _AXES}),
        radius_km,
    )
