"""Delivery zones: contiguous areas of high address density."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    struct,
)

from starcart.operators.components import connected_components
from starcart.operators.joins import lookup_join
from starcart.shop import Shop
from starcart.sources.scratch import materialize

# (north, east) offsets to four of a cell's eight neighbours. Symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _grid_cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
    """Return the 64-bit id of the grid cell at the given offset from the row's cell."""
    return expr(
        f"shiftleft(bigint(cell_y + {north_offset}), 32) + cell_x + {east_offset}"
    )


def delivery_zones(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 16, min_points: int = 5
) -> DataFrame:
    """Cluster grid cells with at least ``min_points`` distinct points into zones.

    Dense cells that share an edge or a corner belong to the same zone, which is identified by its
    southernmost, then westernmost cell.
    """
    dense_cells = materialize(
        Shop(spark, data_dir)
        .points()
        .select("lat", "lng")
        .distinct()
        .groupBy(
            floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("lng") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(count("*").alias("point_count"))
        .filter(col("point_count") >= min_points)
        .withColumn("cell", _grid_cell_id())
    )
    neighbour_id = explode(
        array(*[_grid_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    ).alias("neighbour")
    edges = dense_cells.select("cell", neighbour_id).join(
        dense_cells.select(col("cell").alias("neighbour")), "neighbour", "left_semi"
    )
    labelled_cells = dense_cells.join(
        connected_components(edges).toDF("cell", "component"), "cell", "left"
    )
    cells = materialize(
        labelled_cells.withColumn("component", coalesce("component", "cell"))
    )
    zones = cells.groupBy("component").agg(
        F.min(struct("cell_y", "cell_x")).alias("first"),
        count("*").alias("zone_cells"),
        F.sum("point_count").alias("zone_points"),
    )
    return lookup_join(cells, zones, "component").select(
        "cell_y",
        "cell_x",
        "point_count",
        col("first.cell_y").alias("zone_y"),
        col("first.cell_x").alias("zone_x"),
        "zone_cells",
        "zone_points",
    )
