"""Deterministic weighted k-means clustering."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit

from starcart.sources.scratch import materialize_counted

Centre = tuple[float, ...]

_ROWS_PER_TASK = 50_000
_SEEDS = range(20)
_MAX_STEPS = 1000


def repartition_deterministically(
    rows: DataFrame, count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``count`` rows by unique ``keys``, so the layout depends only on the data.

    MLlib draws random numbers per partition, so a seed alone does not make a fit reproducible.
    """
    return rows.repartition(
        math.ceil(count / _ROWS_PER_TASK), *keys
    ).sortWithinPartitions(*keys)


def fit_centres(
    rows: DataFrame, features: Sequence[str], weight: Column, k: int
) -> list[Centre]:
    """Run k-means to convergence and return the sorted cluster centres.

    Duplicate points are merged first by summing their weights. Returns ``k`` centres unless there
    are fewer distinct points.
    """
    points, point_count = materialize_counted(
        rows.groupBy(*features).agg(F.sum(weight).alias("weight"))
    )
    if point_count <= k:
        return sorted(tuple(point) for point in points.select(*features).collect())

    training_df = repartition_deterministically(points, point_count, features).select(
        array_to_vector(array(*features)).alias("features"), "weight"
    )
    for seed in _SEEDS:
        kmeans = KMeans(
            k=k, weightCol="weight", maxIter=_MAX_STEPS, tol=1e-4, seed=seed
        )
        model = kmeans.fit(training_df)
        if model.summary.numIter >= _MAX_STEPS:
            raise RuntimeError(f"k-means has not converged after {_MAX_STEPS} steps")
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            # Round the centres because their last digits depend on task completion order.
            return sorted(
                tuple(centre.round(9).tolist()) for centre in model.clusterCenters()
            )
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of the centre nearest to a row's features by Euclidean distance."""
    if not centres:
        return lit(None).cast("int")
    squared_distances = array(
        *[
            sum((col(name) - coord) ** 2 for name, coord in zip(features, centre))
            for centre in centres
        ]
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
