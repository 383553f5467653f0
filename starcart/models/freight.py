"""Linear model of freight charges, estimated from order lines."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop

from starcart.geo.distances import lines_with_distance
from starcart.operators.joins import literal_rows, lookup_join
from starcart.shop import Shop

# Correlation matrix eigenvalues below this are treated as zero, to allow for floating-point error.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Fit ordinary least squares with an intercept and return one row per term.

    The fit is derived from means and covariances computed in a single aggregation. If there is no
    unique solution, the coefficients are null, whereas MLlib would return an arbitrary solution.

    Returns:
        A DataFrame with ``term``, ``coefficient``, ``line_count`` and ``r_squared``.
    """
    columns = [*features, label]
    row_count, means, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*[array(*[covar_pop(a, b) for b in columns]) for a in columns]),
    ).first()
    coefficients, r_squared = _solve_normal_equations(
        np.array(means, float), np.array(covariances, float)
    )
    return literal_rows(
        df.sparkSession,
        [
            (*term, row_count, r_squared)
            for term in zip(["intercept", *features], coefficients)
        ],
        "term string, coefficient double, line_count bigint, r_squared double",
    )


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> tuple[list[float | None], float | None]:
    """Return the coefficients (intercept first) and R squared. The label is last in both inputs."""
    null_result = [None] * len(means), None
    std_devs = np.sqrt(np.diag(covariances)[:-1])
    if not (
        np.isfinite(covariances).all()
        and (std_devs > _COLLINEARITY_TOLERANCE * np.abs(means[:-1])).all()
    ):
        return null_result
    correlations = covariances[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return null_result
    label_covariances = covariances[:-1, -1]
    label_variance = covariances[-1, -1]
    slopes = np.linalg.solve(correlations, label_covariances / std_devs) / std_devs
    intercept = float(means[-1] - slopes @ means[:-1])
    r_squared = (
        float(slopes @ label_covariances / label_variance)
        if label_variance > 0
        else None
    )
    return [intercept, *slopes.tolist()], r_squared


def freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an order line's marginal freight charge per kilogram, litre and 100 km."""
    shop = Shop(spark, data_dir)
    volume_cm3 = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    product_sizes = shop.products().select(
        "product_id",
        (col("product_weight_g") / 1000).alias("weight_kg"),
        (volume_cm3 / 1000).alias("volume_l"),
    )
    features = ["weight_kg", "volume_l", "distance_100km"]
    order_lines = (
        lookup_join(lines_with_distance(shop), product_sizes, "product_id")
        .withColumn("distance_100km", col("distance_km") / 100)
        .select(*features, "freight_value")
        .dropna()
    )
    return fit_least_squares(order_lines, features, "freight_value")
