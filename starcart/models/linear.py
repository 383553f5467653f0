"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp, lit

# The last digits of the coefficients depend on task completion order. Rounding them keeps
# predictions reproducible across runs.
_ROUNDING_DIGITS = 7


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _model_to_expression(model, features: Sequence[Column]) -> Column:
    weights = model.coefficients.toArray().round(_ROUNDING_DIGITS).tolist()
    terms = (
        feature.cast("double") * weight for feature, weight in zip(features, weights)
    )
    return sum(terms, lit(round(model.intercept, _ROUNDING_DIGITS)))


def fit_ridge(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit a ridge regression and return its prediction expression, or 0 if ``df`` is empty."""
    if df.isEmpty():
        return lit(0.0)
    estimator = LinearRegression(solver="normal", regParam=penalty)
    return _model_to_expression(
        estimator.fit(_assemble_training_data(df, features, label)), features
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float
) -> Column:
    """Fit a logistic regression and return the probability that the 0/1 ``label`` is 1.

    If ``df`` is missing a class, no model can be fitted, so return the smoothed positive rate.
    """
    row_count, positive_count = df.agg(count("*"), count_if(label == 1)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(family="binomial", regParam=penalty, tol=1e-9)
    log_odds = _model_to_expression(
        estimator.fit(_assemble_training_data(df, features, label)), features
    )
    return 1 / (1 + exp(-log_odds))
