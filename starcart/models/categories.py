"""Impute product categories from size, weight and listing features."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    expr,
    from_json,
    greatest,
    lit,
    log,
    pmod,
    right,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starcart import tables
from starcart.functions.columns import coalesce_zero
from starcart.shop import CATEGORY, Shop
from starcart.sources.scratch import materialize, materialize_observed

_FEATURE_COLUMNS = list(tables.PRODUCTS.typed_columns)
# Approximate number of categories sent to the tasks at a time.
_CATEGORIES_PER_PAGE = 10_000


def _fit_categories(train_df: DataFrame) -> tuple[DataFrame, int, list[float]]:
    """Return the model (``name``, ``log_size``, ``means``), category count and feature variances.

    Rounding removes floating-point noise that depends on task completion order.
    """
    category_aggs = [
        expr(f"{aggregate} AS {prefix}_{name}")
        for name in _FEATURE_COLUMNS
        for prefix, aggregate in {
            "count": f"count({name})",
            "sum": f"coalesce(sum({name}), 0)",
            "scatter": f"coalesce(var_pop({name}), 0) * count({name})",
        }.items()
    ]
    global_aggs = {"categories": count("*")}
    for name in _FEATURE_COLUMNS:
        global_aggs[f"mean_{name}"] = expr(
            f"sum(sum_{name}) / greatest(sum(count_{name}), 1)"
        )
        pooled_variance = (
            f"(1 + sum(scatter_{name})) / (1 + sum(greatest(count_{name} - 1, 0)))"
        )
        global_aggs[f"variance_{name}"] = F.round(expr(pooled_variance), 12)
    per_category = train_df.groupBy(col(CATEGORY).alias("name"))
    category_stats, metrics = materialize_observed(
        per_category.agg(log(count("*")).alias("log_size"), *category_aggs),
        **global_aggs,
    )
    # Smooth towards the global mean with a pseudo-count of 0.5 to stabilise small categories.
    means = [
        (col(f"sum_{name}") + lit(metrics[f"mean_{name}"]) / 2)
        / (col(f"count_{name}") + 0.5)
        for name in _FEATURE_COLUMNS
    ]
    rounded_means = array([F.round(mean, 7) for mean in means])
    model = category_stats.select("name", "log_size", rounded_means.alias("means"))
    return (
        model,
        metrics["categories"],
        [metrics[f"variance_{name}"] for name in _FEATURE_COLUMNS],
    )


def _predict_category(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the most likely category under Gaussian naive Bayes as the ``best`` column.

    Each feature has one variance, pooled across categories. Unlike MLlib's implementation, this
    skips a product's null features. All categories are scored, however rare or numerous: they are
    evaluated one page at a time.
    """
    model, num_categories, variances = _fit_categories(train_df)

    def score_category(category: Column) -> Column:
        neg_log_likelihood = sum(
            coalesce_zero((col(name) - category["means"][i]) ** 2 / (2 * variance))
            for i, (name, variance) in enumerate(zip(_FEATURE_COLUMNS, variances))
        )
        score = category["log_size"] - neg_log_likelihood
        return struct(score.alias("score"), category["name"].alias("name"))

    num_pages = math.ceil(num_categories / _CATEGORIES_PER_PAGE)
    products = products.withColumn(
        "best", lit(None).cast("struct<score: double, name: string>")
    )
    for page in range(num_pages):
        page_df = model.filter(pmod(xxhash64("name"), lit(num_pages)) == page)
        [page_json] = page_df.agg(to_json(collect_list(struct("*")))).first()
        categories = from_json(lit(page_json), ArrayType(model.schema))
        best = greatest("best", array_max(transform(categories, score_category)))
        products = (materialize(products) if page else products).withColumn(
            "best", best
        )
    return products


def category_imputation(
    spark: SparkSession, data_dir: str, held_out_endings: str = "012"
) -> DataFrame:
    """Predict a category for each product that lacks one, and for a held-out test set.

    A product with a category is held out of training if its id ends in one of the given characters.
    """
    # Sizes vary multiplicatively, so log-transform them. Non-positive values become null.
    log_features = [log(name).alias(name) for name in _FEATURE_COLUMNS]
    products = materialize(
        Shop(spark, data_dir).products().select("product_id", CATEGORY, *log_features)
    )
    is_scored = col(CATEGORY).isNull() | right("product_id", lit(1)).isin(
        *held_out_endings
    )
    return _predict_category(
        products.filter(is_scored), products.filter(~is_scored)
    ).select(
        "product_id",
        col(CATEGORY).alias("known_category"),
        col("best.name").alias("predicted_category"),
    )
