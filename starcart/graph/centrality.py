"""PageRank on the product co-purchase graph.

Two products are neighbours if they share a basket, weighted by the number of shared baskets. That
graph is never built, since a basket of n products would add n * n edges. Instead, scores propagate
over the bipartite basket-product graph, which costs one row per basket and product.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    try_divide,
)

from starcart.functions.columns import coalesce_zero
from starcart.graph.baskets import Baskets, join_within_baskets
from starcart.operators.joins import lookup_join
from starcart.shop import Shop
from starcart.sources.scratch import materialize, materialize_observed

_STEPS_PER_CHECK = 4
_MAX_CHECKS = 150


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Count each product's distinct neighbours: those in its largest basket plus all others.

    Baskets are unioned as bitmaps, with 64 product keys per word. Because keys are assigned in
    consecutive runs, a bulk order occupies few words, and even overlapping bulk orders are never
    expanded into product pairs.
    """
    word_index = shiftright("product", 6).alias("word")
    bitmaps = materialize(
        baskets.members.groupBy("basket", "basket_size", word_index).agg(
            expr("bit_or(shiftleft(1L, int(product & 63))) AS bits")
        )
    )
    neighbour_bitmaps = (
        join_within_baskets(baskets.outside_largest(), bitmaps, block_size=4096)
        .groupBy("product_a", "largest_a", "word_b")
        .agg(bit_or("bits_b"))
        .toDF("product", "basket", "word", "met")
    )
    extra_neighbour_counts = (
        lookup_join(neighbour_bitmaps, bitmaps, ["basket", "word"])
        .groupBy("product")
        .agg(expr("sum(bit_count(met & ~coalesce(bits, 0))) AS elsewhere"))
    )
    neighbour_count = col("largest_size") - 1 + coalesce_zero("elsewhere")
    return baskets.products.join(extra_neighbour_counts, "product", "left").select(
        "product", "product_id", neighbour_count.alias("neighbour_count")
    )


def _links(baskets: Baskets) -> DataFrame:
    """Build weighted edges: ``gives`` from product to basket, ``takes`` from basket to product.

    A basket's total includes the product's own contribution, which must not count towards its
    score. Each product therefore also has a private, synthetic basket: a self-loop that subtracts
    that contribution and carries the product's previous scores forward.
    """
    basket_links = baskets.members.selectExpr(
        "product",
        "basket",
        "1 / strength AS gives",
        "1D AS takes",
        "false AS is_private",
    )
    self_links = baskets.products.filter("strength > 0").selectExpr(
        "product",
        "-1 - product AS basket",
        "1D AS gives",
        "-shared_orders / strength AS takes",
        "true AS is_private",
    )
    return basket_links.unionByName(self_links)


def _initialize_scores(baskets: Baskets, damping: float) -> DataFrame:
    """Initialize scores from weighted degree. Their mean is 1 until the final normalization."""
    linked = baskets.products.filter(col("strength") > 0)
    score = (
        1 - damping + damping * col("strength") / linked.agg(avg("strength")).scalar()
    )
    return linked.select("product", score.alias("score")).withColumn(
        "score_before", col("score")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the extrapolation weight for each successive step.

    In an undirected graph the eigenvalues of a PageRank step are real and at most ``damping`` in
    magnitude. Chebyshev acceleration (Golub and Varga, 1961) then needs under a third of the steps
    of power iteration. Weights are rounded so they soon become constant, which lets later steps
    reuse compiled code.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield round(weight, 3)


def _run_pagerank_step(
    join_links: Callable[[DataFrame, str], DataFrame],
    scores: DataFrame,
    damping: float,
    weight: float,
) -> DataFrame:
    """Run one accelerated step. ``residual`` is the relative residual of the input scores."""
    basket_totals = (
        join_links(scores, "product")
        .groupBy("basket")
        .agg(expr("sum(score * gives) AS pool"), expr("max(score_before) AS before"))
    )
    return (
        join_links(basket_totals, "basket")
        .groupBy("product")
        .agg(
            expr(f"{1 - damping}D + {damping}D * sum(pool * takes) AS plain"),
            expr("max(pool) FILTER (WHERE is_private) AS current"),
            expr("max(before) FILTER (WHERE is_private) AS before"),
        )
        .selectExpr(
            "product",
            f"before + {weight}D * (plain - before) AS score",
            "current AS score_before",
            "abs(try_divide(plain - current, plain)) AS residual",
        )
    )


def product_rank(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Rank every product that has a neighbour by weighted PageRank. The scores sum to 1.

    Iteration stops once an unaccelerated step would keep every score within a relative
    ``tolerance``. Each step shuffles twice, or four times if a product or basket has more than
    ``links_per_task`` links and must be split across tasks.
    """
    baskets = Baskets(Shop(spark, data_dir).lines())
    links = materialize(_links(baskets))

    def join_links(values: DataFrame, join_key: str) -> DataFrame:
        if baskets.most_links > links_per_task:
            return lookup_join(links, values, join_key, "inner")
        return links.join(values, join_key)

    scores = _initialize_scores(baskets, damping)
    weights = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKS):
        for weight in islice(weights, _STEPS_PER_CHECK):
            scores = _run_pagerank_step(join_links, scores, damping, weight)
        scores, metrics = materialize_observed(
            scores, products=count("*"), unsettled=count_if(col("residual") > tolerance)
        )
        if not metrics["unsettled"]:
            break
    else:
        raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")
    rank_score = try_divide("score", lit(metrics["products"])).alias("rank_score")
    ranked = count_neighbours(baskets).join(scores, "product")
    return ranked.select("product_id", "neighbour_count", rank_score)
