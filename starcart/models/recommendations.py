"""Product recommendations based on the categories a customer has bought from.

A product's score is its share of buyers within its category, multiplied by the customer's category
affinity: their own purchases in that category, smoothed with the category's market share.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    to_date,
    when,
)

from starcart.functions.columns import coalesce_zero
from starcart.models import CUTOFF
from starcart.operators.joins import lookup_join
from starcart.operators.ordered import add_window_columns
from starcart.shop import CATEGORY, CUSTOMER_UNIQUE_ID, PURCHASED_AT, Shop
from starcart.sources.scratch import materialize, materialize_counted

# Weight of the overall popularity prior, equivalent to this many of the customer's own purchases.
POPULARITY_WEIGHT = 3.0
_OVERALL = "overall"


def _product_ranking_keys() -> Column:
    """Return the keys of a product's popularity rankings: overall and within its category."""
    return array_compact(array(lit(_OVERALL), concat(lit("category "), CATEGORY)))


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's 1-based ``rank`` by buyer count within each ranking (``chart``)."""
    buyer_counts = (
        purchases.groupBy("product_id", CATEGORY)
        .agg(F.count("*").alias("buyers"))
        .select(
            explode(_product_ranking_keys()).alias("chart"),
            "product_id",
            "buyers",
            (-col("buyers")).alias("descending"),
            lit(1).alias("products"),
        )
    )
    return add_window_columns(
        buyer_counts,
        ["chart"],
        ["descending", "product_id"],
        running={"rank": "products"},
        total={"chart_buyers": "buyers"},
    ).drop("descending", "products")


def _find_top_unowned_ranks(
    owned_ranks: DataFrame, count: int, ranks_per_page: int
) -> DataFrame:
    """Find the top ``count`` ranks of unowned products for each customer and ranking.

    A reseller may own most products in a ranking, so ranks are paginated to limit each collected
    array to one page. Each page contributes the unowned ranks between the customer's previous and
    next pages, up to the number still needed after the earlier pages.

    Returns rows with a ``ranks`` array and ``owned``, the number of products the customer owns in
    the entire ranking.
    """
    page = floor((col("rank") - 1) / ranks_per_page).alias("page")
    pages = owned_ranks.groupBy(CUSTOMER_UNIQUE_ID, "chart", page).agg(
        collect_list("rank").alias("taken")
    )

    page_window = Window.partitionBy(CUSTOMER_UNIQUE_ID, "chart").orderBy("page")
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = coalesce_zero(lag("page").over(page_window) + 1) * ranks_per_page
    rank_ranges = pages.withColumns(
        {
            "first": rank_offset + 1,
            "last": lead("page").over(page_window) * ranks_per_page,
            "wanted": count
            - rank_offset
            + coalesce_zero(F.sum(size("taken")).over(preceding_window)),
            "owned": F.sum(size("taken")).over(full_window),
        }
    )
    candidate_ranks = sequence(
        "first", least("last", col("first") + size("taken") + count)
    )
    ranks = F.slice(
        array_except(candidate_ranks, "taken"), 1, col("wanted").cast("int")
    )
    return rank_ranges.filter(col("wanted") > 0).select(
        CUSTOMER_UNIQUE_ID, "chart", "owned", ranks.alias("ranks")
    )


def recommend(
    purchases: DataFrame,
    count: int,
    ranks_per_page: int = 16_384,
    candidates_per_task: int = 250_000,
) -> DataFrame:
    """Return each customer's top ``count`` products among those bought only by other customers.

    ``purchases`` has one row per customer and product, with the product's category. Scores decrease
    with rank within a ranking, so the result matches scoring every product for every customer.
    Each task ranks at most about ``candidates_per_task`` products, regardless of customer count.
    """
    purchases, purchase_count = materialize_counted(purchases)
    rankings = materialize(_rank_products_by_popularity(purchases))
    owned_ranks = lookup_join(purchases, rankings, "product_id", "inner")
    unowned_ranks, array_count = materialize_counted(
        _find_top_unowned_ranks(owned_ranks, count, ranks_per_page)
    )

    # Few ranks are candidates for any customer. Restricting the lookup table to those avoids
    # another shuffle after the rank arrays are exploded.
    rank = explode("ranks").alias("rank")
    candidate_products = materialize(
        rankings.join(unowned_ranks.select("chart", rank).distinct(), ["chart", "rank"])
    )

    # Spark would size partitions by the compressed arrays, which are tiny until they are exploded.
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(array_count * count / candidates_per_task), parallelism
    )
    exploded_ranks = unowned_ranks.repartition(
        num_partitions, CUSTOMER_UNIQUE_ID
    ).select(CUSTOMER_UNIQUE_ID, "chart", "owned", rank)

    category_affinity = when(
        col("chart") != _OVERALL, col("owned") / col("chart_buyers")
    )
    score = col("buyers") * (
        coalesce_zero(category_affinity) + POPULARITY_WEIGHT / max(purchase_count, 1)
    )
    score_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
        desc("score"), "product_id"
    )
    return (
        lookup_join(exploded_ranks, candidate_products, ["chart", "rank"], "inner")
        .repartition(
            num_partitions, CUSTOMER_UNIQUE_ID
        )  # Spark skips this shuffle after a broadcast join
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id")
        .agg(F.max(score).alias("score"))
        .select(
            CUSTOMER_UNIQUE_ID,
            row_number().over(score_window).alias("position"),
            "product_id",
        )
        .filter(col("position") <= count)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend unpurchased products to every customer with a purchase before ``cutoff``."""
    shop = Shop(spark, data_dir)
    orders = shop.with_persons(shop.orders().filter(to_date(PURCHASED_AT) < cutoff))
    purchases = lookup_join(shop.lines(), orders, "order_id", "inner").select(
        CUSTOMER_UNIQUE_ID, "product_id"
    )
    categories = shop.products().select("product_id", CATEGORY)
    return recommend(
        lookup_join(purchases.dropna().distinct(), categories, "product_id"), count
    )
