"""Market basket analysis. An order's basket is the set of its distinct products."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcart.functions.casts import not_null_flag
from starcart.operators.joins import lookup_join
from starcart.shop import CATEGORY, Shop
from starcart.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)


class Baskets:
    """Basket membership and product statistics built from order lines, for baskets of any size.

    Baskets and products get numeric surrogate keys, ``basket`` and ``product``, a quarter the size
    of their ids. Products with the same largest basket get runs of consecutive keys. The keys are
    materialized before use, so a task retry cannot change them.

    Attributes:
        count: the number of baskets.
        most_links: the maximum degree in the basket-product graph: the size of the largest basket
            or the basket count of the most frequent product, whichever is greater.
        products: one row per product, with its ``product_id``, basket count (``product_orders``),
            multi-product basket count (``shared_orders``), total co-occurrences (``strength``),
            and its ``largest`` basket with ``largest_size``.
        members: one row per product in each multi-product basket, with ``basket_size`` and the
            product's ``product_orders``, ``strength`` and ``largest``.
    """

    def __init__(self, lines: DataFrame):
        members = materialize(
            lines.select("order_id", "product_id").dropna().distinct()
        )
        basket_sizes, self.count = materialize_counted(
            members.groupBy("order_id")
            .agg(count("*").alias("basket_size"))
            .withColumn("basket", monotonically_increasing_id())
        )
        with_sizes = lookup_join(members, basket_sizes, "order_id", "inner")
        is_shared = col("basket_size") > 1
        largest_basket = F.max(struct("basket_size", "basket"))
        self.products, metrics = materialize_observed(
            with_sizes.groupBy("product_id")
            .agg(
                count("*").alias("product_orders"),
                count_if(is_shared).alias("shared_orders"),
                F.sum(col("basket_size") - 1).alias("strength"),
                largest_basket["basket"].alias("largest"),
                largest_basket["basket_size"].alias("largest_size"),
            )
            .sortWithinPartitions("largest")
            .withColumn("product", monotonically_increasing_id()),
            most_links=F.max(greatest("product_orders", "largest_size")),
        )
        self.most_links = metrics["most_links"] or 0
        self.members = materialize(
            lookup_join(
                with_sizes.filter(is_shared), self.products, "product_id", "inner"
            ).select(
                "basket",
                "basket_size",
                "product",
                "product_orders",
                "strength",
                "largest",
            )
        )

    def outside_largest(self) -> DataFrame:
        """Return ``members`` excluding each product's largest basket."""
        return self.members.filter(col("basket") != col("largest"))


def join_within_baskets(
    left: DataFrame, right: DataFrame, block_size: int = 512
) -> DataFrame:
    """Join each row of ``left`` to the rows of ``right`` in the same basket.

    Both inputs need ``basket`` and ``basket_size``, and their columns get the suffixes ``_a`` and
    ``_b``. To avoid skew, each basket is split into one block per ``block_size`` products and the
    join key is salted with a pair of blocks, which spreads a large basket over many tasks.
    """
    num_blocks = ceil(col("basket_size") / block_size)

    def salt(members: DataFrame, side: str, other_side: str) -> DataFrame:
        return members.select(
            "basket",
            *[
                col(name).alias(f"{name}_{side}")
                for name in members.columns
                if name != "basket"
            ],
            pmod(xxhash64(*members.columns), num_blocks).alias(f"block_{side}"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"block_{other_side}"),
        )

    return salt(left, "a", "b").join(
        salt(right, "b", "a"), ["basket", "block_a", "block_b"]
    )


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` baskets, with confidence and lift.

    Baskets are not expanded into all their pairs. Two products that share two baskets also share
    one that is the largest of neither, so only those baskets generate candidates: a bulk order of a
    million products generates none. This misses at most one shared basket per pair, the smaller of
    the two products' largest baskets, which is checked with a separate lookup.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2")
    baskets = Baskets(Shop(spark, data_dir).lines())
    eligible_members = baskets.outside_largest().filter(
        col("product_orders") >= min_orders
    )
    candidates = (
        join_within_baskets(eligible_members, eligible_members)
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("met"))
        .filter(col("met") >= min_orders - 1)
    )
    for side in "ab":
        product_stats = baskets.products.select(
            col("product").alias(f"product_{side}"),
            struct("product_id", "product_orders").alias(side),
            struct("largest_size", "largest").alias(f"largest_{side}"),
        )
        candidates = lookup_join(candidates, product_stats, f"product_{side}", "inner")

    a_is_smaller = col("largest_a") < col("largest_b")
    keyed_candidates = candidates.withColumns(
        {
            "basket": least("largest_a", "largest_b")["largest"],
            "product": when(a_is_smaller, col("product_b")).otherwise(col("product_a")),
        }
    )
    pair_orders = col("met") + not_null_flag("basket_size")
    first = least("a", "b")
    second = greatest("a", "b")
    confidence = pair_orders / first["product_orders"]
    return (
        lookup_join(keyed_candidates, baskets.members, ["basket", "product"])
        .filter(pair_orders >= min_orders)
        .select(
            first["product_id"].alias("product_a"),
            second["product_id"].alias("product_b"),
            pair_orders.alias("pair_orders"),
            first["product_orders"].alias("orders_a"),
            second["product_orders"].alias("orders_b"),
            confidence.alias("confidence"),
            (confidence * baskets.count / second["product_orders"]).alias("lift"),
        )
    )


def _build_itemset_columns(
    items: Column, order_count: Column, basket_count: int
) -> list[Column]:
    return [
        array_join(array_sort(items), "|").alias("categories"),
        size(items).alias("set_size"),
        order_count.alias("order_count"),
        try_divide(order_count, lit(basket_count)).alias("support"),
    ]


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Return all category itemsets that meet both the ``min_orders`` and ``min_support`` thresholds.

    Only orders with a product of known category are counted. Itemsets are mined with FP-growth,
    which avoids enumerating the subsets of a basket.
    """
    shop = Shop(spark, data_dir)
    categorised_products = shop.products().filter(col(CATEGORY).isNotNull())
    categorised_lines = lookup_join(
        shop.lines(), categorised_products, "product_id", "inner"
    )
    members = materialize(categorised_lines.select("order_id", CATEGORY).distinct())
    total_orders = members.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(round(total_orders * min_support, 6)))

    # Rare categories cannot be in a frequent itemset. Dropping them first bounds basket size.
    frequent = members.groupBy(CATEGORY).count().filter(col("count") >= min_count)
    baskets, basket_count = materialize_counted(
        lookup_join(members, frequent, CATEGORY, "left_semi")
        .groupBy("order_id")
        .agg(collect_list(CATEGORY).alias("items"))
        .select("items")
    )
    if not basket_count:
        return frequent.select(
            _build_itemset_columns(array(CATEGORY), col("count"), total_orders)
        )
    # Subtract 0.5 because FP-growth converts minSupport back to a count by rounding up.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.select(
        _build_itemset_columns(col("items"), col("freq"), total_orders)
    )
