"""Market basket analysis: find products that are frequently bought together."""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tallyhouse.operators.keys import assign_keys
from tallyhouse.operators.skew import broadcast_if_small, prepare_for_skew_join
from tallyhouse.sources.scratch import materialize

_MASK_BITS = 63
_BRANCHES_PER_ROW = 64


def find_frequent_itemsets(
    sold_lines: DataFrame,
    min_baskets: int = 5,
    min_support: Decimal = Decimal("0.00005"),
    max_size: int = 3,
) -> DataFrame:
    """Return every frequent itemset of two to ``max_size`` products, with its exact count and lift.

    Itemsets are extended one product at a time, least frequent first, and pruned once infrequent.
    Each itemset keeps its basket suffixes, deduplicated with a weight, so best sellers, which sort
    last, need very little counting. Unlike MLlib's FP-growth, the search stops at ``max_size``, so
    it can handle a few large baskets that share dozens of products.

    The largest baskets are never expanded. There are too few to meet the support threshold, so
    every frequent itemset also occurs elsewhere, and a per-product bitmask adds them to its count.
    Other baskets keep only frequent products, which number at most mean basket size / ``min_support``.
    """
    basket_items = materialize(
        prepare_for_skew_join(sold_lines)
        .select("sale_id", "product_id")
        .dropna()
        .distinct()
    )
    basket_sizes = basket_items.groupBy("sale_id").count()
    n_baskets = basket_sizes.count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    largest = basket_sizes.orderBy(desc("count"), "sale_id").limit(
        min(min_count - 1, _MASK_BITS)
    )
    largest_basket_ids = lit([row.sale_id for row in largest.collect()]).cast(
        "array<long>"
    )
    bit_pos = array_position(largest_basket_ids, col("sale_id")).cast("int")

    mask = when(
        bit_pos > 0, call_function("shiftleft", lit(1).cast("long"), bit_pos - 1)
    )
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .agg(count("*").alias("baskets"), bit_or(mask.otherwise(0)).alias("item_mask"))
        .filter(col("baskets") >= min_count)
        .withColumn("item_share", col("baskets") / n_baskets)
    )
    ranked = assign_keys(frequent_products, "item", ["baskets", "product_id"])
    items = broadcast_if_small(ranked)
    suffixes = (
        basket_items.filter(bit_pos == 0)
        .join(items, "product_id")
        .groupBy("sale_id")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .select(
            array().cast("array<long>").alias("itemset"), "tail", lit(1).alias("weight")
        )
    )
    itemsets = items.select(
        array("item").alias("itemset"),
        array("product_id").alias("members"),
        col("item_mask").alias("mask"),
        col("item_share").alias("chance_share"),
    )

    results = []
    for size in range(2, max_size + 1):
        suffixes = (
            _expand_itemsets(suffixes)
            if size == max_size
            else materialize(_expand_itemsets(suffixes))
        )
        extensions = materialize(
            _find_frequent_extensions(suffixes, itemsets, items, min_count)
        )
        allowed_items = extensions.groupBy("itemset").agg(
            collect_list("item").alias("allowed")
        )
        suffixes = suffixes.join(
            prepare_for_skew_join(allowed_items), "itemset"
        ).withColumn("tail", array_intersect("tail", "allowed"))
        itemsets = extensions.withColumn(
            "itemset", array_append("itemset", col("item"))
        )
        results.append(extensions)
    return reduce(DataFrame.union, results).select(
        array_join(sort_array("members").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        array_size("members").alias("set_size"),
        "basket_count",
        (col("basket_count") / n_baskets / col("chance_share")).alias("lift"),
    )


def _expand_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item of its suffix; the items after it form the new suffix."""
    leading_items = F.slice("tail", 1, _BRANCHES_PER_ROW)
    return (
        _repartition_long_suffixes(suffixes.select("itemset", "tail", "weight"))
        .select("*", posexplode(leading_items).alias("index", "item"))
        .filter(col("index") + 1 < array_size("tail"))
        .groupBy(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("tail", col("index") + 2, array_size("tail")).alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _repartition_long_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add repartitioned rows for the rest of long suffixes, as only leading items are exploded."""
    size = array_size("tail")
    starts = sequence(lit(_BRANCHES_PER_ROW + 1), size, lit(_BRANCHES_PER_ROW))
    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remainders = (
        suffixes.filter(size > _BRANCHES_PER_ROW)
        .withColumn("start", explode(starts))
        .select("itemset", F.slice("tail", col("start"), size).alias("tail"), "weight")
    )
    return suffixes.union(remainders.repartition(n_partitions))


def _find_frequent_extensions(
    suffixes: DataFrame, itemsets: DataFrame, items: DataFrame, min_count: int
) -> DataFrame:
    """Return the one-item extensions that meet ``min_count``, with the extended itemsets' stats."""
    mask = col("mask").bitwiseAND(col("item_mask"))
    return (
        suffixes.select("itemset", "weight", explode("tail").alias("item"))
        .groupBy("itemset", "item")
        .agg(F.sum("weight").alias("weight"))
        .join(itemsets.select("itemset", "members", "mask", "chance_share"), "itemset")
        .join(items, "item")
        .select(
            "itemset",
            "item",
            array_append("members", col("product_id")).alias("members"),
            mask.alias("mask"),
            (col("chance_share") * col("item_share")).alias("chance_share"),
            (col("weight") + bit_count(mask)).alias("basket_count"),
        )
        .filter(col("basket_count") >= min_count)
    )
