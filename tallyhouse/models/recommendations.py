"""Product recommendations for customers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from tallyhouse.operators.catalog import is_active
from tallyhouse.operators.ordered import position, with_running_measures
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.operators.stock import with_total_stock
from tallyhouse.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ("customer_id", "product_id")
_HEAD_RANKS = 20_000
_CANDIDATES_PER_TASK = 1_000_000


def recommend_products(
    sold_lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    customers: DataFrame | None = None,
    top_k: int = 5,
    prior_purchases: float = 3.0,
) -> DataFrame:
    """Recommend the ``top_k`` active, in-stock products that each customer has not yet bought.

    ``score`` estimates the probability that a product is the customer's next purchase: their
    affinity for its category times its share of that category's buyers. Affinities are smoothed
    towards the global average with a pseudo-count of ``prior_purchases``, so ``customers`` with no
    purchases get the most popular products. Unsold products pad short lists.

    The result is the exact top-k of all eligible products, but few candidates are scored. If a
    customer has bought n products in a category, its best new ones are within its top
    n + ``top_k``. Products in categories they have never bought from rank by overall popularity.

    The top ranks are hot join keys, so the ``head`` of each ranking is broadcast. Categories split
    ``_HEAD_RANKS`` in proportion to their buyers, so few customers join on any rank in the tail.
    """
    # Wrap the key in a struct so that products with a null category join as their own category.
    catalog = products.select(
        "product_id", struct("category_id").alias("shelf"), "status"
    )
    purchases = materialize(
        sold_lines.select(*_CUSTOMER_PRODUCT_KEY)
        .dropna()
        .distinct()
        .join(catalog.drop("status"), "product_id")
    )
    product_buyers = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    category_buyers = purchases.groupBy("shelf").agg(count("*").alias("shelf_buyers"))
    eligible = materialize(
        with_total_stock(catalog.filter(is_active()), inventory)
        .filter("total_stock > 0")
        .join(product_buyers, "product_id", "left")
        .join(prepare_for_skew_join(category_buyers), "shelf", "left")
        .select(
            "product_id", "shelf", zeroifnull("buyers").alias("buyers"), "shelf_buyers"
        )
    )
    affinities = purchases.groupBy("customer_id", "shelf").agg(
        count("*").alias("on_shelf")
    )
    customer_ids = (
        (sold_lines if customers is None else customers).select("customer_id").dropna()
    )
    customer_totals = materialize(
        affinities.unionByName(customer_ids, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(zeroifnull(F.sum("on_shelf")).alias("in_all"))
    )
    n_purchases = max(purchases.count(), 1)
    prior_affinity = prior_purchases / n_purchases
    rank_quota = floor(col("shelf_buyers") / n_purchases * _HEAD_RANKS)
    head_sizes = materialize(
        category_buyers.filter(rank_quota > 0).select(
            "shelf", (rank_quota + top_k).alias("head")
        )
    )

    def with_head_size(df: DataFrame, keys: list[str]) -> DataFrame:
        if not keys:
            return df.withColumn("head", lit(_HEAD_RANKS + top_k))
        return df.join(broadcast(head_sizes), keys, "left").fillna({"head": 0})

    def get_candidates(
        counts: DataFrame, count_col: str, keys: list[str], affinity: Column
    ) -> DataFrame:
        ranked = with_running_measures(
            eligible, keys, [-col("buyers"), "product_id"], rank=position()
        )
        ranked = materialize(with_head_size(ranked, keys))
        ranks = explode(sequence(lit(1), col(count_col) + top_k))
        customer_ranks = with_head_size(counts, keys).withColumn("rank", ranks)
        in_head = col("rank") <= col("head")
        join_keys = [*keys, "rank"]
        head_candidates = customer_ranks.join(
            broadcast(ranked.filter(in_head).drop("head")), join_keys
        )
        tail_ranks = customer_ranks.filter(
            (col(count_col) + top_k > col("head")) & ~in_head
        )
        tail_candidates = tail_ranks.join(
            ranked.filter(~in_head).drop("head"), join_keys
        )
        weight = (col("buyers") * (affinity + prior_affinity)).alias("weight")
        return head_candidates.unionByName(tail_candidates).select(
            *_CUSTOMER_PRODUCT_KEY, weight
        )

    candidates = get_candidates(
        affinities, "on_shelf", ["shelf"], col("on_shelf") / col("shelf_buyers")
    )
    # Candidates have few duplicates but compress well, so size partitions by rows, not bytes.
    max_candidates = (top_k + 3) * n_purchases + top_k * customer_totals.count()
    parallelism = sold_lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(max_candidates / _CANDIDATES_PER_TASK))
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("weight"), "product_id"
    )
    return (
        candidates.union(get_candidates(customer_totals, "in_all", [], lit(0)))
        .unionByName(purchases.select(*_CUSTOMER_PRODUCT_KEY), allowMissingColumns=True)
        .repartition(n_partitions, *_CUSTOMER_PRODUCT_KEY)
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.max("weight").alias("weight"),
            bool_and(isnotnull("weight")).alias("is_new"),
        )
        .filter("is_new")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
        .join(customer_totals, "customer_id")
        .withColumn("score", col("weight") / (col("in_all") + prior_purchases))
        .select("customer_id", "position", "product_id", "score")
    )
