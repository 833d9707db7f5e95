"""Predict a product's category from its name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    pandas_udf,
    regexp_extract_all,
    struct,
)

from tallyhouse.functions.text import is_blank
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize


def _words(col_name: str) -> Column:
    """Extract a column's distinct words after case folding and Unicode normalization."""

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.casefold().str.normalize("NFKC")

    return array_distinct(
        regexp_extract_all(normalize(col_name), lit(r"[\p{L}\p{M}]{2,}"), 0)
    )


def _leave_one_out_top_category(named_products: DataFrame) -> Column:
    """Return the most frequent category excluding the current row. Only the top two can qualify."""
    category_counts = named_products.where(isnotnull("label")).groupBy("label").count()
    candidates = [struct(lit(0).alias("rank"), lit(None).cast("long").alias("id"))]
    for category, count in category_counts.orderBy(desc("count"), "label").take(2):
        own_count = col("label").eqNullSafe(category).cast("int")
        candidates.append(
            struct((own_count - count).alias("rank"), lit(category).alias("id"))
        )
    return array_min(array(*candidates))["id"]


def suggest_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Suggest a category for each named product, based on other products that share its words.

    Each word votes for each category with the cube of that category's share of the products
    containing the word, so a category-specific word outweighs any number of common ones.
    A product's own label is subtracted from every count used to score it, so predictions are exact
    leave-one-out, and a suggestion that differs from the label may indicate a mislabelled product.
    Names with no known words fall back to the most frequent category.
    """
    labels = categories.select("category_id", col("category_id").alias("label"))
    named_products = materialize(
        products.where(~is_blank("name"))
        .join(labels, "category_id", "left")
        .select("product_id", "label", _words("name").alias("words"))
    )
    product_words = named_products.select(
        "product_id", "label", explode("words").alias("word")
    )
    word_counts = (
        product_words.dropna()
        .groupBy("word", col("label").alias("candidate"))
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("all"),
            collect_list(struct("candidate", "count")).alias("each"),
        )
    )
    own_word_count = isnotnull("label").cast("int")
    own_label_count = col("label").eqNullSafe(col("candidate")).cast("int")
    share = (col("count") - own_label_count) / (col("all") - own_word_count + 1)
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    vote = ceil(F.pow(share, 3) * 10**9)
    top_candidate = min_by("candidate", struct(-col("votes"), "candidate"))
    suggestions = (
        product_words.join(prepare_for_skew_join(word_counts), "word")
        .select("product_id", "label", "all", inline("each"))
        .where(col("count") > own_label_count)
        .groupBy("product_id", "candidate")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("product_id")
        .agg(top_candidate.alias("voted"))
    )
    prediction = coalesce("voted", _leave_one_out_top_category(named_products)).alias(
        "suggested_category_id"
    )
    return named_products.join(suggestions, "product_id", "left").select(
        "product_id", isnotnull("label").alias("labelled"), prediction
    )
