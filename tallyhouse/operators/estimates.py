"""Approximate sales metrics from sketches, which shuffle a few kilobytes per group, not its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    year,
)

from tallyhouse.functions.calendar import month_start, period_labels
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.sources.schemas import MONEY
from tallyhouse.sources.scratch import materialize

PERCENTILES = (50, 90, 99)

# The quantile sketch converts amounts to doubles, which are exact to the cent up to this value.
_LARGEST_EXACT_AMOUNT = 10**13


def approx_distinct_customers(
    categorised_lines: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per category by month, year and ALL (about 1% error at 14 bits).

    Builds one HyperLogLog sketch per month and merges them for the longer periods.
    """
    return (
        categorised_lines.filter(isnotnull("customer_id"))
        .groupBy("category", month_start("sold_at").alias("month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", precision_bits).alias("customers"),
        )
        .withColumn("period", explode(period_labels("month", quarters=False)))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )


def approx_amount_quantiles(sale_lines: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the ``PERCENTILES`` of line amounts per warehouse and year.

    Each estimate is an amount from the input, with a relative rank error of at most 1 / ``accuracy``.
    """
    group_keys = ["warehouse_id", "year"]
    percentile_columns = [f"p{percentile}" for percentile in PERCENTILES]
    lines = sale_lines.select(
        "warehouse_id", year("sold_at").alias("year"), "amount"
    ).dropna()
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    estimates = materialize(
        lines.groupBy(*group_keys).agg(
            count("*").alias("line_count"),
            *(
                quantiles[index].cast(MONEY).alias(name)
                for index, name in enumerate(percentile_columns)
            ),
        )
    )
    may_be_rounded = greatest(*map(F.abs, percentile_columns)) >= _LARGEST_EXACT_AMOUNT
    if estimates.filter(may_be_rounded).isEmpty():
        return estimates
    nearest_amounts = [
        min_by("amount", struct(F.abs(col("amount") - col(name)), "amount")).alias(name)
        for name in percentile_columns
    ]
    affected_lines = lines.join(
        broadcast_if_small(estimates.filter(may_be_rounded)), group_keys
    )
    corrected = affected_lines.groupBy(*group_keys, "line_count").agg(*nearest_amounts)
    return estimates.filter(~may_be_rounded).unionByName(corrected)


def approx_best_sellers(sale_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the products with at least ``min_share`` of a warehouse's lines, with estimated counts.

    The frequent-items sketch is sized for an error below 10% of ``min_share``. A threshold of 80%
    of ``min_share`` therefore gives no false negatives, and false positives only near the cutoff.
    """
    threshold = 0.8 * min_share
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(int(2 / min_share)),
        lit(int(40 / min_share)),
    )
    return (
        sale_lines.dropna(subset=["warehouse_id", "product_id"])
        .groupBy("warehouse_id")
        .agg(count("*").alias("warehouse_lines"), top_products.alias("leaders"))
        .select(
            "warehouse_id",
            "warehouse_lines",
            inline("leaders").alias("product_id", "line_estimate"),
        )
        .filter(col("line_estimate") >= col("warehouse_lines") * threshold)
        .select("warehouse_id", "product_id", "warehouse_lines", "line_estimate")
    )
