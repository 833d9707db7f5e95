"""Plans for sales analytics on the extract."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, estimates, sales
from tallyhouse.operators.catalog import with_product_category
from tallyhouse.operators.purchasing import get_deliveries
from tallyhouse.plans.common import load_sold_lines_and_tables
from tallyhouse.sources.tables import read_tables


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category sales, customers, units and revenue by month, quarter, year and overall."""
    tables = load_sold_lines_and_tables(spark, data_dir, "products", "categories")
    return sales.build_sales_rollup(with_product_category(*tables))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of monthly revenue per category."""
    tables = load_sold_lines_and_tables(spark, data_dir, "products", "categories")
    return sales.compute_sales_growth(with_product_category(*tables))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return sales.get_top_products_by_month(
        *load_sold_lines_and_tables(spark, data_dir, "products", "categories")
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) or C (the rest)."""
    return sales.assign_abc_classes(
        *load_sold_lines_and_tables(spark, data_dir, "products", "inventory")
    )


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross margin per product from the purchase prices paid."""
    sold_lines, products, *purchase_tables = load_sold_lines_and_tables(
        spark, data_dir, "products", "purchases", "purchase_lines"
    )
    return sales.compute_gross_margin(
        sold_lines, get_deliveries(*purchase_tables), products
    )


def double_entered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are likely duplicates."""
    return sales.find_duplicate_sales(
        *read_tables(spark, data_dir, "sale_headers", "sale_details")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three products sold together."""
    return baskets.find_frequent_itemsets(*load_sold_lines_and_tables(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per category by month, year and overall."""
    tables = load_sold_lines_and_tables(spark, data_dir, "products", "categories")
    return estimates.approx_distinct_customers(with_product_category(*tables))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of sale line amounts per warehouse and year."""
    return estimates.approx_amount_quantiles(
        *load_sold_lines_and_tables(spark, data_dir)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of each warehouse's picked lines."""
    return estimates.approx_best_sellers(*load_sold_lines_and_tables(spark, data_dir))
