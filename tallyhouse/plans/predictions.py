"""Plans that train models on the extract and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    cancellation,
    categories,
    demand,
    recommendations,
    segments,
)
from tallyhouse.operators.events import parse_log, extract_stock_updates
from tallyhouse.plans.common import (
    LAST_MONTH_START,
    TODAY,
    YEAR_START,
    load_sold_lines_and_tables,
)
from tallyhouse.sources.tables import open_table, read_tables


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly demand forecast as of the start of last month, with actual sales."""
    return demand.forecast_demand(
        *load_sold_lines_and_tables(spark, data_dir), LAST_MONTH_START
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return demand.estimate_price_elasticity(
        *load_sold_lines_and_tables(spark, data_dir, "products")
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation risk for this year's sales with a model trained on earlier sales."""
    return cancellation.predict_cancellation_risk(
        open_table(spark, data_dir, "sale_headers"), YEAR_START
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        open_table(spark, data_dir, "sale_headers"), TODAY
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return categories.suggest_categories(
        *read_tables(spark, data_dir, "products", "categories")
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each customer who appears on any sale."""
    tables = load_sold_lines_and_tables(
        spark, data_dir, "products", "inventory", "sale_headers"
    )
    return recommendations.recommend_products(*tables)


def unusual_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged stock updates and return them, most anomalous first."""
    events = parse_log(open_table(spark, data_dir, "event_log"))
    return anomalies.score_stock_anomalies(extract_stock_updates(events))
