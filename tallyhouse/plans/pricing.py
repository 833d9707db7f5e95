"""Plans for price lists, repricing and price history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import PriceRuleViolationError
from tallyhouse.jobs import pricing as job
from tallyhouse.operators import catalog, pricing
from tallyhouse.plans.common import EXTRACTED_AT, create_seeded_store, stored
from tallyhouse.sources.schemas import AMOUNT
from tallyhouse.sources.tables import open_table, read_tables

STATIONERY_CATEGORY_ID = 3
PRICE_CHANGE_PERCENTS = ("4", "-15", "-5", "2.5")

log = logging.getLogger(__name__)


def price_list(
    spark: SparkSession, data_dir: str, category_id: int = STATIONERY_CATEGORY_ID
) -> DataFrame:
    """Return the purchase and sale prices for one category."""
    return catalog.get_price_list(open_table(spark, data_dir, "products"), category_id)


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending product updates that pass the price rule and return every update's verdict."""
    store = create_seeded_store(spark, data_dir, "products")
    return job.update_products(store, open_table(spark, data_dir, "product_updates"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the sale price history built from the extract and pending updates."""
    history = pricing.price_history(
        *read_tables(spark, data_dir, "products", "product_updates")
    )
    return stored(history, "price_history")


def reprice_category(
    spark: SparkSession,
    data_dir: str,
    category_id: int = STATIONERY_CATEGORY_ID,
    percent: pricing.Percent = 10,
) -> DataFrame:
    """Reprice one category and return each product's old, proposed and final stored price."""
    store = create_seeded_store(spark, data_dir, "products")
    proposals = pricing.propose_prices(
        store.read("products"), category_id, percent
    ).select(
        "product_id",
        col("sale_price").alias("old_price"),
        col("proposed_price").cast(AMOUNT),
        "offends",
    )
    try:
        job.reprice_category(store, category_id, percent)
    except PriceRuleViolationError as exc:
        log.warning("prices stay as they are after error %s: %s", exc.code, exc)
    return proposals.join(
        store.read("products").select("product_id", "sale_price"), "product_id"
    )


def reprice_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a season's price changes to all categories and return active products' final prices."""
    store = create_seeded_store(spark, data_dir, "products", "categories")
    repriced = job.reprice_all_categories(store, PRICE_CHANGE_PERCENTS)
    return repriced.select(
        "product_id", "category_id", "old_price", "sale_price", "outcomes"
    )


def markdown_stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one markdown pass and return each stale product's price cuts and final price."""
    store = create_seeded_store(spark, data_dir, "products", "inventory")
    return job.mark_down_stale_products(store, EXTRACTED_AT)


def markdown_until_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stale product's final clearance price after repeated markdowns."""
    tables = read_tables(spark, data_dir, "products", "inventory")
    return pricing.compute_clearance_prices(*tables, EXTRACTED_AT)
