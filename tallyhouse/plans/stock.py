"""Plans for stock levels, valuation and replenishment as of the extract."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import sql
from tallyhouse.operators import purchasing, replenishment, stock
from tallyhouse.operators.movements import filter_by_kind
from tallyhouse.plans.common import EXTRACTED_AT, TODAY, load_sold_lines_and_tables
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.vocabulary import TRANSFER

MAIN_WAREHOUSES = (1, 2)


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's total stock across all warehouses."""
    return stock.compute_stock_totals(
        *read_tables(spark, data_dir, "products", "inventory")
    )


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as out of stock, critical or normal."""
    return stock.stock_status(*read_tables(spark, data_dir, "products", "inventory"))


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each active product at or below its minimum stock."""
    return stock.low_stock_alerts(
        *read_tables(spark, data_dir, "products", "inventory")
    )


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total inventory value at current purchase prices."""
    return stock.inventory_value(*read_tables(spark, data_dir, "products", "inventory"))


def inventory_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and stale inventory value by warehouse and category, with subtotals."""
    tables = read_tables(spark, data_dir, "products", "categories", "inventory")
    return stock.build_inventory_value_rollup(*tables, EXTRACTED_AT)


def stale_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory rows with no movement for over 180 days as of the extract."""
    return stock.find_stale_inventory(
        open_table(spark, data_dir, "inventory"), EXTRACTED_AT
    )


def stock_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock in the main warehouses for products with a transfer request."""
    inventory, requests = read_tables(spark, data_dir, "inventory", "stock_requests")
    return stock.get_stock_by_warehouse(
        inventory, filter_by_kind(requests, TRANSFER), MAIN_WAREHOUSES
    )


def register_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three stock SQL functions and call them for each id in products or inventory."""
    sql.register_sql_functions(*read_tables(spark, data_dir, "products", "inventory"))
    return spark.sql("""
        SELECT product_id,
               stock_total(product_id) AS stock_total,
               stock_status(product_id) AS stock_status,
               inventory_value() AS inventory_value
        FROM (SELECT product_id FROM products UNION SELECT product_id FROM inventory)
    """)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products to reorder, each with its most recent supplier."""
    products, inventory, *purchase_tables = read_tables(
        spark, data_dir, "products", "inventory", "purchases", "purchase_lines"
    )
    return purchasing.build_reorder_list(
        products, inventory, purchasing.get_deliveries(*purchase_tables)
    )


def fifo_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each product's stock at FIFO cost and at its current purchase price."""
    products, inventory, *purchase_tables = read_tables(
        spark, data_dir, "products", "inventory", "purchases", "purchase_lines"
    )
    return purchasing.compute_fifo_inventory_value(
        products, inventory, purchasing.get_deliveries(*purchase_tables)
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover for each inventory row from the last 90 days of sales."""
    sold_lines, inventory = load_sold_lines_and_tables(spark, data_dir, "inventory")
    return replenishment.compute_days_of_cover(inventory, sold_lines, TODAY)


def rebalance_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest transfers that bring each warehouse's stock closer to its last 90 days of sales."""
    sold_lines, inventory = load_sold_lines_and_tables(spark, data_dir, "inventory")
    return replenishment.suggest_rebalance_transfers(inventory, sold_lines, TODAY)


def suggest_min_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a minimum stock for each active product from the past year's high-demand weeks."""
    sold_lines, products = load_sold_lines_and_tables(spark, data_dir, "products")
    return replenishment.suggest_min_stock(products, sold_lines, TODAY)
