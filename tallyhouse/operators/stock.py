"""Stock levels, inventory valuation, and detection of low or stale stock."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    grouping_id,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.catalog import is_active, with_category_name
from tallyhouse.vocabulary import ALERT_MESSAGE_TEMPLATE, CRITICAL, NORMAL, OUT_OF_STOCK

IDLE_DAYS = 180


def with_total_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each product's ``total_stock`` across all warehouses, or 0 if it has no inventory rows."""
    totals = inventory.groupBy("product_id").agg(F.sum("stock").alias("total_stock"))
    return products.join(totals, "product_id", "left").fillna({"total_stock": 0})


def compute_stock_totals(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute total stock per product, excluding inventory rows for unknown products."""
    return with_total_stock(products.select("product_id"), inventory)


def stock_status(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify each product as out of stock (exactly 0), critical (at or below minimum) or normal."""
    stock = col("total_stock")
    status = (
        when(stock == 0, OUT_OF_STOCK)
        .when(stock <= col("min_stock"), CRITICAL)
        .otherwise(NORMAL)
    )
    return (
        with_total_stock(products, inventory)
        .select("product_id", "name", "total_stock", status.alias("stock_status"))
        .orderBy("product_id")
    )


def find_low_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return active products at or below their minimum stock, excluding those with no minimum."""
    totals = with_total_stock(products.filter(is_active()), inventory)
    return totals.filter(col("total_stock") <= col("min_stock"))


def low_stock_alerts(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return low-stock products with the alert message sent to buyers."""
    message = format_string(
        ALERT_MESSAGE_TEMPLATE, coalesce("name", lit("")), "total_stock", "min_stock"
    )
    return find_low_stock(products, inventory).select(
        "product_id", "name", "total_stock", "min_stock", message.alias("message")
    )


def is_stale(as_of: datetime, days: int = IDLE_DAYS) -> Column:
    """Check if a row was last updated over ``days`` before ``as_of``, at microsecond precision."""
    return col("updated_at") < timestamp_ntz_literal(as_of - timedelta(days=days))


def find_stale_inventory(
    inventory: DataFrame, as_of: datetime, days: int = IDLE_DAYS
) -> DataFrame:
    """Return stale inventory rows with the date each was last updated."""
    return inventory.filter(is_stale(as_of, days)).select(
        "product_id", "warehouse_id", "stock", to_date("updated_at").alias("idle_since")
    )


def inventory_value(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row with the total stock value of known products at current purchase prices."""
    value = total(col("total_stock") * col("purchase_price"))
    return with_total_stock(products, inventory).agg(value.alias("inventory_value"))


def build_inventory_value_rollup(
    products: DataFrame,
    categories: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    days: int = IDLE_DAYS,
) -> DataFrame:
    """Sum units, value and stale value by warehouse and category, with subtotals and a total."""
    value = col("stock") * col("purchase_price")
    base_totals = (
        inventory.join(with_category_name(products, categories), "product_id")
        .groupBy("warehouse_id", "category")
        .agg(
            count("*").alias("stock_rows"),
            F.sum("stock").alias("units"),
            F.sum(value).alias("stock_value"),
            F.sum(when(is_stale(as_of, days), value)).alias("stale_value"),
        )
    )
    # A cube over empty input has no grand total, so add a placeholder row and filter it out later.
    placeholder = inventory.sparkSession.range(1).select(
        lit(0).cast("long").alias("stock_rows")
    )
    level = lit(["BOTH", "WAREHOUSE", "CATEGORY", "TOTAL"])[grouping_id().cast("int")]
    return (
        base_totals.unionByName(placeholder, allowMissingColumns=True)
        .cube("warehouse_id", "category")
        .agg(
            level.alias("level"),
            *(total(name).alias(name) for name in base_totals.columns[2:])
        )
        .filter("stock_rows > 0 OR level = 'TOTAL'")
        .select("level", *base_totals.columns)
    )


def get_stock_by_warehouse(
    inventory: DataFrame,
    products: DataFrame | Sequence[int],
    warehouse_ids: Sequence[int],
) -> DataFrame:
    """Return stock by warehouse for ``products``, given as IDs or a DataFrame with product_id."""
    rows = inventory.filter(col("warehouse_id").isin(list(warehouse_ids)))
    if isinstance(products, DataFrame):
        rows = rows.join(
            products.select("product_id").distinct(), "product_id", "left_semi"
        )
    else:
        rows = rows.filter(col("product_id").isin(list(products)))
    return rows.select("product_id", "warehouse_id", "stock").orderBy(
        "warehouse_id", "product_id"
    )
