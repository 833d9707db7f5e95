"""Purchase totals, supplier spend, reorder lists and inventory valuation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    to_date,
    trunc,
    zeroifnull,
)

from tallyhouse.functions.money import extended_price, line_amount, total
from tallyhouse.operators.merge import get_latest_per_key
from tallyhouse.operators.ordered import with_running_measures, sum_after
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.operators.stock import find_low_stock, with_total_stock
from tallyhouse.sources.schemas import MONEY
from tallyhouse.sources.scratch import materialize

DELIVERY_ORDER = ("purchased_at", "line_id")


def purchase_totals(lines: DataFrame) -> DataFrame:
    """Return the line count and the sum of non-null subtotals for each purchase.

    Supports both batch and streaming DataFrames.
    """
    return lines.groupBy("purchase_id").agg(
        count("*").alias("line_count"), total("subtotal").cast(MONEY).alias("total")
    )


def recompute_purchase_totals(
    purchases: DataFrame, lines: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Recompute totals from all lines for purchases with a changed line, flagged as ``touched``.

    Other purchases keep their total even if it is incorrect. ``old_total`` holds the previous value.
    """
    changed_ids = changed_lines.select(
        "purchase_id", lit(True).alias("touched")
    ).distinct()
    affected_lines = prepare_for_skew_join(
        lines.join(prepare_for_skew_join(changed_ids), "purchase_id", "left_semi")
    )
    totals = changed_ids.join(
        purchase_totals(affected_lines), "purchase_id", "left"
    ).select(*changed_ids.columns, zeroifnull("total").alias("total"))
    is_affected = isnotnull("touched")
    return (
        purchases.withColumnRenamed("total", "old_total")
        .join(totals, "purchase_id", "left")
        .withColumns({"touched": is_affected, "total": coalesce("total", "old_total")})
        .select(*purchases.columns, "touched", "old_total")
    )


def get_deliveries(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Return dated purchase lines with a product and positive quantity, adding supplier and time."""
    dated_purchases = purchases.filter(isnotnull("purchased_at"))
    return (
        lines.filter("quantity > 0 AND product_id IS NOT NULL")
        .join(dated_purchases, "purchase_id")
        .select("product_id", *DELIVERY_ORDER, "supplier_id", "quantity", "unit_price")
    )


def compute_supplier_spend(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each supplier's quarterly spend and the amount paid above the quarter's best prices.

    Only priced deliveries with a supplier and timestamp are included. Lines are pre-aggregated by
    supplier, quarter and product before being joined to the lowest price across all suppliers.
    """
    supplier_keys = ["supplier_id", "quarter_start"]
    product_keys = ["product_id", "quarter_start"]
    quarter = trunc(to_date("purchased_at"), "quarter").alias("quarter_start")
    valid_purchases = purchases.select("purchase_id", "supplier_id", quarter).dropna()
    priced_lines = lines.filter(
        "product_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
    )
    product_spend = materialize(
        priced_lines.join(valid_purchases, "purchase_id")
        .groupBy(*supplier_keys, "product_id")
        .agg(
            F.sum(col("quantity").cast("decimal(19,0)")).alias("units"),
            F.sum(extended_price()).alias("charged"),
            F.sum(line_amount()).alias("spend"),
            F.min("unit_price").alias("lowest"),
        )
    )
    best_prices = product_spend.groupBy(*product_keys).agg(
        F.min("lowest").alias("best")
    )
    excess_spend = col("charged") - col("units") * col("best")
    supplier_spend = (
        product_spend.join(prepare_for_skew_join(best_prices), product_keys)
        .groupBy(*supplier_keys)
        .agg(
            count("*").alias("product_count"),
            F.sum("spend").cast(MONEY).alias("spend"),
            F.sum(excess_spend).cast(MONEY).alias("above_best"),
        )
    )
    invoices = valid_purchases.join(
        priced_lines.select("purchase_id").distinct(), "purchase_id", "left_semi"
    )
    purchase_counts = invoices.groupBy(*supplier_keys).agg(
        count("*").alias("purchase_count")
    )
    return purchase_counts.join(supplier_spend, supplier_keys)


def build_reorder_list(
    products: DataFrame, inventory: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return low-stock products with their shortfall and latest delivery's supplier and price."""
    shortfall = col("min_stock") - col("total_stock")
    return (
        find_low_stock(products, inventory)
        .join(
            get_latest_per_key(deliveries, ["product_id"], DELIVERY_ORDER),
            "product_id",
            "left",
        )
        .withColumn("shortfall", shortfall)
        .select(
            "product_id",
            "total_stock",
            "shortfall",
            "supplier_id",
            "purchased_at",
            "unit_price",
        )
    )


def compute_fifo_inventory_value(
    products: DataFrame, inventory: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Value inventory using FIFO, allocating on-hand stock to the most recent priced deliveries.

    On-hand stock is appended after each product's deliveries as a negative quantity. A reverse
    running sum then gives, for each delivery, the units not yet covered by newer deliveries.
    """
    in_stock = with_total_stock(products, inventory).filter("total_stock > 0")
    on_hand = in_stock.select(
        "product_id",
        (-col("total_stock")).alias("quantity"),
        lit(True).alias("is_last"),
    )
    priced_deliveries = deliveries.filter(isnotnull("unit_price")).drop("supplier_id")
    cost_layers = materialize(
        priced_deliveries.unionByName(on_hand, allowMissingColumns=True)
    )
    uncovered = sum_after(-col("quantity"))
    allocated_units = least("quantity", "uncovered")
    costs = (
        with_running_measures(
            cost_layers,
            ["product_id"],
            ["is_last", *DELIVERY_ORDER],
            uncovered=uncovered,
        )
        .filter("uncovered > 0")
        .groupBy("product_id")
        .agg(
            F.sum(allocated_units).alias("covered_units"),
            F.sum(allocated_units * col("unit_price")).alias("fifo_value"),
            F.min("purchased_at").alias("oldest_layer_at"),
        )
    )
    return in_stock.join(costs, "product_id", "left").select(
        "product_id",
        "total_stock",
        zeroifnull("covered_units").alias("covered_units"),
        zeroifnull("fifo_value").alias("fifo_value"),
        "oldest_layer_at",
        (col("total_stock") * col("purchase_price")).cast(MONEY).alias("current_value"),
    )
