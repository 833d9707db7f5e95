"""Replenishment analysis: days of cover, rebalancing transfers and minimum stock levels.

``sold_lines`` is always the result of ``sales.get_sold_lines``. Only positive quantities count as
demand.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.functions.calendar import during, weeks_since
from tallyhouse.operators.catalog import is_active
from tallyhouse.operators.ledger import STOCK_KEY
from tallyhouse.operators.ordered import (
    first_after,
    last_before,
    with_running_measures,
    sum_before,
)
from tallyhouse.sources.scratch import materialize

DEMAND_DAYS = 90


def compute_days_of_cover(
    inventory: DataFrame, sold_lines: DataFrame, today: date, days: int = DEMAND_DAYS
) -> DataFrame:
    """Compute days of cover per inventory row from its sales rate in the ``days`` before today."""
    is_recent = during("sold_at", today - timedelta(days=days), today)
    demand = (
        sold_lines.filter("quantity > 0")
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units_sold"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    on_hand = when(col("stock") < 0, 0).otherwise(col("stock")).cast("double")
    return inventory.join(demand, STOCK_KEY, "left").select(
        *STOCK_KEY,
        "stock",
        zeroifnull("units_sold").alias("units_sold"),
        (on_hand * days / col("units_sold")).alias("cover_days"),
        "last_sold_at",
    )


def suggest_rebalance_transfers(
    inventory: DataFrame, sold_lines: DataFrame, today: date, days: int = DEMAND_DAYS
) -> DataFrame:
    """Suggest transfers from warehouses with stock above their recent demand to those below it.

    The largest surplus is allocated to the largest deficit first. Each product's cumulative
    surpluses and deficits are merged into one sorted list of boundaries, and each interval between
    consecutive boundaries is one transfer. This takes two ordered passes and avoids a cross join
    of source and destination warehouses.
    """
    recent_lines = sold_lines.filter(
        during("sold_at", today - timedelta(days=days), today)
    )
    balance = col("stock") - col("units_sold")
    imbalances = materialize(
        compute_days_of_cover(inventory.filter("stock >= 0"), recent_lines, today, days)
        .filter(balance != 0)
        .select(*STOCK_KEY, (balance > 0).alias("gives"), F.abs(balance).alias("units"))
    )
    units = col("units")
    is_source = col("gives")
    warehouse = col("warehouse_id")
    boundaries = with_running_measures(
        imbalances,
        ["product_id", "gives"],
        [-units, warehouse],
        start=sum_before(units),
    ).withColumn("mark", col("start") + units)
    intervals = with_running_measures(
        boundaries,
        ["product_id"],
        ["mark", "gives"],
        previous_mark=last_before(col("mark")),
        next_donor=first_after(when(is_source, warehouse)),
        next_receiver=first_after(when(~is_source, warehouse)),
    )
    return (
        intervals.select(
            "product_id",
            when(is_source, warehouse)
            .otherwise(col("next_donor"))
            .alias("warehouse_id"),
            when(~is_source, warehouse)
            .otherwise(col("next_receiver"))
            .alias("to_warehouse_id"),
            (col("mark") - zeroifnull("previous_mark")).alias("quantity"),
        )
        .filter("quantity > 0")
        .dropna()
    )


def suggest_min_stock(
    products: DataFrame,
    sold_lines: DataFrame,
    today: date,
    weeks: int = 52,
    percentile: int = 95,
) -> DataFrame:
    """Compare each active product's minimum stock with a percentile of its weekly demand.

    Uses the most recent complete weeks, Monday to Sunday. A week without sales counts as 0.
    """
    end = today - timedelta(days=today.weekday())
    start = end - timedelta(weeks=weeks)
    percentile_index = weeks - math.ceil(weeks * percentile / 100)
    weekly_demand = (
        sold_lines.filter((col("quantity") > 0) & during("sold_at", start, end))
        .groupBy("product_id", weeks_since("sold_at", start))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(sort_array(collect_list("units"), asc=False).alias("sums"))
    )
    suggested_min = zeroifnull(get("sums", percentile_index))
    return (
        products.filter(is_active())
        .join(weekly_demand, "product_id", "left")
        .select(
            "product_id",
            "min_stock",
            zeroifnull(array_size("sums")).alias("weeks_sold"),
            zeroifnull(get("sums", 0)).alias("peak_week"),
            suggested_min.alias("suggested_min"),
            coalesce(col("min_stock") < suggested_min, lit(True)).alias("too_low"),
        )
    )
