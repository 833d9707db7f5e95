"""Stock history from the ledger: stock cards, lost sales, stockouts, daily value and alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import extended_price, total
from tallyhouse.operators.catalog import is_active
from tallyhouse.operators.ledger import STOCK_KEY, is_accepted, explode_legs
from tallyhouse.operators.movements import TIME_ORDER, filter_by_kind
from tallyhouse.operators.ordered import (
    first_after,
    position,
    with_running_measures,
    sum_before,
)
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.operators.stock import with_total_stock
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import ADJUST, CANCEL, PURCHASE, SALE, SHORT, TRANSFER


def _stock_delta() -> Column:
    return zeroifnull("stock_after") - zeroifnull("stock_before")


def build_stock_card(ledger: DataFrame, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Summarize opening stock, units by movement kind and closing stock per product and warehouse.

    Only inventory rows with accepted movements are included. ``corrected`` is the net adjustment
    from stock counts. A row created by a movement has an opening stock of 0. The figures
    reconcile, except for rows with unknown stock, whose opening stock is null.
    """

    def sum_units(kind: str, leg_filter: Column | None = None) -> Column:
        condition = (
            col("kind") == kind
            if leg_filter is None
            else (col("kind") == kind) & leg_filter
        )
        return total(when(condition, col("quantity")))

    sort_key = struct(*order, "leg")
    is_known = isnotnull("stock_after") & (col("kind") != ADJUST)
    stock_before = coalesce("stock_before", when(is_known, 0))
    adjustment = when(col("kind") == ADJUST, col("stock_after") - col("stock_before"))
    return (
        explode_legs(ledger.filter(is_accepted()))
        .groupBy(*STOCK_KEY)
        .agg(
            min_by(stock_before, sort_key).alias("opening_stock"),
            sum_units(PURCHASE).alias("purchased"),
            sum_units(CANCEL).alias("returned"),
            sum_units(TRANSFER, col("leg") == 2).alias("received"),
            sum_units(TRANSFER, col("leg") == 1).alias("sent"),
            sum_units(SALE).alias("sold"),
            total(adjustment).alias("corrected"),
            max_by("stock_after", sort_key).alias("closing_stock"),
        )
    )


def compute_lost_sales(ledger: DataFrame) -> DataFrame:
    """Aggregate sales rejected for insufficient stock and count those fulfillable elsewhere.

    The ledger must include ``unit_price`` and come from a replay with ``compare_warehouses=True``.
    """
    rejected_sales = filter_by_kind(ledger, SALE).filter(col("verdict") == SHORT)
    return rejected_sales.groupBy(*STOCK_KEY).agg(
        count("*").alias("refused_requests"),
        F.sum("quantity").alias("refused_units"),
        total(extended_price()).alias("lost_revenue"),
        count_if(col("best_stock") >= col("quantity")).alias("servable_elsewhere"),
    )


def find_stockout_periods(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each continuous period with stock at or below 0, per product and warehouse.

    ``started_at`` is null for a stockout in the opening inventory, ``ended_at`` for an ongoing one.
    """

    def is_out_of_stock(stock_col: str) -> Column:
        return coalesce(col(stock_col) <= 0, lit(False))

    is_self_transfer = (col("kind") == TRANSFER) & (
        col("warehouse_id") == col("to_warehouse_id")
    )
    transitions = materialize(
        explode_legs(ledger.filter(is_accepted() & ~is_self_transfer))
        .filter(is_out_of_stock("stock_before") != is_out_of_stock("stock_after"))
        .select(*STOCK_KEY, *TIME_ORDER, is_out_of_stock("stock_after").alias("starts"))
        .unionByName(
            inventory.filter(is_out_of_stock("stock")).select(
                *STOCK_KEY, lit(True).alias("starts")
            ),
            allowMissingColumns=True,
        )
    )
    # Each key's transitions alternate between stockout start and end, beginning with a start.
    numbered_transitions = with_running_measures(
        transitions,
        STOCK_KEY,
        TIME_ORDER,
        turn=position(),
        ended_at=first_after(col("ts")),
    )
    return numbered_transitions.filter("starts").select(
        *STOCK_KEY,
        expr("(turn + 1) div 2").alias("period"),
        col("ts").alias("started_at"),
        "ended_at",
    )


def compute_daily_stock_value(
    products: DataFrame, inventory: DataFrame, ledger: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each warehouse's daily closing units and value over the requests' date range."""
    first_day, last_day = requests.agg(
        to_date(F.min("ts")), to_date(F.max("ts"))
    ).first()
    start = lit(first_day).cast("date")
    end = lit(last_day).cast("date")
    daily_deltas = (
        explode_legs(ledger.filter(is_accepted()))
        .select(
            *STOCK_KEY, to_date("ts").alias("stock_date"), _stock_delta().alias("units")
        )
        .union(inventory.select(*STOCK_KEY, start, "stock"))
        .join(products.select("product_id", "purchase_price"), "product_id", "left")
        .groupBy("warehouse_id", "stock_date")
        .agg(
            total("units").alias("units"),
            total(col("units") * col("purchase_price")).alias("stock_value"),
        )
    )
    # The aggregation leaves at most one row per warehouse and day. Forward-fill each balance
    # until the next change, and zero-fill any days before the first.
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("stock_date")
    daily_balances = daily_deltas.select(
        "warehouse_id",
        col("stock_date").alias("changed_on"),
        when(row_number().over(warehouse_window) == 1, start)
        .otherwise(col("stock_date"))
        .alias("since"),
        coalesce(date_sub(lead("stock_date").over(warehouse_window), 1), end).alias(
            "until"
        ),
        F.sum("units").over(warehouse_window).alias("units"),
        F.sum("stock_value").over(warehouse_window).alias("stock_value"),
    ).withColumn("stock_date", explode(sequence("since", "until")))
    has_balance = col("stock_date") >= col("changed_on")
    return daily_balances.select(
        "warehouse_id",
        "stock_date",
        *(
            when(has_balance, col(name)).otherwise(0).alias(name)
            for name in ("units", "stock_value")
        ),
    )


def find_min_stock_crossings(
    products: DataFrame,
    inventory: DataFrame,
    ledger: DataFrame,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return requests that take an active product's total stock from above to at most min_stock."""
    request_deltas = materialize(
        explode_legs(ledger.filter(is_accepted()))
        .groupBy("product_id", "seq", "ts")
        .agg(F.sum(_stock_delta()).alias("gained"))
        .filter("gained != 0")
    )
    request_order = [column for column in order if column != "line_id"]
    active_products = with_total_stock(
        products.filter(is_active()).select("product_id", "min_stock"), inventory
    )
    total_before = col("total_stock") + col("earlier")
    total_after = total_before + col("gained")
    return (
        with_running_measures(
            request_deltas,
            ["product_id"],
            request_order,
            earlier=sum_before(col("gained")),
        )
        .join(prepare_for_skew_join(active_products), "product_id")
        .filter((total_before > col("min_stock")) & (total_after <= col("min_stock")))
        .select(
            "seq", "product_id", "ts", total_after.alias("total_stock"), "min_stock"
        )
    )
