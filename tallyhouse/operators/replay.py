"""Apply movements to the inventory in order, rejecting those with insufficient stock.

A rejected movement consumes no stock: from 10 units, sales of 8, 5 and 2 give OK, SHORT, OK. Each
verdict therefore depends on all earlier ones for the product, across warehouses, so products are
the unit of parallelism. A skewed product's history is split into slices, which run in parallel
once ``compute_slice_openings`` has determined their opening stock.

Only this dependency needs a row-by-row pass. Window functions are used where no shortage can occur.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_sum,
    when,
)

from tallyhouse.operators.ledger import STOCK_KEY
from tallyhouse.operators.movements import (
    MOVEMENT_COLUMNS,
    TIME_ORDER,
    invalid_reason,
    filter_by_kind,
)
from tallyhouse.operators.openings import (
    HISTORY_KEY,
    LANE,
    STOCK_ROW_KEY,
    judge,
    compute_slice_openings,
    explode_affected_warehouses,
)
from tallyhouse.operators.ordered import last_before, with_running_measures, sum_before
from tallyhouse.operators.skew import SLICE, find_slicing, prepare_for_skew_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import INVALID, NO_ROW, OK, SALE


def replay(
    inventory: DataFrame,
    movements: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    compare_warehouses: bool = False,
    lane: Column | None = None,
) -> DataFrame:
    """Apply the deduplicated movements to ``inventory`` in ``order`` and return the ledger.

    A purchase adds stock and a transfer moves it; both create the target row if it is missing. A
    sale or transfer is SHORT if stock is insufficient or the row is missing. A stock count or return
    is NO_ROW if the row is missing. Null stock rejects nothing and stays null until a stock count.

    With ``compare_warehouses``, SHORT rows also include ``best_stock``, the product's highest stock
    in any single warehouse at that time. ``lane`` is a numeric partition key that may differ only
    between movements that share no stock row; a product's lanes are replayed independently.
    """
    valid = movements.filter(invalid_reason().isNull())
    valid = valid.withColumn(LANE, (lit(0) if lane is None else lane).cast("long"))
    stock_keys = valid.select(
        HISTORY_KEY
        if compare_warehouses
        else [*HISTORY_KEY, explode_affected_warehouses()]
    )
    stock = inventory.join(stock_keys.distinct(), stock_keys.drop(LANE).columns).select(
        *STOCK_ROW_KEY, "stock"
    )

    null_slice = lit(None).cast("int")
    openings = stock.withColumn(SLICE, null_slice)
    sliced = valid.distinct().withColumn(SLICE, null_slice)
    if slicing := find_slicing(valid, HISTORY_KEY, order):
        skewed = materialize(slicing.label(valid.filter(slicing.applies).distinct()))
        slice_openings = compute_slice_openings(
            stock.filter(slicing.applies),
            skewed.select(
                *dict.fromkeys([*MOVEMENT_COLUMNS, "line_id", *order]), LANE, SLICE
            ),
            order,
            compare_warehouses,
        )
        sliced = sliced.filter(~slicing.applies).unionByName(skewed)
        openings = openings.filter(~slicing.applies).unionByName(slice_openings)
    ledger = judge(openings, sliced, order, compare_warehouses).drop(LANE, SLICE)
    return _union_invalid_movements(
        ledger if compare_warehouses else ledger.drop("best_stock"), movements
    )


def replay_sales(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Replay sales only, partitioning by stock row since a sale affects a single warehouse."""
    ledger, remaining = replay_covered_sales(inventory, sales)
    return ledger.unionByName(replay(inventory, remaining, lane=col("warehouse_id")))


def replay_covered_sales(
    inventory: DataFrame, movements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger of sales and returns that cannot be rejected, and the remaining movements.

    A valid movement cannot be rejected if its stock is null or covers the row's total sales demand.
    """
    is_valid = invalid_reason().isNull()
    quantity = col("quantity")
    demand = (
        filter_by_kind(movements.filter(is_valid), SALE)
        .groupBy(*STOCK_KEY)
        .agg(try_sum(quantity).alias("demand"))
    )
    sufficient_stock = inventory.join(demand, STOCK_KEY).filter(
        "stock IS NULL OR stock >= demand"
    )
    stock_lookup = prepare_for_skew_join(
        sufficient_stock.select(*STOCK_KEY, struct("stock").alias("cover"))
    )
    joined = materialize(movements.distinct().join(stock_lookup, STOCK_KEY, "left"))

    is_covered = is_valid & isnotnull("cover")
    delta = when(col("kind") == SALE, -quantity).otherwise(quantity)
    running_totals = with_running_measures(
        joined.filter(is_covered), STOCK_KEY, TIME_ORDER, changed=sum_before(delta)
    )
    balance = col("cover.stock") + col("changed")
    ledger = running_totals.select(
        *movements.columns, *_build_outcome_columns(lit(True), balance, balance + delta)
    )
    return ledger, joined.filter(~is_covered).select(*movements.columns)


def replay_additions(
    inventory: DataFrame, movements: DataFrame, create_rows: bool
) -> DataFrame:
    """Replay purchases only (``create_rows=True``) or returned lines only (``create_rows=False``)."""
    valid = materialize(movements.filter(invalid_reason().isNull()).distinct())
    running_totals = with_running_measures(
        valid, STOCK_KEY, TIME_ORDER, added=sum_before(col("quantity"))
    )
    is_new = isnull("listed")
    balance = when(is_new, 0).otherwise(col("listed.stock")) + col("added")
    stock_before = when(~is_new | (col("added") > 0), balance)
    outcome = _build_outcome_columns(
        ~is_new | lit(create_rows), stock_before, balance + col("quantity")
    )
    return _union_invalid_movements(
        _join_inventory(running_totals, inventory).select(*movements.columns, *outcome),
        movements,
    )


def replay_counts(inventory: DataFrame, counts: DataFrame) -> DataFrame:
    """Replay stock counts only, using each count as the opening stock for the next."""
    valid = materialize(counts.filter(invalid_reason().isNull()).distinct())
    with_previous = with_running_measures(
        valid, STOCK_KEY, TIME_ORDER, counted=last_before(col("quantity"))
    )
    stock_before = coalesce("counted", "listed.stock")
    outcome = _build_outcome_columns(isnotnull("listed"), stock_before, col("quantity"))
    return _union_invalid_movements(
        _join_inventory(with_previous, inventory).select(*counts.columns, *outcome),
        counts,
    )


def _join_inventory(movements: DataFrame, inventory: DataFrame) -> DataFrame:
    stock = inventory.select(*STOCK_KEY, struct("stock").alias("listed"))
    return movements.join(stock, STOCK_KEY, "left")


def _build_outcome_columns(
    has_row: Column, stock_before: Column, stock_after: Column
) -> list[Column]:
    return [
        when(has_row, OK).otherwise(NO_ROW).alias("verdict"),
        when(has_row, stock_before).alias("stock_before"),
        when(has_row, stock_after).alias("stock_after"),
        lit(None).cast("long").alias("destination_before"),
        lit(None).cast("long").alias("destination_after"),
    ]


def _union_invalid_movements(ledger: DataFrame, movements: DataFrame) -> DataFrame:
    invalid = movements.filter(invalid_reason().isNotNull()).distinct()
    return ledger.unionByName(
        invalid.withColumn("verdict", lit(INVALID)), allowMissingColumns=True
    )
