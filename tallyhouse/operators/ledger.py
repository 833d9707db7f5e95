"""Derive the closing inventory, audit trail and rejected requests from a ledger.

A ledger has one row per movement, with its ``verdict`` and the ``stock_before`` and ``stock_after``
for the movement as a whole. An accepted transfer also has ``destination_before`` and
``destination_after`` for its credit leg.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.operators.keys import assign_keys
from tallyhouse.operators.movements import TIME_ORDER, invalid_reason
from tallyhouse.vocabulary import (
    ADJUST,
    CANCEL,
    NO_ROW,
    OK,
    SALE,
    SALE_INSUFFICIENT_STOCK_CODE,
    SHORT,
    STOCK_UPDATE,
    TRANSFER,
    TRANSFER_INSUFFICIENT_STOCK_CODE,
)

STOCK_KEY = ["product_id", "warehouse_id"]
LEDGER_REPORT_COLUMNS = (
    "seq",
    "line_id",
    *STOCK_KEY,
    "verdict",
    "stock_before",
    "stock_after",
)


def is_accepted() -> Column:
    """Return a predicate that matches accepted movements."""
    return col("verdict") == OK


def shortage_code() -> Column:
    """Return the error code of a sale or transfer rejected for insufficient stock, otherwise null."""
    code = when(col("kind") == SALE, SALE_INSUFFICIENT_STOCK_CODE).otherwise(
        TRANSFER_INSUFFICIENT_STOCK_CODE
    )
    return when(col("verdict") == SHORT, code)


def explode_legs(ledger: DataFrame) -> DataFrame:
    """Return one row per movement leg. An accepted transfer has a debit leg, then a credit leg.

    ``leg`` is the line id of a returned line, 2 for a transfer's credit and otherwise 1.
    """
    is_accepted_transfer = is_accepted() & (col("kind") == TRANSFER)
    is_self_transfer = is_accepted_transfer & (
        col("warehouse_id") == col("to_warehouse_id")
    )
    origin = struct(
        when(col("kind") == CANCEL, col("line_id")).otherwise(1).alias("leg"),
        "warehouse_id",
        "stock_before",
        when(is_self_transfer, col("destination_before"))
        .otherwise(col("stock_after"))
        .alias("stock_after"),
    )
    destination = struct(
        lit(2).cast("long").alias("leg"),
        col("to_warehouse_id").alias("warehouse_id"),
        col("destination_before").alias("stock_before"),
        col("destination_after").alias("stock_after"),
    )
    legs = when(is_accepted_transfer, array(origin, destination)).otherwise(
        array(origin)
    )
    leg_prefixes = ("warehouse_id", "to_warehouse_id", "stock_", "destination_")
    shared_columns = [
        column for column in ledger.columns if not column.startswith(leg_prefixes)
    ]
    return ledger.select(*shared_columns, inline(legs))


def compute_closing_stock(
    ledger: DataFrame, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the closing ``stock`` and last movement time of each stock row the ledger affects.

    An adjustment corrects the stock level without moving goods, so it does not set ``moved_at``.
    """
    sort_key = struct(*order, "leg")
    return (
        explode_legs(ledger.filter(is_accepted()))
        .groupBy(*STOCK_KEY)
        .agg(
            max_by("stock_after", sort_key).alias("stock"),
            max_by("ts", when(col("kind") != ADJUST, sort_key)).alias("moved_at"),
        )
    )


def get_changed_inventory(
    inventory: DataFrame, ledger: DataFrame, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the final state of the inventory rows that the ledger updated or created."""
    closing_stock = compute_closing_stock(ledger, order).join(
        inventory.drop("stock"), STOCK_KEY, "left"
    )
    updated = closing_stock.withColumn("updated_at", coalesce("moved_at", "updated_at"))
    return updated.select(*inventory.columns)


def compute_closing_inventory(
    inventory: DataFrame, ledger: DataFrame, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the full inventory after applying the ledger's movements."""
    changed = get_changed_inventory(inventory, ledger, order)
    return changed.unionByName(inventory.join(changed, STOCK_KEY, "left_anti"))


def _to_audit_rows(changes: DataFrame, *leading_columns: str) -> DataFrame:
    """Build audit rows for changes between non-null stock levels. Inserts are not audited."""
    return changes.filter(col("stock_before") != col("stock_after")).select(
        *leading_columns,
        *STOCK_KEY,
        lit(STOCK_UPDATE).alias("action"),
        "stock_before",
        "stock_after"
    )


def build_audit_trail(
    ledger: DataFrame, order: Sequence[str] = TIME_ORDER, above: int = 0
) -> DataFrame:
    """Return one audit row per stock change, numbered from ``above`` + 1 in the order applied."""
    changes = _to_audit_rows(
        explode_legs(ledger.filter(is_accepted())), *TIME_ORDER, "leg"
    )
    numbered = assign_keys(changes, "audit_id", [*order, "leg"], above)
    return numbered.select("audit_id", *changes.drop("ts", "line_id").columns)


def audit_inventory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one audit row per stock row that differs between two inventory snapshots."""
    old = before.select(*STOCK_KEY, col("stock").alias("stock_before"))
    new = after.select(*STOCK_KEY, col("stock").alias("stock_after"))
    return _to_audit_rows(old.join(new, STOCK_KEY))


def get_rejected_movements(ledger: DataFrame) -> DataFrame:
    """Return the rejected movements, each with its ``reason`` and any ``error_code``."""
    stock_reason = when(col("verdict") == NO_ROW, "no stock row").otherwise(
        "insufficient stock"
    )
    return ledger.filter(~is_accepted()).withColumns(
        {
            "reason": coalesce(invalid_reason(), stock_reason),
            "error_code": shortage_code(),
        }
    )
