"""Convert stock requests into movements, each with one product, warehouse and quantity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.merge import filter_to_key_range
from tallyhouse.operators.skew import deduplicate_for_lookup
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import ADJUST, CANCEL, PURCHASE, SALE, TRANSFER

# Batches are applied in event-time order, streams in arrival order.
TIME_ORDER = ("ts", "seq", "line_id")
ARRIVAL_ORDER = ("seq", "line_id")

MOVEMENT_COLUMNS = (
    "seq",
    "ts",
    "kind",
    "product_id",
    "warehouse_id",
    "to_warehouse_id",
    "quantity",
)
DOCUMENT_COLUMNS = (
    "unit_price",
    "supplier_id",
    "customer_id",
    "employee_id",
    "invoice_no",
)


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests whose kind exactly matches one of ``kinds``."""
    return requests.filter(col("kind").isin(*kinds))


def invalid_reason() -> Column:
    """Return the reason a movement fails validation, or null if it is valid."""
    kind, quantity = col("kind"), col("quantity")
    return first_matching_label(
        {
            "unknown kind": kind.isNull()
            | ~kind.isin(PURCHASE, SALE, TRANSFER, ADJUST, CANCEL),
            "missing product": isnull("product_id"),
            "missing warehouse": isnull("warehouse_id"),
            "missing destination": (kind == TRANSFER) & isnull("to_warehouse_id"),
            "missing quantity": quantity.isNull(),
            "quantity too small": quantity < when(kind == ADJUST, 0).otherwise(1),
        }
    )


def to_direct_movements(requests: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert each non-cancellation request into one movement with line_id 0.

    ``carry`` lists additional request columns to pass through. Duplicate requests are kept here
    and deduplicated when the movements are applied.
    """
    direct_requests = requests.filter(~col("kind").eqNullSafe(CANCEL))
    return direct_requests.select(
        *MOVEMENT_COLUMNS, lit(0).cast("long").alias("line_id"), *carry
    )


def returned_lines(cancellations: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Expand each cancellation (seq, ts, sale_id) into one movement per line of the cancelled sale.

    Only lines within the range of cancelled sale ids are scanned. The result is checkpointed, so
    the scan runs once.
    """
    lines = sale_lines.select(
        "sale_id", "line_id", "product_id", "warehouse_id", "quantity"
    )
    cancelled_sales = deduplicate_for_lookup(
        cancellations.select("seq", "ts", "sale_id")
    )
    returns = filter_to_key_range(lines, cancellations, "sale_id").join(
        cancelled_sales, "sale_id"
    )
    constant_columns = {"kind": lit(CANCEL), "to_warehouse_id": lit(None).cast("long")}
    return materialize(
        returns.withColumns(constant_columns).select(*MOVEMENT_COLUMNS, "line_id")
    )


def to_movements(
    requests: DataFrame, sale_lines: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert all requests, including cancellations, into movements keyed by (seq, line_id)."""
    returns = returned_lines(filter_by_kind(requests, CANCEL), sale_lines)
    return to_direct_movements(requests, carry).unionByName(
        returns, allowMissingColumns=True
    )
