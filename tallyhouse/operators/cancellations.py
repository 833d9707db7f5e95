"""Match cancellation requests to sales and return the cancelled items to stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.ledger import is_accepted
from tallyhouse.operators.merge import filter_to_key_range
from tallyhouse.operators.movements import (
    DOCUMENT_COLUMNS,
    to_direct_movements,
    invalid_reason,
    filter_by_kind,
)
from tallyhouse.operators.ordered import first_after, with_running_measures
from tallyhouse.operators.replay import replay, replay_covered_sales
from tallyhouse.operators.skew import (
    broadcast_if_small,
    deduplicate_for_lookup,
    prepare_for_skew_join,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import CANCEL, CANCELLED, OK, SALE, TRANSFER, UNMATCHED

# Outcomes of cancelling by invoice number.
CANCELLED_STATUS = "CANCELLED"
ALREADY = "ALREADY"
AMBIGUOUS = "AMBIGUOUS"
UNKNOWN = "UNKNOWN"


def mark_cancelled(headers: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Mark the sale headers whose sale_id is in ``cancellations`` as cancelled, keeping totals."""
    cancelled_ids = deduplicate_for_lookup(cancellations.select("sale_id"))
    joined = headers.join(
        cancelled_ids.withColumn("new_status", lit(CANCELLED)), "sale_id", "left"
    )
    return joined.withColumn("status", coalesce("new_status", "status")).select(
        *headers.columns
    )


def get_cancelled_headers(headers: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return only the headers that ``mark_cancelled`` updates."""
    cancelled_ids = deduplicate_for_lookup(cancellations.select("sale_id"))
    matched = filter_to_key_range(headers, cancellations, "sale_id").join(
        cancelled_ids, "sale_id", "left_semi"
    )
    return matched.withColumn("status", lit(CANCELLED))


def get_earliest_cancellations(
    cancellations: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the earliest request per sale_id, excluding sales that are already cancelled."""
    return (
        cancellations.groupBy("sale_id")
        .agg(F.min(struct("ts", "seq")).alias("first"))
        .join(headers.filter(col("status") == CANCELLED), "sale_id", "left_anti")
        .select("sale_id", "first.*")
    )


def resolve_invoice_cancellations(
    cancellations: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the ``outcome`` and matched sale_id of each cancellation by invoice number.

    The number must match exactly one sale, and only the first request for an active sale cancels it.
    """
    requests = cancellations.select("seq", "ts", "invoice_no").distinct()
    first_requests = requests.groupBy("invoice_no").agg(
        min_by("seq", struct("ts", "seq")).alias("first_seq")
    )
    matched_headers = headers.join(
        deduplicate_for_lookup(cancellations.select("invoice_no")), "invoice_no"
    )
    invoice_matches = (
        prepare_for_skew_join(matched_headers)
        .groupBy("invoice_no")
        .agg(
            count("*").alias("sales"),
            F.min("sale_id").alias("sale_id"),
            bool_or(col("status") == CANCELLED).alias("was_cancelled"),
        )
        .join(first_requests, "invoice_no")
    )
    outcome = (
        when(isnull("sales"), UNKNOWN)
        .when(col("sales") > 1, AMBIGUOUS)
        .when(col("was_cancelled") | (col("seq") != col("first_seq")), ALREADY)
        .otherwise(CANCELLED_STATUS)
    )
    return requests.join(
        prepare_for_skew_join(invoice_matches), "invoice_no", "left"
    ).select(
        *requests.columns,
        outcome.alias("outcome"),
        when(col("sales") == 1, col("sale_id")).alias("sale_id"),
    )


def match_sales_to_cancellations(
    by_invoice: DataFrame, by_id: DataFrame, headers: DataFrame
) -> DataFrame:
    """Match each active sale to the first request for its invoice number, as (seq, ts, sale_id).

    A request matches all such sales, except those cancelled earlier by a request in ``by_id``.
    """
    earliest = F.min(struct("ts", "seq")).alias("first")
    requests = by_invoice.select("invoice_no", "ts", "seq")
    first_requests = (
        requests.groupBy("invoice_no").agg(earliest).select("invoice_no", "first.*")
    )
    return (
        headers.filter(~col("status").eqNullSafe(CANCELLED))
        .join(broadcast_if_small(first_requests, bound=requests), "invoice_no")
        .join(by_id.groupBy("sale_id").agg(earliest), "sale_id", "left")
        .filter(isnull("first") | (struct("ts", "seq") < col("first")))
        .select("seq", "ts", "sale_id")
    )


def build_request_outcomes(
    ledger: DataFrame, recorded_sales: DataFrame, cancellation_matches: DataFrame
) -> DataFrame:
    """Return one row per request with its verdict, units returned and the request that cancelled it.

    ``recorded_sales`` maps each accepted sale's seq to its sale_id. ``cancellation_matches`` has a
    (seq, ts, sale_id) row per matched sale, or one with a null sale_id for an unmatched request.
    """
    cancelled_sales = (
        cancellation_matches.groupBy("sale_id")
        .agg(min_by("seq", struct("ts", "seq")).alias("cancelled_by"))
        .join(recorded_sales, "sale_id")
    )
    direct_outcomes = (
        ledger.filter(~col("kind").eqNullSafe(CANCEL))
        .select("seq", "verdict", "stock_after")
        .join(cancelled_sales, "seq", "left")
    )
    cancellation_outcomes = (
        cancellation_matches.groupBy("seq")
        .agg(when(count("sale_id") > 0, OK).otherwise(UNMATCHED).alias("verdict"))
        .join(aggregate_returns(ledger, "seq"), "seq", "left")
    )
    units_returned = zeroifnull("units_returned").alias("units_returned")
    return direct_outcomes.unionByName(
        cancellation_outcomes, allowMissingColumns=True
    ).select("seq", "verdict", "stock_after", units_returned, "cancelled_by")


def aggregate_returns(ledger: DataFrame, *keys: str) -> DataFrame:
    """Count the lines and units returned to stock, grouped by ``keys``."""
    return (
        filter_by_kind(ledger, CANCEL)
        .filter(is_accepted())
        .groupBy(*keys)
        .agg(
            count("*").alias("lines_returned"),
            F.sum("quantity").alias("units_returned"),
        )
    )


def replay_sales_and_returns(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a ledger of sales, reversing each at the next cancellation of its invoice number.

    An accepted sale that is later cancelled has the cancellation's seq in ``cancelled_by``. Its
    return is a CANCEL row whose line_id is the sale's seq.
    """
    sales = to_direct_movements(filter_by_kind(requests, SALE), DOCUMENT_COLUMNS)
    covered_ledger, remaining = replay_covered_sales(
        inventory, with_returns(sales, filter_by_kind(requests, CANCEL))
    )
    remaining_ledger = replay_with_returns(inventory, remaining, by_stock_row=True)
    return covered_ledger.unionByName(remaining_ledger).drop("is_return")


def with_returns(movements: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add a return movement for each sale whose invoice number is later cancelled.

    The sale gets the cancellation's seq in ``cancelled_by``. Its return is a CANCEL movement
    flagged ``is_return``, whose line_id is the sale's seq. The result is checkpointed because a
    replay reads it several times.
    """
    has_invoice_no = isnotnull("invoice_no")
    is_cancellable = (
        col("kind").eqNullSafe(SALE) & has_invoice_no & invalid_reason().isNull()
    )
    requests = cancellations.filter(has_invoice_no).select(
        "seq", "ts", "kind", "invoice_no"
    )
    combined = movements.filter(is_cancellable).unionByName(
        requests, allowMissingColumns=True
    )
    next_cancel = first_after(when(col("kind") == CANCEL, struct("seq", "ts")))
    matched = with_running_measures(
        materialize(combined.distinct()),
        ["invoice_no"],
        ["ts", "seq"],
        undo=next_cancel,
    )

    return_flags = when(isnull("undo"), lit([False])).otherwise(lit([False, True]))
    sales = filter_by_kind(matched, SALE).select(
        "*",
        col("undo.seq").alias("cancelled_by"),
        explode(return_flags).alias("is_return"),
    )
    return_values = {
        "seq": col("undo.seq"),
        "ts": col("undo.ts"),
        "kind": lit(CANCEL),
        "line_id": col("seq"),
        "cancelled_by": lit(None),
    }
    is_return = col("is_return")
    overrides = {
        name: when(is_return, return_values[name]).otherwise(col(name))
        for name in return_values
    }
    return materialize(
        sales.withColumns(overrides)
        .unionByName(movements.filter(~is_cancellable), allowMissingColumns=True)
        .fillna({"is_return": False})
        .drop("undo")
    )


def replay_with_returns(
    inventory: DataFrame, movements: DataFrame, by_stock_row: bool = False
) -> DataFrame:
    """Run ``replay`` on the output of ``with_returns``. Set ``by_stock_row`` if it has no transfers.

    A return is only valid if its sale was accepted. To model this with ordinary movements, the sale
    becomes a transfer to its own virtual warehouse and the cancellation a transfer back, which is
    rejected if that warehouse is empty. Returns sort after their cancellation's stored lines.
    """
    is_return = col("is_return")
    is_cancelled = isnotnull("cancelled_by")
    warehouse, destination = (
        col(name).cast("string") for name in ("warehouse_id", "to_warehouse_id")
    )
    sale_seq = when(is_return, col("line_id")).otherwise(col("seq"))
    virtual_warehouse = format_string("sale %d", sale_seq)
    overrides = {
        "kind": when(is_return | is_cancelled, TRANSFER).otherwise(col("kind")),
        "warehouse_id": when(is_return, virtual_warehouse).otherwise(warehouse),
        "to_warehouse_id": when(is_return, warehouse)
        .when(is_cancelled, virtual_warehouse)
        .otherwise(destination),
    }
    ledger = replay(
        inventory.withColumn("warehouse_id", warehouse),
        movements.withColumn("asked", struct(*overrides)).withColumns(overrides),
        order=("ts", "seq", "is_return", "line_id"),
        lane=col("asked.warehouse_id") if by_stock_row else None,
    )

    restored = {name: col("asked")[name] for name in overrides}
    for suffix in ("before", "after"):
        origin_stock = col(f"stock_{suffix}")
        destination_stock = col(f"destination_{suffix}")
        restored[f"stock_{suffix}"] = when(is_return, destination_stock).otherwise(
            origin_stock
        )
        restored[f"destination_{suffix}"] = when(
            col("asked.kind") == TRANSFER, destination_stock
        )
    return (
        ledger.filter(~is_return | is_accepted())
        .withColumns(
            restored | {"cancelled_by": when(is_accepted(), col("cancelled_by"))}
        )
        .drop("asked")
    )
