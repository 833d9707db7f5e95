"""Plans that apply pending stock requests to the extracted inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from tallyhouse.jobs import posting
from tallyhouse.operators import recall, stock_history
from tallyhouse.operators.cancellations import aggregate_returns
from tallyhouse.operators.ledger import (
    LEDGER_REPORT_COLUMNS,
    STOCK_KEY,
    build_audit_trail,
    is_accepted,
    shortage_code,
)
from tallyhouse.operators.merge import split_into_batches
from tallyhouse.operators.movements import to_movements
from tallyhouse.operators.replay import replay
from tallyhouse.plans.common import create_seeded_store, create_scratch_store, stored
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.vocabulary import PURCHASE, SALE

PURCHASE_TABLES = ("purchases", "purchase_lines")
SALE_TABLES = ("sale_headers", "sale_details")
REPLAY_TABLES = ("inventory", "stock_requests", "sale_details")


def apply_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the full ledger, with each movement's verdict and before/after stock."""
    inventory, *movement_sources = read_tables(spark, data_dir, *REPLAY_TABLES)
    return stored(
        replay(inventory, to_movements(*movement_sources)), posting.LEDGER
    ).select(*LEDGER_REPORT_COLUMNS)


def movement_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the audit trail for all requests and return it, newest first."""
    inventory, *movement_sources = read_tables(spark, data_dir, *REPLAY_TABLES)
    ledger = materialize(replay(inventory, to_movements(*movement_sources)))
    store = create_scratch_store(spark, "audit")
    store.write_table(posting.AUDIT, build_audit_trail(ledger), "APPEND")
    return store.read(posting.AUDIT).orderBy(desc("audit_id"))


def close_inventory(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Post all requests in chronological batches and return the closing inventory."""
    store = create_seeded_store(
        spark, data_dir, "inventory", *PURCHASE_TABLES, *SALE_TABLES
    )
    for batch in split_into_batches(_load_requests(spark, data_dir), "ts", batches):
        posting.post_requests(store, batch)
    return store.read("inventory")


def cancel_posted_sales(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Post all requests and return their outcomes.

    Cancellations also match sales by invoice number, including newly posted sales.
    """
    store = create_seeded_store(
        spark, data_dir, "inventory", *PURCHASE_TABLES, *SALE_TABLES
    )
    for batch in split_into_batches(_load_requests(spark, data_dir), "ts", batches):
        posting.post_requests(store, batch, by_invoice=True)
    return posting.request_outcomes(store.latest())


def shared_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for each request kind and return the combined audit trail, newest first.

    Stock counts are posted first and resubmitted at the end, which must not revert any changes.
    """
    store = create_seeded_store(
        spark, data_dir, "inventory", *PURCHASE_TABLES, *SALE_TABLES
    )
    requests = _load_requests(spark, data_dir)
    posting.record_counts(store, requests)
    posting.record_purchases(store, requests)
    posting.transfer_stock(store, requests)
    posting.record_sales(store, requests)
    posting.cancel_sales(store, requests, cancel_recorded=False)
    posting.record_counts(store, requests)
    return posting.read_audit_trail(store.latest())


def record_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only purchases and return their verdicts, totals, resulting stock and generated IDs."""
    store = create_seeded_store(spark, data_dir, "inventory", *PURCHASE_TABLES)
    receipts = posting.record_purchases(
        store, _load_requests(spark, data_dir)
    ).receipts(PURCHASE)
    base_columns = ("seq", "verdict", "supplier_id", "invoice_no", *STOCK_KEY)
    return receipts.select(
        *base_columns, "total", "stock_after", "purchase_id", "line_id"
    )


def record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only sales and return their verdicts, totals, resulting stock and generated IDs."""
    store = create_seeded_store(spark, data_dir, "inventory", *SALE_TABLES)
    receipts = posting.record_sales(store, _load_requests(spark, data_dir)).receipts(
        SALE
    )
    return receipts.select(
        "seq",
        *STOCK_KEY,
        "verdict",
        "error_code",
        "total",
        "stock_after",
        "sale_id",
        "line_id"
    )


def record_and_cancel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post sales with their cancellations and return each sale's verdict and final status."""
    store = create_seeded_store(spark, data_dir, "inventory", *SALE_TABLES)
    receipts = posting.record_and_cancel_sales(
        store, _load_requests(spark, data_dir)
    ).receipts(SALE)
    return receipts.select(
        "seq", *STOCK_KEY, "verdict", "stock_after", "cancelled_by", "status"
    )


def transfer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only transfers and return their verdicts and resulting origin and destination stock."""
    store = create_seeded_store(spark, data_dir, "inventory")
    return posting.transfer_stock(store, _load_requests(spark, data_dir)).ledger.select(
        "seq",
        "product_id",
        "verdict",
        shortage_code().alias("error_code"),
        when(is_accepted(), col("stock_after")).alias("origin_after"),
        "destination_after",
    )


def cancel_sales(
    spark: SparkSession, data_dir: str, skip_cancelled: bool = False
) -> DataFrame:
    """Post only cancellations, matched by sale ID, and return inventory with restocked units."""
    store = create_seeded_store(spark, data_dir, "inventory", *SALE_TABLES)
    ledger = posting.cancel_sales(
        store, _load_requests(spark, data_dir), skip_cancelled
    ).ledger
    return (
        store.read("inventory")
        .join(aggregate_returns(ledger, *STOCK_KEY), STOCK_KEY, "left")
        .fillna({"units_returned": 0})
        .select(*STOCK_KEY, "units_returned", "stock", "updated_at")
    )


def cancel_sales_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``cancel_sales`` without restocking sales that are already cancelled."""
    return cancel_sales(spark, data_dir, skip_cancelled=True)


def cancel_sales_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only cancellations, matched by invoice number, and return their outcomes."""
    store = create_seeded_store(spark, data_dir, "inventory", *SALE_TABLES)
    outcomes = posting.cancel_sales_by_invoice(store, _load_requests(spark, data_dir))
    return outcomes.select(
        "seq", "outcome", "sale_id", "lines_returned", "units_returned"
    )


def audit_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only manual stock counts and return the inventory rows they changed."""
    store = create_seeded_store(spark, data_dir, "inventory")
    return posting.record_counts(store, _load_requests(spark, data_dir))


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening to closing stock for each inventory row with accepted movements."""
    inventory, *movement_sources = read_tables(spark, data_dir, *REPLAY_TABLES)
    return stock_history.build_stock_card(
        replay(inventory, to_movements(*movement_sources))
    )


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales rejected for insufficient stock by product and warehouse."""
    inventory, *movement_sources = read_tables(spark, data_dir, *REPLAY_TABLES)
    movements = to_movements(*movement_sources, carry=["unit_price"])
    return stock_history.compute_lost_sales(
        replay(inventory, movements, compare_warehouses=True)
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods for each product and warehouse."""
    inventory, *movement_sources = read_tables(spark, data_dir, *REPLAY_TABLES)
    return stock_history.find_stockout_periods(
        inventory, replay(inventory, to_movements(*movement_sources))
    )


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's daily closing units and stock value."""
    products, inventory, requests, lines = read_tables(
        spark, data_dir, "products", *REPLAY_TABLES
    )
    ledger = replay(inventory, to_movements(requests, lines))
    return stock_history.compute_daily_stock_value(
        products, inventory, ledger, requests
    )


def trace_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouses that each product's first delivery may have reached."""
    requests = _load_requests(spark, data_dir)
    return recall.trace_deliveries(recall.get_first_deliveries(requests), requests)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "stock_requests")
