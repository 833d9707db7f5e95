"""Streaming jobs for stock requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_diff, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.calendar import hour_start, timestamp_ntz_literal
from tallyhouse.jobs.posting import AUDIT, LEDGER
from tallyhouse.operators.ledger import (
    STOCK_KEY,
    build_audit_trail,
    compute_closing_stock,
)
from tallyhouse.operators.merge import get_new_rows
from tallyhouse.operators.movements import ARRIVAL_ORDER, filter_by_kind, to_movements
from tallyhouse.operators.replay import replay
from tallyhouse.operators.stock_history import find_min_stock_crossings
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.schemas import STOCK_REQUESTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.streaming.feed import FileStreamSource
from tallyhouse.streaming.keyed import KeyedTable
from tallyhouse.vocabulary import PURCHASE, SALE, TRANSFER

ALERTS = "low_stock_alerts"
BALANCES = KeyedTable("balances", tuple(STOCK_KEY))
REQUEST_VOLUME = KeyedTable("request_volume", ("warehouse_id", "kind", "hour_start"))


def keep_stock(
    feed: FileStreamSource,
    store: Store,
    inventory: DataFrame,
    sale_lines: DataFrame,
    watched: DataFrame | None = None,
    audit: bool = True,
) -> StreamingQuery:
    """Apply requests as they arrive, appending to the ledger and the audit trail.

    Balances are initialized from ``inventory`` and never expire. Requests are applied in seq order
    regardless of event time, and previously processed seq values are ignored. An alert is stored
    whenever a request brings an active product in ``watched`` down to its minimum stock.

    Balances are stored in a table rather than per-key streaming state, so each batch uses the same
    replay logic as a batch job, which can distribute a skewed product across many tasks.
    """
    if BALANCES.name not in store.latest():
        with store.publish() as init_txn:
            BALANCES.merge(init_txn, inventory.select(*STOCK_KEY, "stock"))

    def apply_batch(txn: Transaction, requests_df: DataFrame) -> None:
        if LEDGER in txn:
            requests_df = get_new_rows(requests_df, txn.read(LEDGER), "seq")
        movements_df = to_movements(requests_df, sale_lines)
        affected_products_df = movements_df.select("product_id").distinct()
        balances_df = materialize(BALANCES.read(txn, among=affected_products_df))
        txn.append(LEDGER, replay(balances_df, movements_df, ARRIVAL_ORDER))
        ledger_df = txn.last_written(LEDGER)

        def upsert_balances() -> None:
            BALANCES.merge(
                txn, compute_closing_stock(ledger_df, ARRIVAL_ORDER).drop("moved_at")
            )

        def append_audit_trail() -> None:
            if audit:
                txn.append(
                    AUDIT,
                    build_audit_trail(ledger_df, ARRIVAL_ORDER, txn.row_count(AUDIT)),
                )

        def append_alerts() -> None:
            if watched is not None:
                txn.append(
                    ALERTS,
                    find_min_stock_crossings(
                        watched, balances_df, ledger_df, ARRIVAL_ORDER
                    ),
                )

        run_in_parallel(
            store.spark, [upsert_balances, append_audit_trail, append_alerts]
        )

    return feed.start(
        "stock", feed.read(store.spark, STOCK_REQUESTS), store, apply_batch
    )


def count_requests(
    feed: FileStreamSource, store: Store, late_limit: str | None = None
) -> StreamingQuery:
    """Maintain request counts and total requested units per warehouse, kind and hour.

    By default all late data is accepted and deduplicated, so the state retains every seq and needs
    the RocksDB state store of the recommended session. A ``late_limit`` such as "60 days" sets a
    watermark: hours that far behind the latest are finalized and their state is evicted.
    """
    epoch_seconds = timestamp_diff(
        "SECOND", timestamp_ntz_literal(date(1970, 1, 1)), "hour_start"
    )
    # A watermark needs an instant, so the wall-clock hour is also interpreted as UTC.
    requests_df = (
        filter_by_kind(feed.read(store.spark, STOCK_REQUESTS), PURCHASE, SALE, TRANSFER)
        .filter("warehouse_id IS NOT NULL AND quantity > 0")
        .select(
            "seq",
            "warehouse_id",
            "kind",
            hour_start("ts").alias("hour_start"),
            "quantity",
        )
        .withColumn("instant", timestamp_seconds(epoch_seconds))
    )
    if late_limit:
        requests_df = requests_df.withWatermark("instant", late_limit)
    volume_df = (
        requests_df.dropDuplicates(["seq", "instant"])
        .groupBy(*REQUEST_VOLUME.keys, "instant")
        .agg(count("*").alias("request_count"), F.sum("quantity").alias("units"))
        .drop("instant")
    )
    return feed.start(
        "request_volume", volume_df, store, REQUEST_VOLUME.merge, "update"
    )
