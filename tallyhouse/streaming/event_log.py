"""Streaming jobs for the application log, which arrives as files.

A "json" or "text" feed contains raw documents, one per line, which are assigned log IDs on
ingestion. A feed in any other format contains (log_id, body) rows.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.calendar import add_elapsed_time
from tallyhouse.jobs.event_log import LAST_ID_NOTE, add_events, record_last_log_id
from tallyhouse.operators.events import parse_log, stock_signals
from tallyhouse.operators.log_analysis import RESTOCK_WINDOW, match_restocks
from tallyhouse.operators.merge import get_new_rows
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.log_files import number_lines, extract_lines_with_position
from tallyhouse.sources.schemas import EVENT_LOG, TEXT, table_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.streaming.feed import FileStreamSource
from tallyhouse.streaming.keyed import KeyedTable

SIGNALS = "stock_signals"
ALERT_RESTOCKS = KeyedTable("alert_restocks", ("log_id",))


def keep_events(feed: FileStreamSource, store: Store) -> StreamingQuery:
    """Append incoming documents to the event table and quarantine malformed records."""
    return _start_event_log_stream("events", feed, store, add_events)


def match_alerts(
    feed: FileStreamSource, store: Store, window: timedelta = RESTOCK_WINDOW
) -> StreamingQuery:
    """Incrementally match each low-stock alert to the restock that resolved it, if any.

    Either may arrive first, and arbitrarily late. A stream-stream join would need a watermark to
    emit unmatched alerts, and would pair every alert for a product with all its restocks. Instead,
    the signals are stored, and each batch rematches only the alerts that it can affect.
    """

    def apply_batch(txn: Transaction, log_df: DataFrame) -> None:
        if SIGNALS in txn:
            log_df = get_new_rows(log_df, txn.read(SIGNALS), "log_id")
        txn.append(SIGNALS, stock_signals(parse_log(log_df)))
        time_ranges_df = (
            txn.last_written(SIGNALS)
            .groupBy("product_id")
            .agg(
                F.min("event_time").alias("earliest"),
                F.max("event_time").alias("latest"),
            )
        )
        upper_bound = when(col("is_alert"), col("latest")).otherwise(
            add_elapsed_time("latest", window)
        )
        bound_exprs = [
            F.min(add_elapsed_time("earliest", -window)),
            F.max(add_elapsed_time("latest", window)),
        ]
        start_micros, end_micros = time_ranges_df.agg(
            *map(unix_micros, bound_exprs)
        ).first()
        scan_bounds = (
            timestamp_micros(lit(micros).cast("long"))
            for micros in (start_micros, end_micros)
        )
        candidates_df = (
            txn.read(SIGNALS)
            .filter(col("event_time").between(*scan_bounds))
            .join(prepare_for_skew_join(time_ranges_df), "product_id")
            .filter(
                col("event_time").between(
                    add_elapsed_time("earliest", -window), upper_bound
                )
            )
            .drop("earliest", "latest")
        )
        ALERT_RESTOCKS.merge(txn, match_restocks(materialize(candidates_df), window))

    return _start_event_log_stream("alert_restocks", feed, store, apply_batch)


def _start_event_log_stream(
    name: str,
    feed: FileStreamSource,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> StreamingQuery:
    if feed.file_format not in ("json", "text"):
        return feed.start(name, feed.read(store.spark, EVENT_LOG), store, apply_batch)

    def assign_ids_and_apply(txn: Transaction, lines_df: DataFrame) -> None:
        log_df = number_lines(lines_df, above=txn.notes.get(LAST_ID_NOTE, 0))
        record_last_log_id(txn, log_df)
        apply_batch(txn, log_df)

    text_df = replace(feed, file_format="text").read(
        store.spark, table_schema(value=TEXT)
    )
    return feed.start(
        name, extract_lines_with_position(text_df), store, assign_ids_and_apply
    )
