"""Ingest raw log documents into an event table and export alerts as JSON documents."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, map_keys, when

from tallyhouse.functions.json_values import as_object
from tallyhouse.operators.events import (
    EVENT_COLUMNS,
    build_alert_documents,
    parse_log,
    with_details_as_text,
)
from tallyhouse.operators.keys import get_max_keys
from tallyhouse.operators.merge import get_new_rows
from tallyhouse.operators.stock import find_low_stock
from tallyhouse.sources.filesystem import literal_path
from tallyhouse.sources.log_files import list_files, read_json_arrays, read_json_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Snapshot, Store

EVENTS = "events"
QUARANTINE = "log_quarantine"
INGESTED_FILES = "log_files"
LAST_ID_NOTE = "last_log_id"


def add_events(draft: Transaction, log: DataFrame) -> None:
    """Append parsed events and quarantine malformed records, skipping ids already ingested."""
    if EVENTS in draft:
        log = get_new_rows(log, _read_stored_ids(draft), "log_id")
    rejected_body = when(~col("parsed"), col("body")).alias("body")
    parsed = materialize(parse_log(log).select("parsed", rejected_body, *EVENT_COLUMNS))
    events = parsed.filter("parsed").select(*EVENT_COLUMNS)
    quarantined = parsed.filter("NOT parsed").select("log_id", "body")
    draft.write(append={EVENTS: events, QUARANTINE: quarantined})
    record_last_log_id(draft, log)


def record_last_log_id(draft: Transaction, log: DataFrame) -> None:
    """Store the log id high-water mark with the tables, so that raw lines get ids above it."""
    (max_log_id,) = get_max_keys(log.select("log_id"))
    draft.notes[LAST_ID_NOTE] = max(max_log_id, draft.notes.get(LAST_ID_NOTE, 0))


def ingest_log(store: Store, log: DataFrame) -> Snapshot:
    """Ingest a DataFrame of (log_id, body) rows."""
    with store.publish() as txn:
        add_events(txn, log)
    return txn


def ingest_log_files(store: Store, path: str, arrays: bool = False) -> Snapshot:
    """Ingest JSON Lines files or JSON array files, assigning the next available log ids.

    Previously ingested files are skipped by name, so only ingest a file once it is fully written.
    """
    reader = read_json_arrays if arrays else read_json_lines
    with store.publish() as txn:
        files = list_files(store.spark, path)
        ingested_files = txn.read(INGESTED_FILES, files.schema)
        txn.append(INGESTED_FILES, files.join(ingested_files, "file", "left_anti"))
        new_paths = [
            literal_path(uri) for (uri,) in txn.last_written(INGESTED_FILES).collect()
        ]
        add_events(
            txn, reader(store.spark, new_paths, above=txn.notes.get(LAST_ID_NOTE, 0))
        )
    return txn


def read_stored_log(snapshot: Snapshot) -> DataFrame:
    """Read all records, keyed by log_id: ``parsed`` events and quarantined ``raw_text``."""
    field_count = array_size(map_keys(as_object(col("details"))))
    events = snapshot.read(EVENTS).select(
        "log_id",
        lit(True).alias("parsed"),
        *EVENT_COLUMNS[1:],
        field_count.alias("detail_fields")
    )
    quarantined = snapshot.read(QUARANTINE).select(
        "log_id", lit(False).alias("parsed"), col("body").alias("raw_text")
    )
    return with_details_as_text(events).unionByName(
        quarantined, allowMissingColumns=True
    )


def read_stored_lines(snapshot: Snapshot) -> DataFrame:
    """Like ``read_stored_log``, but for raw files, where only parsed lines have an event_id."""
    log = read_stored_log(snapshot).withColumn(
        "log_id", when(col("parsed"), col("log_id"))
    )
    return log.withColumnRenamed("log_id", "event_id")


def export_alerts(
    products: DataFrame, inventory: DataFrame, raised_at: datetime, path: str
) -> None:
    """Write one alert document per low-stock product to a new directory of JSON Lines files."""
    build_alert_documents(find_low_stock(products, inventory), raised_at).write.json(
        path
    )


def _read_stored_ids(draft: Transaction) -> DataFrame:
    return (
        draft.read(EVENTS)
        .select("log_id")
        .union(draft.read(QUARANTINE).select("log_id"))
    )
