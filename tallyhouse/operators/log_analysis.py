"""Profile and correlate log events. ``events`` is the output of ``parse_log``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    sha2,
    struct,
    try_subtract,
    unhex,
    when,
)

from tallyhouse.functions.calendar import add_elapsed_time
from tallyhouse.functions.json_values import as_object, json_type
from tallyhouse.operators.events import extract_stock_updates
from tallyhouse.operators.ordered import first_after, last_before, with_running_measures
from tallyhouse.sources.scratch import materialize

RESTOCK_WINDOW = timedelta(hours=168)


def profile_payloads(events: DataFrame) -> DataFrame:
    """Return the document count and log id range per event type, payload field and JSON type."""
    return (
        events.filter(isnotnull("event_type"))
        .select(
            "log_id",
            "event_type",
            explode(as_object(col("details"))).alias("field", "value"),
        )
        .groupBy("event_type", "field", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("document_count"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
    )


def find_stock_log_gaps(events: DataFrame) -> DataFrame:
    """Find stock updates whose starting quantity differs from the previous update's final quantity.

    Events are deduplicated by body, using its SHA-256 digest to avoid shuffling the full text.
    """
    value_columns = ["product_id", "event_time", "quantity_before", "quantity_after"]
    updates = materialize(
        extract_stock_updates(events, unhex(sha2("body", 256)).alias("digest"))
        .groupBy("digest", *value_columns)
        .agg(F.min("log_id").alias("log_id"))
        .drop("digest")
    ).dropna()
    previous = last_before(struct("log_id", "quantity_after"))
    return (
        with_running_measures(
            updates, ["product_id"], ["event_time", "log_id"], previous=previous
        )
        .filter("quantity_before != previous.quantity_after")
        .select(
            "log_id",
            "product_id",
            "event_time",
            col("previous.log_id").alias("previous_log_id"),
            try_subtract("quantity_before", "previous.quantity_after").alias(
                "unexplained_units"
            ),
        )
    )


def match_restocks(signals: DataFrame, window: timedelta = RESTOCK_WINDOW) -> DataFrame:
    """Match each alert to its product's first strictly later restock within ``window``, if any."""
    restock = when(~col("is_alert"), struct("log_id", "event_time"))
    # A restock with the same timestamp sorts before the alert, so it does not match.
    order = ["event_time", "is_alert", "log_id"]
    matched_restock = when(
        col("next.event_time") <= add_elapsed_time("event_time", window), col("next")
    )
    return (
        with_running_measures(signals, ["product_id"], order, next=first_after(restock))
        .filter("is_alert")
        .select(
            "log_id",
            "product_id",
            col("event_time").alias("alert_time"),
            matched_restock["log_id"].alias("restock_log_id"),
            matched_restock["event_time"].alias("restock_time"),
        )
    )
