"""Plans that ingest, parse and analyze the extracted application log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs import event_log as job
from tallyhouse.operators import events, log_analysis
from tallyhouse.plans.common import EXTRACTED_AT, create_scratch_store, stored
from tallyhouse.sources.log_files import read_json_lines
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import open_table, read_tables


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into an event table and return the stored and quarantined rows."""
    raw_log = open_table(spark, data_dir, "event_log")
    return job.read_stored_log(
        job.ingest_log(create_scratch_store(spark, "events"), raw_log)
    ).drop("raw_text")


def stock_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock update events from the log."""
    return events.extract_stock_updates(_load_events(spark, data_dir))


def low_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock alert events from the log."""
    return events.extract_low_stock_events(_load_events(spark, data_dir))


def new_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product registration events and return one row per attribute."""
    registrations = events.new_products(_load_events(spark, data_dir))
    return events.explode_product_attributes(stored(registrations, "new_products"))


def log_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields and JSON types observed for each event type."""
    return log_analysis.profile_payloads(_load_events(spark, data_dir))


def stock_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes that are missing from the log."""
    return log_analysis.find_stock_log_gaps(_load_events(spark, data_dir))


def export_alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current low-stock alerts as JSON log documents and read them back."""
    output_dir = new_scratch_path(spark, "alerts")
    job.export_alerts(
        *read_tables(spark, data_dir, "products", "inventory"), EXTRACTED_AT, output_dir
    )
    exported_events = events.parse_log(read_json_lines(spark, output_dir))
    alerts = events.extract_low_stock_events(
        exported_events, "event_type", col("body").alias("document")
    )
    return alerts.select(
        "product_id",
        "event_time",
        "event_type",
        "stock",
        "threshold",
        "alert_sent",
        "document",
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_log(open_table(spark, data_dir, "event_log"))
