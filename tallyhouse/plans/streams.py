"""Plans that backfill the streaming jobs from the extract.

Each source table is written to the job's input directory in batches. The job stops after each
batch and resumes from its checkpoint for the next, just as a scheduled job would.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.event_log import EVENTS
from tallyhouse.jobs.posting import LEDGER
from tallyhouse.jobs.warehouse import SUMMARY, Sources
from tallyhouse.operators.events import with_details_as_text
from tallyhouse.operators.ledger import LEDGER_REPORT_COLUMNS
from tallyhouse.operators.merge import split_into_batches
from tallyhouse.plans.common import create_scratch_store
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.streaming import event_log, stock, trade
from tallyhouse.streaming.feed import FileStreamSource

NUM_BATCHES = 3


def stream_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock requests in arrival order and return the resulting ledger."""
    requests, inventory, lines = read_tables(
        spark, data_dir, "stock_requests", "inventory", "sale_details"
    )
    job = partial(stock.keep_stock, inventory=inventory, sale_lines=lines)
    return _backfill(job, requests, "seq").read(LEDGER).select(*LEDGER_REPORT_COLUMNS)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock requests and return the low-stock alerts they trigger."""
    requests, inventory, lines, products = read_tables(
        spark, data_dir, "stock_requests", "inventory", "sale_details", "products"
    )
    job = partial(
        stock.keep_stock,
        inventory=inventory,
        sale_lines=lines,
        watched=products,
        audit=False,
    )
    return _backfill(job, requests, "seq").read(stock.ALERTS)


def stream_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and requested units by warehouse, kind and hour."""
    requests = open_table(spark, data_dir, "stock_requests")
    return stock.REQUEST_VOLUME.read(_backfill(stock.count_requests, requests, "seq"))


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sale lines and return the monthly sales summary."""
    sources = Sources.from_extract(spark, data_dir)
    job = partial(trade.keep_sales_summary, sources=sources)
    return _backfill(job, sources.sale_details, "line_id").read(SUMMARY)


def stream_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchase lines and return the purchase totals."""
    lines, purchases = read_tables(spark, data_dir, "purchase_lines", "purchases")
    job = partial(trade.keep_purchase_totals, purchases=purchases)
    return trade.PURCHASE_TOTALS.read(_backfill(job, lines, "line_id"))


def stream_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all product updates and return each product with its latest applied update id."""
    updates, products = read_tables(spark, data_dir, "product_updates", "products")
    job = partial(trade.keep_products, products=products)
    current_products = trade.PRODUCTS.read(_backfill(job, updates, "update_id"))
    return current_products.select(*products.columns, "update_id")


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full event log and return the resulting event table."""
    snapshot = _backfill(
        event_log.keep_events, open_table(spark, data_dir, "event_log"), "log_id"
    )
    return with_details_as_text(snapshot.read(EVENTS))


def stream_alert_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged alert with its matching restock event, if any."""
    snapshot = _backfill(
        event_log.match_alerts, open_table(spark, data_dir, "event_log"), "log_id"
    )
    return event_log.ALERT_RESTOCKS.read(snapshot)


def _backfill(
    job: Callable[[FileStreamSource, Store], StreamingQuery],
    df: DataFrame,
    key_col: str,
) -> Snapshot:
    spark = df.sparkSession
    source = FileStreamSource(new_scratch_path(spark, "inbox"))
    store = create_scratch_store(spark, "stream")
    for batch_df in split_into_batches(df, key_col, NUM_BATCHES):
        source.deliver(batch_df)
        job(source, store).awaitTermination()
    return store.latest()
