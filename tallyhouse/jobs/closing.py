"""Period close: apply the period's feeds to the books, load the warehouse and write the metrics.

The warehouse shares a state store with the books. Each stage commits independently and skips input
it has already processed, so an interrupted close can be resumed by rerunning it.
"""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.functions.money import total
from tallyhouse.jobs.books import update_customers
from tallyhouse.jobs.posting import RECORDED_SALES, post_requests
from tallyhouse.jobs.pricing import update_products
from tallyhouse.jobs.warehouse import COUNTS, FACTS, SUMMARY, Sources, load_warehouse
from tallyhouse.operators import star
from tallyhouse.operators.stock import inventory_value, low_stock_alerts
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.sources.tables import read_tables, create_small_df

FIGURES = "closing_figures"
ALERTS = "closing_alerts"

_RUNS_NOTE = "closed_runs"
_SIZES_NOTE = "rows_at_last_close"


@dataclass(frozen=True)
class Feeds:
    """Input feeds for one period."""

    product_updates: DataFrame
    customer_updates: DataFrame
    stock_requests: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(*read_tables(spark, folder, *(field.name for field in fields(cls))))

    def during(self, start: date | None, end: date | None) -> "Feeds":
        """Filter each feed to the time range ``[start, end)``. None leaves that side unbounded."""

        def filter_to_period(df: DataFrame, ts_col: str) -> DataFrame:
            filtered = (
                df.filter(col(ts_col) >= timestamp_ntz_literal(start)) if start else df
            )
            return (
                filtered.filter(col(ts_col) < timestamp_ntz_literal(end))
                if end
                else filtered
            )

        return Feeds(
            filter_to_period(self.product_updates, "changed_at"),
            filter_to_period(self.customer_updates, "changed_at"),
            filter_to_period(self.stock_requests, "ts"),
        )


def close_period(store: Store, run: int, feeds: Feeds) -> DataFrame:
    """Close the period numbered ``run`` and return its row from ``closing_figures``.

    Sales and facts are counted since the previous close. Metrics and alerts are written once per
    run: if a run is resubmitted with new rows, they are applied and count towards the next close.
    """
    update_products(store, feeds.product_updates, verdicts=False)
    update_customers(store, feeds.customer_updates)
    post_requests(store, feeds.stock_requests, by_invoice=True)
    snapshot = load_warehouse(store, Sources.from_books(store.latest()))
    closed_runs = snapshot.notes.get(_RUNS_NOTE, [])
    if run not in closed_runs:
        with store.publish() as txn:
            _write_closing_figures(txn, run)
            txn.notes[_RUNS_NOTE] = [*closed_runs, run]
    return store.read(FIGURES).filter(col("run") == run)


def _write_closing_figures(txn: Transaction, run: int) -> None:
    # These tables are merge-on-read, so materialize them once for the alerts and the valuation.
    products = materialize(txn.read("products"))
    stock_totals = (
        txn.read("inventory").groupBy("product_id").agg(total("stock").alias("stock"))
    )
    inventory = materialize(stock_totals)
    summary_counts = txn.read(COUNTS).filter(col("target") == SUMMARY)
    alerts = low_stock_alerts(products, inventory).select(lit(run).alias("run"), "*")
    row_counts = {table: txn.row_count(table) for table in (RECORDED_SALES, FACTS)}
    previous_counts = txn.notes.get(_SIZES_NOTE, dict.fromkeys(row_counts, 0))
    metrics = {
        "run": run,
        "sales_posted": row_counts[RECORDED_SALES] - previous_counts[RECORDED_SALES],
        "facts_added": row_counts[FACTS] - previous_counts[FACTS],
        "inventory_value": inventory_value(products, inventory).first()[0],
        "low_stock_products": txn.append(ALERTS, alerts),
        "product_rows": txn.row_count(star.PRODUCTS.table),
        "customer_rows": txn.row_count(star.CUSTOMERS.table),
        "summary_rows": txn.row_count(SUMMARY),
        "revenue": summary_counts.agg(max_by("revenue", "load")).first()[0],
    }
    row = [metrics[column] for column in schemas.CLOSING_METRICS.names]
    txn.append(FIGURES, create_small_df(txn.spark, [row], schemas.CLOSING_METRICS))
    txn.notes[_SIZES_NOTE] = row_counts
