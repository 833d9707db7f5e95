"""Plans that load a new warehouse from the extract and query it.

Multi-load plans simulate incremental loading in two stages: first the sales recorded before
this year, then all sales along with the pending product and customer updates.
"""

from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.errors import LoadRejectedError
from tallyhouse.jobs import closing
from tallyhouse.jobs import warehouse as job
from tallyhouse.jobs.warehouse import (
    COUNTS,
    SUMMARY,
    Sources,
    load_warehouse,
    read_star,
)
from tallyhouse.operators import lookups, star
from tallyhouse.operators.cancellations import mark_cancelled
from tallyhouse.operators.merge import apply_changes
from tallyhouse.operators.movements import filter_by_kind
from tallyhouse.operators.pricing import apply_product_updates
from tallyhouse.operators.sales import recorded_before
from tallyhouse.plans.common import (
    YEAR_START,
    create_seeded_store,
    create_scratch_store,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.schemas import OPERATIONAL_SCHEMAS, STAR_SCHEMAS
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.vocabulary import CANCEL

FACT_REPORT_COLUMNS = (
    "sale_date",
    "product_id",
    "customer_id",
    "quantity",
    "amount",
    "added_in",
)
MONTH_CUTOFFS = (date(2026, 8, 1), date(2026, 9, 1))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return each table's loaded and rejected row counts, units and revenue."""
    counts_df = _run_full_load(spark, data_dir).read(COUNTS)
    rows_loaded = col("rows_written").alias("rows_loaded")
    return counts_df.select("target", rows_loaded, "rows_rejected", "units", "revenue")


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the stored monthly sales summary."""
    return _run_full_load(spark, data_dir).read(SUMMARY)


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the monthly sales summary, numbered in report order."""
    return star.build_monthly_sales_report(monthly_sales_summary(spark, data_dir))


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the facts with their dimension attributes, ordered by date."""
    return star.build_sales_detail(
        read_star(_run_full_load(spark, data_dir, refresh=False))
    )


def history(spark: SparkSession, data_dir: str, table: str = job.FACTS) -> DataFrame:
    """Run a full load and return the stored fact or dimension rows, ordered by key."""
    table_df = _run_full_load(spark, data_dir, refresh=False).read(table)
    return lookups.list_history(
        table_df, STAR_SCHEMAS[table].names[0], newest_first=False
    )


def list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the three dimensions and list their rows by dimension and position."""
    dimension_rows = Sources.from_extract(spark, data_dir).dimension_rows()
    snapshot = job.load_dimensions(
        create_scratch_store(spark, "warehouse"), dimension_rows
    )
    return star.list_dimension_rows(read_star(snapshot))


def post_requests_and_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post pending requests, load the warehouse from the updated tables and return the summary."""
    operational_store = create_seeded_store(spark, data_dir, *OPERATIONAL_SCHEMAS)
    requests = open_table(spark, data_dir, "stock_requests")
    return job.post_and_load(
        operational_store, requests, create_scratch_store(spark, "warehouse")
    ).read(SUMMARY)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the pending feeds in three periods and return the closing metrics.

    The periods are everything through July, August, and September onward.
    """
    operational_store = create_seeded_store(spark, data_dir, *OPERATIONAL_SCHEMAS)
    feeds = closing.Feeds.from_folder(spark, data_dir)
    for run_number, period in enumerate(
        pairwise([None, *MONTH_CUTOFFS, None]), start=1
    ):
        closing.close_period(operational_store, run_number, feeds.during(*period))
    return operational_store.read(closing.FIGURES)


def run_etl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts for both load stages and for a third load with no new data."""
    initial_sources, current_sources = _build_staged_sources(spark, data_dir)
    warehouse = create_scratch_store(spark, "warehouse")
    for sources in (initial_sources, current_sources, current_sources):
        load_warehouse(warehouse, sources)
    counts_df = warehouse.read(COUNTS).filter(col("target") != SUMMARY)
    return counts_df.select(
        col("load").alias("run"), "target", "rows_written", "rows_stored"
    )


def run_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort the second stage before its summary refresh, then retry.

    Returns each table's row count as seen by a new reader after each of the three attempts.
    """

    def reject_load(_: star.StarSchema) -> None:
        raise LoadRejectedError(
            "a recovery drill stopped the load after its dimensions and facts"
        )

    initial_sources, current_sources = _build_staged_sources(spark, data_dir)
    warehouse_path = new_scratch_path(spark, "warehouse")
    attempts = [
        (initial_sources, None),
        (current_sources, reject_load),
        (current_sources, None),
    ]
    count_dfs = []
    for attempt, (sources, approve) in enumerate(attempts, start=1):
        try:
            load_warehouse(Store(spark, warehouse_path), sources, approve=approve)
            outcome = "OK"
        except LoadRejectedError:
            outcome = "FAILED"
        snapshot = Store(spark, warehouse_path).latest()
        count_dfs += [
            snapshot.read(table).agg(
                lit(attempt).alias("attempt"),
                lit(table).alias("target"),
                lit(outcome).alias("outcome"),
                count("*").alias("rows_visible"),
            )
            for table in STAR_SCHEMAS
        ]
    return reduce(DataFrame.union, count_dfs)


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both stages and compare the stale summary with the refreshed one."""
    initial_sources, current_sources = _build_staged_sources(spark, data_dir)
    warehouse = create_scratch_store(spark, "warehouse")
    load_warehouse(warehouse, initial_sources)
    load_warehouse(warehouse, current_sources, refresh=False)
    stale_df = warehouse.read(SUMMARY).toDF(
        *star.SUMMARY_KEY, "stale_units", "stale_revenue"
    )
    refreshed_df = job.refresh_summary(warehouse).read(SUMMARY)
    return stale_df.join(refreshed_df, list(star.SUMMARY_KEY), "full")


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension in two stages and return it."""
    headers = open_table(spark, data_dir, "sale_headers")
    stages = (recorded_before(headers, YEAR_START), headers)
    return _load_dimension(
        spark, star.DATES, [star.build_date_rows(df) for df in stages]
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension in two stages and return it."""
    products, updates, categories = read_tables(
        spark, data_dir, "products", "product_updates", "categories"
    )
    stages = (products, apply_product_updates(products, updates))
    dimension_dfs = [star.product_rows(df, categories) for df in stages]
    return _load_dimension(spark, star.PRODUCTS, dimension_dfs)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension in two stages and return it."""
    customers, updates = read_tables(spark, data_dir, "customers", "customer_updates")
    stages = (customers, apply_changes(customers, updates, "customer_id"))
    return _load_dimension(
        spark, star.CUSTOMERS, [star.customer_rows(df) for df in stages]
    )


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales facts in two stages, matching existing rows by value, and return them."""
    star_schema = _load_facts_by_value(spark, Sources.from_extract(spark, data_dir))
    return star.denormalize_facts(star_schema, keys_only=True).select(
        "fact_key", *FACT_REPORT_COLUMNS
    )


def load_fact_sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales facts in two stages, matching existing rows by sale line, and return them.

    The second stage applies the pending cancellations.
    """
    requests = open_table(spark, data_dir, "stock_requests")
    star_schema = _load_facts_by_line(
        spark, Sources.from_extract(spark, data_dir), requests
    )
    return star.denormalize_facts(star_schema, keys_only=True).select(
        "line_id", *FACT_REPORT_COLUMNS
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between a load matched by value and one matched by sale line."""
    sources = Sources.from_extract(spark, data_dir)
    requests = open_table(spark, data_dir, "stock_requests")
    loads = [
        partial(_load_facts_by_value, spark, sources),
        partial(_load_facts_by_line, spark, sources, requests),
    ]
    return star.reconcile(*run_in_parallel(spark, loads))


def _build_staged_sources(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Sources]:
    """Return the start-of-year sources and the current sources with pending updates applied."""
    sources = Sources.from_extract(spark, data_dir)
    updates = read_tables(spark, data_dir, "product_updates", "customer_updates")
    return sources.recorded_before(YEAR_START), sources.with_updates(*updates)


def _run_full_load(spark: SparkSession, data_dir: str, **options) -> Snapshot:
    return job.run_etl(spark, data_dir, new_scratch_path(spark, "warehouse"), **options)


def _load_dimension(
    spark: SparkSession, dimension: star.Dimension, stages: list[DataFrame]
) -> DataFrame:
    warehouse = create_scratch_store(spark, "warehouse")
    for stage_df in stages:
        job.load_dimensions(warehouse, {dimension: stage_df})
    return warehouse.read(dimension.table)


def _load_facts(
    spark: SparkSession, sources: Sources, current_sources: Sources, match: job.Match
) -> star.StarSchema:
    warehouse = create_scratch_store(spark, "warehouse")
    load_warehouse(warehouse, sources.recorded_before(YEAR_START), match, refresh=False)
    return read_star(load_warehouse(warehouse, current_sources, match, refresh=False))


def _load_facts_by_value(spark: SparkSession, sources: Sources) -> star.StarSchema:
    return _load_facts(spark, sources, sources, "value")


def _load_facts_by_line(
    spark: SparkSession, sources: Sources, requests: DataFrame
) -> star.StarSchema:
    headers = mark_cancelled(sources.sale_headers, filter_by_kind(requests, CANCEL))
    return _load_facts(spark, sources, replace(sources, sale_headers=headers), "line")
