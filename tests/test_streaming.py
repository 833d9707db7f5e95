"""Tests for streaming jobs with out-of-order data, duplicates and crash recovery."""

import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.jobs import event_log as log_job
from tallyhouse.jobs import posting, pricing, warehouse
from tallyhouse.operators.ledger import LEDGER_REPORT_COLUMNS
from tallyhouse.operators.merge import split_into_batches
from tallyhouse.plans import streams_sql, warehouse_sql
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.streaming import event_log, stock, trade
from tallyhouse.streaming.feed import FileStreamSource
from tallyhouse.streaming.keyed import KeyedTable
from tests.shop import NOW, request, create_requests_df
from tests.support import assert_matches_sql, recorded_plans, collect_sorted_rows


@pytest.fixture
def feed(tmp_path) -> FileStreamSource:
    return FileStreamSource(str(tmp_path / "inbox"))


@pytest.fixture
def run_with_crashes(feed, store, monkeypatch):
    """Run a job over two batches, failing the second once before its commit and once after."""
    original_put = FileSystem.put_if_absent

    def fail_before_commit(*_):
        raise OSError("stopped before publishing")

    def fail_after_commit(*args):
        original_put(*args)
        raise OSError("stopped after publishing")

    def run(job, first_batch, second_batch, feed=feed):
        feed.deliver(first_batch)
        job(feed, store).awaitTermination()
        feed.deliver(second_batch)
        for failing_put in (fail_before_commit, fail_after_commit):
            monkeypatch.setattr(FileSystem, "put_if_absent", failing_put)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(feed, store).awaitTermination()
        monkeypatch.undo()
        committed_version = store.latest().version
        job(feed, store).awaitTermination()
        assert store.latest().version == committed_version
        return store.latest()

    return run


def split_into_unordered_batches(df, key: str, overlap: bool = True):
    """Split into two batches by key hash, sharing about a third of the rows if ``overlap``."""
    bucket = pmod(xxhash64(key), lit(3))
    return df.filter(bucket != 0), df.filter(bucket != 1 if overlap else bucket == 0)


def test_stock_ledger_alerts_and_audit_trail(spark, unruly_dir, run_with_crashes):
    requests, *tables = read_tables(
        spark, unruly_dir, "stock_requests", "inventory", "sale_details", "products"
    )
    first_batch, _ = split_into_batches(requests, "seq", 2)
    state = run_with_crashes(
        lambda *args: stock.keep_stock(*args, *tables), first_batch, requests
    )

    assert_matches_sql(
        state.read(posting.LEDGER).select(*LEDGER_REPORT_COLUMNS),
        streams_sql.LIVE_LEDGER,
        unruly_dir,
    )
    assert_matches_sql(
        state.read(stock.ALERTS), streams_sql.MIN_STOCK_CROSSINGS, unruly_dir
    )
    audit = collect_sorted_rows(state.read(posting.AUDIT), "seq", "leg", "audit_id")
    assert [audit_id for *_, audit_id in audit] == list(range(1, len(audit) + 1))


def test_late_request_with_unseen_seq_is_applied(spark, books, feed, store):
    sales = create_requests_df(spark, *[request("SALE", 1, 1, 4)] * 3)
    for batch in (sales.filter("seq != 2"), sales):
        feed.deliver(batch)
        stock.keep_stock(
            feed, store, books.read("inventory"), books.read("sale_details")
        ).awaitTermination()
    actual = collect_sorted_rows(store.read(posting.LEDGER), "seq", "verdict")
    assert actual == [(1, "OK"), (2, "SHORT"), (3, "OK")]


def test_request_volume(spark, unruly_dir, run_with_crashes):
    requests = open_table(spark, unruly_dir, "stock_requests")
    state = run_with_crashes(
        stock.count_requests, *split_into_unordered_batches(requests, "seq")
    )
    assert_matches_sql(
        stock.REQUEST_VOLUME.read(state), streams_sql.REQUEST_VOLUME, unruly_dir
    )


def test_watermark_drops_late_requests(spark, feed, store):
    sale = request("SALE", 1, 1, 4)
    for first_seq, ages_in_days in ((1, [0, 9]), (3, [0]), (4, [1, 9])):
        requests = [sale | {"ts": NOW - timedelta(days=age)} for age in ages_in_days]
        feed.deliver(create_requests_df(spark, *requests, first_seq=first_seq))
        stock.count_requests(feed, store, late_limit="2 days").awaitTermination()
    counts = collect_sorted_rows(
        stock.REQUEST_VOLUME.read(store.latest()), "hour_start", "request_count"
    )
    assert [((NOW - hour).days, count) for hour, count in counts] == [
        (9, 1),
        (1, 1),
        (0, 2),
    ]


def test_sales_summary(spark, unruly_dir, run_with_crashes):
    sources = warehouse.Sources.from_extract(spark, unruly_dir)
    job = partial(trade.keep_sales_summary, sources=sources)
    state = run_with_crashes(
        job, *split_into_unordered_batches(sources.sale_details, "line_id")
    )

    assert_matches_sql(
        state.read(warehouse.SUMMARY), warehouse_sql.MONTHLY_SALES_SUMMARY, unruly_dir
    )
    keys = collect_sorted_rows(state.read(warehouse.FACTS), "fact_key")
    assert len(keys) == len(set(keys))


def test_purchase_totals(spark, unruly_dir, run_with_crashes):
    lines, purchases = read_tables(spark, unruly_dir, "purchase_lines", "purchases")
    job = partial(trade.keep_purchase_totals, purchases=purchases)
    state = run_with_crashes(
        job, *split_into_unordered_batches(lines, "line_id", overlap=False)
    )
    assert_matches_sql(
        trade.PURCHASE_TOTALS.read(state), streams_sql.PURCHASE_TOTALS, unruly_dir
    )


def test_product_changes(spark, unruly_dir, run_with_crashes):
    updates, products = read_tables(spark, unruly_dir, "product_updates", "products")
    job = partial(trade.keep_products, products=products)
    state = run_with_crashes(job, *split_into_unordered_batches(updates, "update_id"))

    current_df = trade.PRODUCTS.read(state).select(*products.columns, "update_id")
    assert_matches_sql(current_df, streams_sql.CURRENT_PRODUCTS, unruly_dir)
    rejected_df = (
        updates.filter("sale_price <= purchase_price")
        .distinct()
        .selectExpr("*", "-20003")
    )
    assert collect_sorted_rows(
        state.read(pricing.UPDATE_QUARANTINE)
    ) == collect_sorted_rows(rejected_df)


def test_event_log(spark, unruly_dir, run_with_crashes):
    log = open_table(spark, unruly_dir, "event_log")
    state = run_with_crashes(
        event_log.keep_events, *split_into_unordered_batches(log, "log_id")
    )
    stored_ids = [
        collect_sorted_rows(state.read(name), "log_id")
        for name in (log_job.EVENTS, log_job.QUARANTINE)
    ]
    assert all(stored_ids)
    assert sorted(stored_ids[0] + stored_ids[1]) == collect_sorted_rows(log, "log_id")


def test_raw_log_lines_are_stored_exactly_once(spark, feed, run_with_crashes):
    def create_lines_df(*lines):
        return spark.createDataFrame(
            [(line,) for line in lines], "value string"
        ).coalesce(1)

    first_batch = create_lines_df('{"producto_id": 1}', "cut {")
    second_batch = create_lines_df('{"producto_id": 1}', "{}")
    job = partial(event_log.keep_events, FileStreamSource(feed.folder, "json"))
    state = run_with_crashes(
        lambda _, store: job(store),
        first_batch,
        second_batch,
        FileStreamSource(feed.folder, "text"),
    )
    events = collect_sorted_rows(state.read(log_job.EVENTS), "log_id", "product_id")
    assert events == [(1, 1), (3, 1), (4, None)]
    assert collect_sorted_rows(state.read(log_job.QUARANTINE)) == [(2, "cut {")]


def test_event_time_filter_is_pushed_down_to_signal_scan(
    spark, unruly_dir, feed, store, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    feed.deliver(open_table(spark, unruly_dir, "event_log"))
    with recorded_plans() as plans:
        event_log.match_alerts(feed, store).awaitTermination()
    assert re.search(r"stock_signals.*GreaterThanOrEqual\(event_time", "".join(plans))


def test_alerts_and_restocks(spark, unruly_dir, run_with_crashes):
    log = open_table(spark, unruly_dir, "event_log")
    state = run_with_crashes(
        event_log.match_alerts, *split_into_unordered_batches(log, "log_id")
    )
    assert_matches_sql(
        event_log.ALERT_RESTOCKS.read(state), streams_sql.ALERT_RESTOCKS, unruly_dir
    )


def test_running_query_processes_new_json_files(spark, store, tmp_path):
    feed = FileStreamSource(
        str(tmp_path / "inbox"), "json", interval="100 milliseconds"
    )
    feed.deliver(create_requests_df(spark, request("SALE", 1, 1, 4)))
    query = stock.count_requests(feed, store)
    try:
        query.processAllAvailable()
        feed.deliver(
            create_requests_df(
                spark, request("SALE", 1, 1, 4), request("SALE", 2, 1, 3)
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        stock.REQUEST_VOLUME.read(store.latest()), "request_count", "units"
    ) == [(2, 7)]


def test_stale_checkpoint_fails_instead_of_skipping_rows(spark, feed, store):
    with store.publish() as txn:
        txn.notes["numbers_last_batch"] = 5
    feed.deliver(spark.range(3))
    with pytest.raises(StreamingQueryException, match="checkpoint of numbers is older"):
        stream_df = feed.read(spark, spark.range(0).schema)
        feed.start(
            "numbers", stream_df, store, KeyedTable("numbers", ("id",)).merge
        ).awaitTermination()


def test_keyed_table_compaction_removes_superseded_rows(spark, store):
    table = KeyedTable("levels", ("id",), most_parts=2)
    for step in range(5):
        with store.publish() as txn:
            table.merge(txn, spark.range(step, step + 2).withColumn("step", lit(step)))
    assert collect_sorted_rows(table.read(store.latest())) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert store.latest().row_count("levels") == 6
    assert len(store.latest().tables["levels"].changes) == 1
