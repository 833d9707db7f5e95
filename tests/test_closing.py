"""Multi-batch tests for cancellation by invoice, the shared audit trail and the period close."""

import random
from datetime import date, timedelta
from decimal import Decimal as D
from itertools import pairwise

import pytest

from tallyhouse.jobs import closing, posting
from tallyhouse.jobs.books import open_books
from tallyhouse.operators import pricing
from tallyhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tallyhouse.plans import movements, warehouse
from tests import shop
from tests.clerks import (
    ClosingReferenceModel,
    PostingReferenceModel,
    read_deduplicated_records,
)
from tests.shop import NOW, request, create_requests_df
from tests.support import (
    FULL_PLAN_PATHS_CONF,
    at,
    recorded_plans,
    collect_sorted_rows,
    count_table_scans,
    table,
)
from tests.unruly import DirtyDataGenerator, write_extract

FEED_SORT_KEYS = {
    "product_updates": ("changed_at", "update_id"),
    "customer_updates": ("changed_at", "update_id"),
    "stock_requests": ("ts", "seq"),
}


@pytest.fixture(scope="module")
def summer_dir(tmp_path_factory) -> str:
    """Write a dirty extract with three months of feeds, where most cancellations lack a sale ID."""
    tables = DirtyDataGenerator(seed=2).tables()

    def randomize_timestamp(row: tuple) -> tuple:
        days = random.Random(row[0]).randrange(-20, 50)
        return row[0], at("2026-08-01") + timedelta(days=days), *row[2:]

    tables |= {
        name: list(map(randomize_timestamp, tables[name])) for name in FEED_SORT_KEYS
    }
    requests = tables["stock_requests"]
    tables["stock_requests"] = [
        (*row[:-1], None) if row[0] % 4 else row for row in requests
    ]
    return write_extract(tmp_path_factory.mktemp("summer"), tables)


def assert_outcomes_match_reference(
    spark, data_dir: str, num_batches: int
) -> list[tuple]:
    model = PostingReferenceModel(data_dir)
    for row in read_deduplicated_records(data_dir, "stock_requests", "ts", "seq"):
        model.post(row, by_invoice=True)
    outcomes = collect_sorted_rows(
        movements.cancel_posted_sales(spark, data_dir, num_batches)
    )
    assert outcomes == sorted(map(tuple, model.outcomes.values()))
    return outcomes


def assert_audit_trail_matches_reference(spark, data_dir: str) -> None:
    model = PostingReferenceModel(data_dir)
    requests = read_deduplicated_records(data_dir, "stock_requests", "ts", "seq")
    for kind in ("ADJUST", "PURCHASE", "TRANSFER", "SALE", "CANCEL"):
        for row in requests:
            if row["kind"] == kind:
                model.post(row, by_invoice=False)
    audit_df = movements.shared_audit_trail(spark, data_dir).drop("action")
    assert list(map(tuple, audit_df.collect())) == model.trail[::-1]


def assert_closing_metrics_match_reference(spark, data_dir: str) -> None:
    model = ClosingReferenceModel(data_dir)
    expected = []
    feeds = [
        (read_deduplicated_records(data_dir, name, *keys), keys[0])
        for name, keys in FEED_SORT_KEYS.items()
    ]
    periods = pairwise([date.min, date(2026, 8, 1), date(2026, 9, 1), date.max])
    for run, (start, end) in enumerate(periods, start=1):
        period_feeds = (
            [row for row in rows if start <= row[ts_col].date() < end]
            for rows, ts_col in feeds
        )
        expected.append((run, *model.close(*period_feeds)))
    assert collect_sorted_rows(warehouse.month_end_close(spark, data_dir)) == expected


@pytest.mark.parametrize(("batches", "slice_rows"), [(1, 30), (3, 10**6)])
def test_cancellation_by_invoice_is_independent_of_batch_count_and_slice_size(
    spark, summer_dir, settings, batches, slice_rows
):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows, "spark.sql.shuffle.partitions": 3})
    outcomes = assert_outcomes_match_reference(spark, summer_dir, batches)
    assert sum(cancelled_by is not None for *_, cancelled_by in outcomes) >= 5


def test_separate_jobs_share_one_sequential_audit_trail(spark, unruly_dir):
    assert_audit_trail_matches_reference(spark, unruly_dir)


def test_closing_metrics_match_reference_model_over_three_periods(spark, summer_dir):
    assert_closing_metrics_match_reference(spark, summer_dir)


def test_cancellation_restocks_for_later_requests_and_early_cancellation_is_unmatched(
    spark, books
):
    requests_df = create_requests_df(
        spark,
        request("CANCEL", invoice_no="B"),
        request("SALE", 1, 1, 10, invoice_no="V-1"),
        request("SALE", 1, 1, 5, invoice_no="V-1"),
        request("CANCEL", invoice_no="V-1"),
        request("TRANSFER", 1, 1, 11, to_warehouse_id=2),
        request("SALE", 1, 2, 4, invoice_no="B"),
        request("CANCEL", invoice_no="V-3"),
    )
    for _ in range(2):
        posting.post_requests(books, requests_df, by_invoice=True)

    assert collect_sorted_rows(posting.request_outcomes(books.latest())) == [
        (1, "UNMATCHED", None, 0, None),
        (2, "OK", 0, 0, 4),
        (3, "SHORT", 0, 0, None),
        (4, "OK", None, 13, None),
        (5, "OK", 0, 0, None),
        (6, "OK", 7, 0, None),
        (7, "UNMATCHED", None, 0, None),
    ]
    cancelled_df = books.read("sale_headers").filter("status = 'ANULADA'")
    assert collect_sorted_rows(cancelled_df, "sale_id") == [(1,), (3,), (5,)]
    assert collect_sorted_rows(books.read(posting.AUDIT).filter("seq = 4"), "leg") == [
        (1,),
        (2,),
        (7,),
    ]
    assert collect_sorted_rows(books.read(posting.QUARANTINE), "seq", "reason") == [
        (1, "no standing sale of that invoice"),
        (3, "insufficient stock"),
        (7, "no standing sale of that invoice"),
    ]


def test_close_period_resumes_after_failure_and_is_idempotent(
    spark, books, monkeypatch
):
    sale = request("SALE", 1, 1, 6, unit_price=D("1000.00"), customer_id=3)
    feeds = closing.Feeds(
        table(
            spark,
            "product_updates",
            [(1, NOW, 2, "Mouse", 2, D(30), D(20), 10, "ACTIVO")],
        ),
        table(spark, "customer_updates", [(1, NOW, 3, "Eva", None, "0303")]),
        create_requests_df(spark, sale),
    )

    def raise_connection_error(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(closing, "inventory_value", raise_connection_error)
        closing.close_period(books, 1, feeds)
    assert closing.ALERTS not in books.latest()

    for _ in range(2):
        assert collect_sorted_rows(closing.close_period(books, 1, feeds)) == [
            (1, 1, 5, 4350, 3, 5, 3, 4, D("7310.15"))
        ]
    assert collect_sorted_rows(books.read(closing.ALERTS), "run", "product_id") == [
        (1, 1),
        (1, 3),
        (1, 6),
    ]
    row_counts = {
        "fact_sales": 5,
        "sale_headers": 5,
        "stock_audit": 1,
        "product_update_quarantine": 1,
    }
    assert {name: books.read(name).count() for name in row_counts} == row_counts


def test_dirty_batch_is_scanned_three_times_and_sale_ids_are_assigned_once(
    spark, books, settings, tmp_path
):
    requests_df = create_requests_df(
        spark,
        request("SALE", 1, 1, 2),
        request("SALE", 1, 1, 3, invoice_no="A"),
        request("SALE", None, 1, 1, invoice_no="A"),
        request(None, 1, 1, 1, invoice_no="A"),
        request("CANCEL"),
        request("CANCEL", invoice_no="A"),
        request("CANCEL", sale_id=2),
    )
    path = str(tmp_path / "stock_requests.parquet")
    requests_df.union(requests_df).write.parquet(path)
    settings(FULL_PLAN_PATHS_CONF)
    with recorded_plans("collect", "count") as plans:
        posting.post_requests(books, spark.read.parquet(path), by_invoice=True)

    assert collect_sorted_rows(posting.request_outcomes(books.latest())) == [
        (1, "OK", 8, 0, None),
        (2, "OK", 5, 0, 6),
        (3, "INVALID", None, 0, None),
        (4, "INVALID", None, 0, None),
        (5, "UNMATCHED", None, 0, None),
        (6, "OK", None, 3, None),
        (7, "OK", None, 2, None),
    ]
    new_sales_df = books.read("sale_headers").filter("sale_id > 4")
    assert collect_sorted_rows(new_sales_df, "sale_id", "status") == [
        (5, "COMPLETADA"),
        (6, "ANULADA"),
    ]
    returns_df = books.read(posting.LEDGER).filter("kind = 'CANCEL'")
    assert collect_sorted_rows(returns_df, "seq", "line_id", "cancelled_by") == [
        (6, 8, None),
        (7, 3, None),
    ]
    assert count_table_scans("stock_requests", plans) == 3
    # One range-partitioned plan each for sales, purchases and audit rows.
    assert sum("rangepartitioning" in plan for plan in plans) == 3


def test_closing_metrics_scan_dirty_inventory_once_and_skip_monthly_sales(
    spark, settings, tmp_path, monkeypatch
):
    dirty_rows = {
        "products": [shop.TABLES["products"][2]],
        "inventory": [(6, 1, None, NOW), (None, 1, 5, NOW), *[(2, 2, 1, NOW)] * 2],
    }
    tables = {
        name: rows + dirty_rows.get(name, []) for name, rows in shop.TABLES.items()
    }
    data_dir = write_extract(tmp_path, tables)
    books = open_books(spark, data_dir, str(tmp_path / "books"))
    feeds = closing.Feeds.from_folder(spark, data_dir)
    validation_calls = []
    monkeypatch.setattr(
        pricing, "judge_product_updates", lambda *args: validation_calls.append(args)
    )
    # Stub out posting: there are no requests, and its inventory scans would inflate the count.
    monkeypatch.setattr(closing, "post_requests", lambda *_, **__: None)
    settings(FULL_PLAN_PATHS_CONF)
    with recorded_plans("collect") as plans:
        metrics_df = closing.close_period(books, 1, feeds)

    assert collect_sorted_rows(metrics_df, "inventory_value", "revenue") == [
        (10170, D("1310.15"))
    ]
    alerts = collect_sorted_rows(
        books.read(closing.ALERTS), "product_id", "total_stock"
    )
    assert alerts == [(3, 8), (3, 8), (6, 0)]
    assert (
        count_table_scans("inventory", plans),
        count_table_scans("monthly_sales", plans),
        validation_calls,
    ) == (1, 0, [])


def test_closing_empty_books_returns_zero_metrics(spark, empty_dir, tmp_path):
    books = open_books(spark, empty_dir, str(tmp_path))
    metrics_df = closing.close_period(
        books, 1, closing.Feeds.from_folder(spark, empty_dir)
    )
    assert collect_sorted_rows(metrics_df) == [(1, 0, 0, 0, 0, 0, 0, 0, 0)]
