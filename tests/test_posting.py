"""Tests for posting requests to the books of the small shop dataset."""

import re
from decimal import Decimal as D

import pytest
from pyspark import TaskContext

from tallyhouse.jobs import posting
from tallyhouse.jobs.books import open_books
from tallyhouse.operators.merge import split_into_batches
from tallyhouse.plans import movements_sql
from tallyhouse.sources.store import Transaction
from tallyhouse.sources.tables import open_table
from tests import shop
from tests.shop import NOW, request, create_requests_df
from tests.support import assert_matches_sql, recorded_plans, collect_sorted_rows
from tests.unruly import write_extract


def stock(books) -> dict:
    return {
        (product_id, warehouse_id): units
        for product_id, warehouse_id, units, _ in collect_sorted_rows(
            books.read("inventory")
        )
    }


def audit(books) -> list:
    columns = ("audit_id", "product_id", "warehouse_id", "stock_before", "stock_after")
    return [row[1:] for row in collect_sorted_rows(books.read(posting.AUDIT), *columns)]


def get_sale_statuses(books) -> dict:
    return dict(collect_sorted_rows(books.read("sale_headers"), "sale_id", "status"))


def test_purchase_writes_header_line_stock_and_audit(spark, books):
    invoice_fields = {"unit_price": D("900.00"), "supplier_id": 7, "invoice_no": "C-3"}
    requests = create_requests_df(
        spark,
        request("PURCHASE", 1, 1, 5, **invoice_fields),
        request("PURCHASE", 6, 2, 3),
    )
    posting.record_purchases(books, requests)

    assert collect_sorted_rows(books.read("purchases")) == [
        (1, 7, "C-3", 4500, NOW),
        (2, None, None, 0, NOW),
    ]
    assert collect_sorted_rows(books.read("purchase_lines")) == [
        (1, 1, 1, 1, 5, 900, 4500, NOW),
        (2, 2, 6, 2, 3, None, None, NOW),
    ]
    assert {(1, 1, 15, NOW), (6, 2, 3, NOW)} < set(
        collect_sorted_rows(books.read("inventory"))
    )
    assert audit(books) == [(1, 1, 10, 15)]


def test_large_total_is_stored_without_overflow(spark, books):
    requests = create_requests_df(
        spark, request("PURCHASE", 1, 1, 5 * 10**12, unit_price=D("900.01"))
    )
    posting.record_purchases(books, requests)
    assert collect_sorted_rows(books.read("purchases"), "total") == [
        (D("4500050000000000.00"),)
    ]


def test_sale_is_recorded_or_quarantined_with_reason(spark, books):
    invoice_fields = {
        "unit_price": D("20.00"),
        "customer_id": 2,
        "employee_id": 9,
        "invoice_no": "V-5",
    }
    requests = create_requests_df(
        spark,
        request("SALE", 2, 1, 2, **invoice_fields),
        request("SALE", 2, 1, 999_999),
        request("SALE", 2, None, 1),
        request("SALE", 2, 1, 0),
    )
    posting.record_sales(books, requests)

    assert collect_sorted_rows(books.read("sale_headers"))[4:] == [
        (5, 2, 9, "V-5", NOW, 40, "COMPLETADA", NOW)
    ]
    assert collect_sorted_rows(books.read("sale_details"))[6:] == [
        (7, 5, 2, 1, 2, 20, 40)
    ]
    assert audit(books) == [(2, 1, 30, 28)]
    assert collect_sorted_rows(
        books.read(posting.QUARANTINE), "seq", "reason", "error_code"
    ) == [
        (2, "insufficient stock", -20001),
        (3, "missing warehouse", None),
        (4, "quantity too small", None),
    ]


def test_transfers_audit_debits_and_credits_to_existing_rows(spark, books):
    requests = create_requests_df(
        spark,
        request("TRANSFER", 2, 1, 2, to_warehouse_id=2),
        request("TRANSFER", 2, 1, 999_999, to_warehouse_id=2),
        request("TRANSFER", 2, 2, 2, to_warehouse_id=2),
    )
    posting.transfer_stock(books, requests)

    assert (stock(books)[2, 1], stock(books)[2, 2]) == (28, 2)
    assert audit(books) == [(2, 1, 30, 28), (2, 2, 2, 0), (2, 2, 0, 2)]
    assert collect_sorted_rows(books.read(posting.QUARANTINE), "seq", "error_code") == [
        (2, -20002)
    ]


@pytest.mark.parametrize(
    ("skip_cancelled", "mice", "chairs"), [(False, 34, 9), (True, 32, 8)]
)
def test_repeated_cancellation_restocks_again_unless_skipped(
    spark, books, skip_cancelled, mice, chairs
):
    requests = create_requests_df(
        spark, *(request("CANCEL", sale_id=sale_id) for sale_id in (2, 2, 3, 99, None))
    )
    posting.cancel_sales(books, requests, skip_cancelled)

    assert (stock(books)[2, 1], stock(books)[3, 1]) == (mice, chairs)
    assert (2, 40, "ANULADA") in collect_sorted_rows(
        books.read("sale_headers"), "sale_id", "total", "status"
    )


def test_recorded_sale_is_cancelled_by_invoice_only_once(spark, books):
    posting.record_sales(
        books, create_requests_df(spark, request("SALE", 2, 1, 2, invoice_no="V-5"))
    )
    cancellations = [
        request("CANCEL", invoice_no=invoice_no) for invoice_no in ("V-5", "V-5", "v-5")
    ]

    first_result = posting.cancel_sales_by_invoice(
        books, create_requests_df(spark, *cancellations, first_seq=10)
    )
    second_result = posting.cancel_sales_by_invoice(
        books, create_requests_df(spark, cancellations[0], first_seq=20)
    )

    assert collect_sorted_rows(
        first_result.union(second_result), "seq", "outcome", "units_returned"
    ) == [
        (10, "CANCELLED", 2),
        (11, "ALREADY", 0),
        (12, "UNKNOWN", 0),
        (20, "ALREADY", 0),
    ]
    assert get_sale_statuses(books)[5] == "ANULADA"
    assert audit(books) == [(2, 1, 30, 28), (2, 1, 28, 30)]
    assert collect_sorted_rows(books.read(posting.CANCELLATION_QUARANTINE), "seq") == [
        (12,)
    ]


def test_cancellation_restocks_only_accepted_sales_for_resale(spark, books):
    requests = create_requests_df(
        spark,
        request("SALE", 1, 1, 10, invoice_no="A"),
        request("SALE", 1, 1, 5, invoice_no="A"),
        request("CANCEL", invoice_no="A"),
        request("SALE", 1, 1, 11, invoice_no="B"),
        request("SALE", 1, 1, 9, invoice_no="A"),
    )
    receipts = posting.record_and_cancel_sales(books, requests).receipts("SALE")

    assert collect_sorted_rows(
        receipts, "seq", "verdict", "cancelled_by", "status"
    ) == [
        (1, "OK", 3, "ANULADA"),
        (2, "SHORT", None, None),
        (4, "SHORT", None, None),
        (5, "OK", None, "COMPLETADA"),
    ]
    assert audit(books) == [(1, 1, 10, 0), (1, 1, 0, 10), (1, 1, 10, 1)]
    assert len(stock(books)) == len(shop.TABLES["inventory"])


def test_stock_counts_are_audited_by_net_change(spark, books):
    counts = [(3, 1, 15), (1, 1, 4), (1, 1, 10), (6, 1, 2)]
    requests = create_requests_df(
        spark, *(request("ADJUST", *count) for count in counts)
    )
    assert collect_sorted_rows(posting.record_counts(books, requests)) == [
        (3, 1, "ACTUALIZACION_STOCK", 8, 15)
    ]
    assert (6, 1) not in stock(books)


def test_new_sale_skips_id_referenced_by_orphan_lines(spark, tmp_path):
    lines = [*shop.TABLES["sale_details"], (7, 5, 1, 1, 1, None, None)]
    extract_dir = write_extract(tmp_path, shop.TABLES | {"sale_details": lines})
    books = open_books(spark, extract_dir, str(tmp_path / "books"))
    posting.record_sales(books, create_requests_df(spark, request("SALE", 2, 1, 1)))
    assert list(get_sale_statuses(books)) == [1, 2, 3, 4, 6]


def test_batch_posting_is_atomic_and_idempotent(spark, books, monkeypatch):
    requests = create_requests_df(
        spark, request("SALE", 2, 1, 2), request("CANCEL", sale_id=1)
    )
    original_write = Transaction.write

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "write", write_and_fail)
        with pytest.raises(OSError):
            posting.post_requests(books, requests)
    assert books.latest().version == 1

    posting.post_requests(books, requests)
    posting.post_requests(
        books,
        requests.union(
            create_requests_df(spark, request("SALE", 2, 1, 1), first_seq=3)
        ),
    )
    assert audit(books) == [
        (2, 1, 30, 28),
        (1, 1, 10, 11),
        (2, 1, 28, 30),
        (2, 1, 30, 29),
    ]
    assert [
        sale_id
        for sale_id, status in get_sale_statuses(books).items()
        if status != "ANULADA"
    ] == [2, 4, 5, 6]


def test_task_retries_do_not_post_duplicates(spark, books):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost this task")

    requests = create_requests_df(
        spark, request("SALE", 2, 1, 2), request("CANCEL", sale_id=2)
    ).coalesce(1)
    flaky_requests = requests.mapInArrow(fail_first_attempt, requests.schema)
    assert books.write_table("received", flaky_requests) == 2
    posting.post_requests(books, flaky_requests)
    assert audit(books) == [(2, 1, 30, 28), (2, 1, 28, 30)]


def test_sale_id_assigned_by_earlier_batch_is_not_cancellable_by_default(spark, books):
    posting.post_requests(books, create_requests_df(spark, request("SALE", 2, 1, 2)))
    posting.post_requests(
        books, create_requests_df(spark, request("CANCEL", sale_id=5), first_seq=2)
    )
    assert (get_sale_statuses(books)[5], stock(books)[2, 1]) == ("COMPLETADA", 28)


def test_incremental_batches_match_full_replay_inventory_and_audit_trail(
    spark, unruly_dir, tmp_path
):
    books = open_books(spark, unruly_dir, str(tmp_path))
    for batch in split_into_batches(
        open_table(spark, unruly_dir, "stock_requests"), "ts", 3
    ):
        posting.post_requests(books, batch)

    assert_matches_sql(
        books.read("inventory"), movements_sql.CLOSING_INVENTORY, unruly_dir
    )
    assert_matches_sql(books.read(posting.AUDIT), movements_sql.AUDIT_TRAIL, unruly_dir)
    for table_name in ("purchases", "purchase_lines", "sale_headers", "sale_details"):
        keys = [row[0] for row in collect_sorted_rows(books.read(table_name))]
        assert len(keys) == len(set(keys))


def test_unmatched_cancellation_is_quarantined_once(spark, books):
    posting.post_requests(
        books, create_requests_df(spark, request("SALE", 2, 1, 2, invoice_no="V-5"))
    )
    sale_refs = [{"sale_id": 5}, {"invoice_no": "V-5"}, {"sale_id": -7}, {"sale_id": 2}]
    cancellations = create_requests_df(
        spark, *(request("CANCEL", **sale_ref) for sale_ref in sale_refs), first_seq=2
    )
    for _ in range(2):
        posting.post_requests(books, cancellations.union(cancellations))
    assert collect_sorted_rows(
        books.read(posting.QUARANTINE), "seq", "sale_id", "verdict", "reason"
    ) == [
        (2, 5, "NO_SALE", "not a sale that the books were opened with"),
        (3, None, "NO_SALE", "missing sale id"),
        (4, -7, "NO_SALE", "unknown sale"),
    ]


def test_cancel_recorded_cancels_sales_from_earlier_and_current_batches(spark, books):
    posting.post_requests(books, create_requests_df(spark, request("SALE", 2, 1, 2)))
    requests = create_requests_df(
        spark,
        request("SALE", 2, 1, 3, invoice_no="V-6"),
        request("CANCEL", sale_id=5),
        request("CANCEL", invoice_no="V-6"),
        first_seq=2,
    )
    for _ in range(2):
        posting.post_requests(books, requests, cancel_recorded=True)
    assert get_sale_statuses(books)[5] == get_sale_statuses(books)[6] == "ANULADA"
    assert audit(books) == [
        (2, 1, 30, 28),
        (2, 1, 28, 25),
        (2, 1, 25, 27),
        (2, 1, 27, 30),
    ]
    assert books.read(posting.QUARANTINE).isEmpty()


def test_redelivered_stock_count_does_not_undo_later_sales(spark, books):
    count_request = create_requests_df(spark, request("ADJUST", 1, 1, 20))
    posting.record_counts(books, count_request)
    posting.record_sales(
        books, create_requests_df(spark, request("SALE", 1, 1, 5), first_seq=2)
    )
    assert posting.record_counts(books, count_request).isEmpty()
    assert stock(books)[1, 1] == 15
    assert audit(books) == [(1, 1, 10, 20), (1, 1, 20, 15)]


def test_cancellation_pushes_down_filters_and_writes_only_changed_rows(
    spark, books, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    initial_snapshot = books.latest()
    with recorded_plans() as plans:
        posting.cancel_sales(
            books, create_requests_df(spark, request("CANCEL", sale_id=2))
        )

    for table_name in ("sale_headers", "inventory"):
        table = books.latest().tables[table_name]
        assert table.parts == initial_snapshot.tables[table_name].parts
        assert [
            spark.read.parquet(f"{books.root}/{path}").count() for path in table.changes
        ] == [1]
    scans = re.findall(
        r"FileScan.*/sale_(?:headers|details)\.parquet.*", "\n".join(plans)
    )
    assert scans and all("GreaterThanOrEqual(sale_id,2)" in scan for scan in scans)
