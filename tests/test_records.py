"""Tests for stock reports, lookups, upserts and constraint checks on the small shop dataset."""

from decimal import Decimal as D

import pytest

from tallyhouse.errors import DuplicateKeyError
from tallyhouse.functions.sql import register_sql_functions
from tallyhouse.jobs import quality
from tallyhouse.jobs.books import (
    correct_purchase_lines,
    open_books,
    recompute_purchase_totals,
    upsert_customers,
)
from tallyhouse.jobs.posting import record_purchases
from tallyhouse.operators import lookups, stock
from tallyhouse.operators.constraints import (
    ForeignKey,
    MaxDigits,
    MaxLength,
    NotNull,
    Unique,
)
from tests.shop import request, create_requests_df
from tests.support import collect_sorted_rows, table


def test_stock_reports(books):
    products = books.read("products")
    inventory = books.read("inventory")
    assert collect_sorted_rows(
        stock.stock_status(products, inventory).drop("name")
    ) == [
        (1, 10, "NORMAL"),
        (2, 30, "NORMAL"),
        (3, 8, "CRÍTICO"),
        (4, 0, "AGOTADO"),
        (5, 10, "NORMAL"),
        (6, 0, "AGOTADO"),
    ]
    assert collect_sorted_rows(
        stock.low_stock_alerts(products, inventory), "message"
    ) == [
        ("ALERTA: Producto: Monitor | Stock Actual: 0 | Mínimo Requerido: 3",),
        ("ALERTA: Producto: Silla | Stock Actual: 8 | Mínimo Requerido: 8",),
    ]
    assert collect_sorted_rows(stock.inventory_value(products, inventory)) == [
        (D("9750.00"),)
    ]


def test_sql_functions_accept_literals_and_work_in_filters(spark, books):
    register_sql_functions(books.read("products"), books.read("inventory"))
    result = spark.sql("""
        SELECT stock_total(5), stock_total(99), stock_status(3), stock_status(NULL),
               inventory_value()
    """)
    assert collect_sorted_rows(result) == [(10, 0, "CRÍTICO", "AGOTADO", 9750)]
    sold_out = spark.sql(
        "SELECT name FROM products WHERE stock_status(product_id) = 'AGOTADO'"
    )
    assert collect_sorted_rows(sold_out) == [("Archivador",), ("Monitor",)]


def test_lookups_accept_python_lists(books):
    headers = books.read("sale_headers")
    lines = books.read("sale_details")
    assert collect_sorted_rows(
        lookups.get_sales_by_invoice(headers, ["V-3", "v-1"]), "status"
    ) == [("ANULADA",)]
    matched_lines = collect_sorted_rows(
        lookups.get_sale_lines_by_invoice(headers, lines, ["V-1"]), "line_id"
    )
    assert matched_lines == [(1,), (2,)]
    assert collect_sorted_rows(
        stock.get_stock_by_warehouse(books.read("inventory"), [1, 5], [2, 3])
    ) == [(5, 2, 6)]


def test_upsert_overwrites_with_nulls_and_rejects_duplicate_keys(spark, books):
    changes = [(1, "Ana", None, None), (3, "Eva", "Ruiz", "0303")]
    with pytest.raises(DuplicateKeyError):
        upsert_customers(books, table(spark, "customers", changes + changes[:1]))

    _, counts = upsert_customers(books, table(spark, "customers", changes))
    assert counts == {"matched": 1, "inserted": 1}
    assert collect_sorted_rows(books.read("customers")) == [
        changes[0],
        (2, "Luis", None, "0202"),
        changes[1],
    ]


def test_recompute_purchase_totals_persists_results_and_is_idempotent(
    spark, unruly_dir, tmp_path
):
    books = open_books(spark, unruly_dir, str(tmp_path))
    changed_lines = books.read("purchase_lines").filter("quantity = 1")
    first_result, second_result = (
        recompute_purchase_totals(books, changed_lines) for _ in range(2)
    )
    assert not first_result.filter("NOT total <=> old_total").isEmpty()
    assert second_result.filter("NOT total <=> old_total").isEmpty()


def test_reassigning_line_updates_both_purchase_totals(spark, books):
    purchase = request("PURCHASE", 1, 1, 2, unit_price=D("10.00"))
    record_purchases(books, create_requests_df(spark, purchase, purchase, purchase))
    lines = [
        dict(line_id=1, purchase_id=2, subtotal=D("7.50")),
        dict(line_id=9, purchase_id=2),
    ]
    correct_purchase_lines(books, table(spark, "purchase_lines", lines))

    totals = collect_sorted_rows(books.read("purchases"), "purchase_id", "total")
    assert totals == [(1, 0), (2, D("27.50")), (3, 20)]
    assert books.latest().row_count("purchase_lines") == 4


def test_violation_counts_include_rules_with_no_violations(spark, shop_dir, store):
    rules = [
        NotNull("customers", "last_names"),
        Unique("products", "category_id"),
        ForeignKey("sale_details", "product_id", "categories"),
        MaxLength("products", "name", 10),
        MaxDigits("products", "sale_price", 3),
    ]
    report = quality.check_constraints(
        store, quality.read_validated_extract(spark, shop_dir), rules
    )
    assert dict(
        collect_sorted_rows(report.read(quality.VIOLATION_COUNTS), "rule", "violations")
    ) == {
        "NOT_NULL": 1,
        "UNIQUE": 4,
        "ORPHAN": 2,
        "LENGTH": 0,
        "PRECISION": 1,
    }
