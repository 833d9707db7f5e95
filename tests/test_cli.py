"""End-to-end tests for the command-line interface."""

from decimal import Decimal as D

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.pricing import update_products
from tests.shop import NOW, request, create_requests_df
from tests.support import at, collect_sorted_rows, table


def test_pipeline_runs_from_extract_to_warehouse_load(
    spark, shop_dir, tmp_path, capsys
):
    books_dir, warehouse_dir, feed_dir = (
        str(tmp_path / name) for name in ("books", "warehouse", "feed")
    )
    sale = request("SALE", 3, 1, 2, unit_price=D("80.05"), customer_id=3)
    create_requests_df(spark, sale).write.parquet(f"{feed_dir}/requests")
    new_customer = (1, NOW, 3, "Eva", None, "0303")
    table(spark, "customer_updates", [new_customer]).write.parquet(
        f"{feed_dir}/customers"
    )
    table(spark, "product_updates", []).write.parquet(f"{feed_dir}/products")

    for command in (
        ["check", shop_dir, str(tmp_path / "report")],
        ["open-books", shop_dir, books_dir],
        ["update-customers", books_dir, f"{feed_dir}/customers"],
        ["update-products", books_dir, f"{feed_dir}/products", "--strict"],
        ["post", books_dir, f"{feed_dir}/requests"],
        ["reprice", books_dir, "3", "2.5"],
        ["mark-down", books_dir, NOW.isoformat()],
        ["load", books_dir, warehouse_dir, "--by-line"],
        ["refresh", warehouse_dir],
        ["compact", warehouse_dir, "fact_sales", "date_key"],
        ["show", warehouse_dir],
        ["show", warehouse_dir, "--table", "dim_product"],
    ):
        assert main(command) == 0
    stdout = capsys.readouterr().out
    assert "fact_sales: 5 rows" in stdout
    assert "82.05" in stdout


def test_rejected_command_prints_error_and_exits_nonzero(books, capsys):
    assert main(["reprice", books.root, "1", "-5"]) == 1
    assert capsys.readouterr().err.startswith(
        "error -20003: the new sale price of product 6"
    )


@pytest.mark.parametrize(
    "command", ["reprice books 1 abc", "query stock.nope data", "query x data"]
)
def test_invalid_argument_is_a_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "usage:" in capsys.readouterr().err


def test_query_writes_result_to_parquet(spark, shop_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(["query", "stock.inventory_value", shop_dir, "--output", output_dir]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(9750,)]


@pytest.mark.parametrize(
    ("command", "named"),
    [("post --cancel-recorded", {"invoice_no": "V-5"}), ("cancel", {"sale_id": 5})],
)
def test_posted_sale_can_be_cancelled(spark, books, tmp_path, command, named):
    sale_dir = str(tmp_path / "sale")
    cancellation_dir = str(tmp_path / "cancellation")
    create_requests_df(spark, request("SALE", 2, 1, 2, invoice_no="V-5")).write.parquet(
        sale_dir
    )
    create_requests_df(spark, request("CANCEL", **named), first_seq=2).write.parquet(
        cancellation_dir
    )
    assert main(["post", books.root, sale_dir]) == 0
    assert main([*command.split(), books.root, cancellation_dir]) == 0
    assert (5, "ANULADA") in collect_sorted_rows(
        books.read("sale_headers"), "sale_id", "status"
    )
    assert (2, 30) in collect_sorted_rows(
        books.read("inventory"), "product_id", "stock"
    )


def test_late_arriving_update_does_not_overwrite_newer_record(spark, books, tmp_path):
    for update_id, (day, price, name) in enumerate(
        [("08-01", 50, "Eva"), ("07-01", 40, "Ada")]
    ):
        change = (update_id, at(f"2026-{day}"))
        feed_dir = str(tmp_path / day)
        product = (*change, 2, "Mouse", 2, D(10), D(price), 10, "ACTIVO")
        outcomes_df = update_products(books, table(spark, "product_updates", [product]))
        assert collect_sorted_rows(outcomes_df, "price_after") == [(50,)]
        table(spark, "customer_updates", [(*change, 1, name, None, "1")]).write.parquet(
            feed_dir
        )
        assert main(["update-customers", books.root, feed_dir]) == 0
    assert collect_sorted_rows(
        books.read("products").filter("product_id = 2"), "sale_price"
    ) == [(50,)]
    assert collect_sorted_rows(books.read("customers"), "first_names") == [
        ("Eva",),
        ("Luis",),
    ]
