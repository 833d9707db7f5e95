"""Tests for price changes on the small shop dataset and the underlying arithmetic."""

from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col

from tallyhouse.errors import PriceRuleViolationError
from tallyhouse.functions.money import apply_repeated_discounts, from_cents, to_cents
from tallyhouse.jobs import pricing
from tallyhouse.operators.catalog import get_price_list
from tallyhouse.sources.schemas import LONG, PRICE, table_schema
from tallyhouse.sources.tables import create_small_df
from tests.shop import NOW
from tests.support import at, collect_sorted_rows, table


def prices(books) -> dict:
    rows = collect_sorted_rows(books.read("products"), "product_id", "sale_price")
    return {product_id: str(price) for product_id, price in rows}


def test_repricing_rounds_half_up_and_skips_inactive_products(books):
    pricing.reprice_category(books, 3, 10)
    price_list = get_price_list(books.read("products"), category_id=3)
    assert collect_sorted_rows(price_list, "product_id", "sale_price") == [
        (3, D("88.06")),
        (4, D("45.00")),
    ]
    assert collect_sorted_rows(
        get_price_list(books.read("products"), product_id=2), "sale_price"
    ) == [(20,)]


@pytest.mark.parametrize(
    "percent", [-5, "9000000"], ids=["down to cost", "too many digits"]
)
def test_single_violation_rejects_entire_repricing(books, percent):
    original_prices = prices(books)
    with pytest.raises(PriceRuleViolationError) as exc_info:
        pricing.reprice_category(books, 1, percent)
    assert exc_info.value.code == -20003
    assert prices(books) == original_prices


def test_non_strict_repricing_quarantines_only_invalid_prices(books):
    pricing.reprice_category(books, 1, -5, strict=False)
    assert (prices(books)[1], prices(books)[6]) == ("1140.00", "100.00")
    assert collect_sorted_rows(books.read(pricing.REPRICING_QUARANTINE)) == [
        (6, 95, -20003)
    ]


def test_repricing_sequence_continues_from_last_accepted_prices(books):
    repriced = pricing.reprice_all_categories(books, [-5, 10, -5])
    assert dict(collect_sorted_rows(repriced, "category_id", "outcomes")) == {
        1: "RAA",
        2: "AAA",
        3: "AAA",
    }
    assert (prices(books)[6], prices(books)[2], prices(books)[4]) == (
        "104.50",
        "19.86",
        "45.00",
    )
    assert collect_sorted_rows(books.read(pricing.REFUSED_REPRICINGS)) == [
        (1, 1, "-5", -20003)
    ]


def test_markdowns_compound_per_warehouse_and_cutoff_is_exclusive(books):
    pricing.mark_down_stale_products(books, NOW)
    assert (prices(books)[5], prices(books)[3]) == ("8.15", "80.05")
    assert collect_sorted_rows(
        books.read(pricing.MARKDOWN_NOTICES), "product_id", "idle_since"
    ) == [
        (5, at("2025-12-01").date()),
        (5, at("2026-01-15").date()),
    ]


def test_invalid_markdown_is_quarantined_or_raises_in_strict_mode(books):
    original_prices = prices(books)
    with pytest.raises(PriceRuleViolationError):
        pricing.mark_down_stale_products(
            books, NOW, days=179, factor=D("0.7"), strict=True
        )
    assert prices(books) == original_prices

    pricing.mark_down_stale_products(books, NOW, days=179, factor=D("0.7"))
    assert prices(books) == original_prices | {3: "56.04"}
    quarantined = collect_sorted_rows(
        books.read(pricing.MARKDOWN_QUARANTINE), "product_id", "error_code"
    )
    assert quarantined == [(5, -20003)]
    assert collect_sorted_rows(books.read(pricing.MARKDOWN_NOTICES), "product_id") == [
        (3,)
    ]


def test_update_below_cost_is_quarantined_or_raises_in_strict_mode(spark, books):
    below_cost = (1, NOW, 2, "Mouse", 2, D("10.00"), D("5.00"), 10, "ACTIVO")
    new_product = (2, NOW, 7, "Lámpara", 3, None, D("12.00"), 1, "ACTIVO")
    updates = table(spark, "product_updates", [below_cost, below_cost, new_product])
    original_prices = prices(books)
    with pytest.raises(PriceRuleViolationError):
        pricing.update_products(books, updates, strict=True)
    assert prices(books) == original_prices

    pricing.update_products(books, updates)
    assert prices(books) == original_prices | {7: "12.00"}
    quarantined = collect_sorted_rows(
        books.read(pricing.UPDATE_QUARANTINE), "update_id", "error_code"
    )
    assert quarantined == [(1, -20003)]


@pytest.mark.parametrize("factor", [D("0.90"), D("0.5"), D("0.985")])
def test_repeated_discounts_match_iterative_calculation(spark, factor):
    cases = []
    for start_price in map(
        D, ["0.00", "0.01", "0.06", "10.05", "-10.05", "99999999.99"]
    ):
        price = start_price
        for num_discounts in range(3001):
            if num_discounts in (0, 1, 2, 7, 150, 204, 3000):
                cases.append((start_price, num_discounts, price))
            price = (price * factor).quantize(D("0.01"), ROUND_HALF_UP)
    df = create_small_df(
        spark, cases, table_schema(start=PRICE, cuts=LONG, expected=PRICE)
    )
    discounted_price = from_cents(
        apply_repeated_discounts(to_cents(col("start")), col("cuts"), factor)
    )
    assert collect_sorted_rows(df.select("start", "cuts", discounted_price)) == sorted(
        cases
    )
