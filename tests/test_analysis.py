"""Boundary tests for the sales and stock analyses, with hand-computed expected results."""

from datetime import date
from decimal import Decimal as D

import pyarrow as pa
import pytest

from tallyhouse.operators import purchasing, replenishment, sales
from tests.support import assert_same_rows, at, collect_sorted_rows, table

DAY = at("2026-06-10")


def sold(spark, *lines: dict):
    headers = [dict(sale_id=1, sold_at=DAY, status="COMPLETADA")]
    details = [dict(line_id=n, sale_id=1, **line) for n, line in enumerate(lines)]
    return sales.get_sold_lines(
        table(spark, "sale_headers", headers), table(spark, "sale_details", details)
    )


def delivered(spark, *layers: tuple):
    """Create deliveries of product 1 from (timestamp, quantity, unit price) tuples."""
    headers = [
        dict(purchase_id=n, purchased_at=layer[0]) for n, layer in enumerate(layers)
    ]
    lines = [
        dict(
            line_id=n, purchase_id=n, product_id=1, quantity=quantity, unit_price=price
        )
        for n, (_, quantity, price) in enumerate(layers)
    ]
    return purchasing.get_deliveries(
        table(spark, "purchases", headers), table(spark, "purchase_lines", lines)
    )


@pytest.mark.parametrize(
    ("leader", "rest", "expected"), [("80", "20", "B"), ("80.02", "20.01", "A")]
)
def test_abc_class_changes_exactly_at_cumulative_share_threshold(
    spark, leader, rest, expected
):
    lines_df = sold(
        spark,
        dict(product_id=1, subtotal=D(leader)),
        dict(product_id=2, subtotal=D(rest)),
    )
    products_df = table(spark, "products", [dict(product_id=n) for n in (1, 2, 3)])
    classes_df = sales.assign_abc_classes(
        lines_df, products_df, table(spark, "inventory", [])
    )
    assert collect_sorted_rows(classes_df, "position", "abc_class") == [
        (1, "A"),
        (2, expected),
        (3, "C"),
    ]


def test_gross_margin_uses_latest_delivery_cost_as_of_sale_time(spark):
    later = at("2026-06-10T00:00:00.000001")
    layers_df = delivered(
        spark, (DAY, 1, D(3)), (DAY, 1, D(4)), (DAY, 0, D(5)), (later, 1, D(6))
    )
    lines_df = sold(spark, dict(product_id=1, quantity=2, subtotal=D(8)))
    margins_df = sales.compute_gross_margin(
        lines_df, layers_df, table(spark, "products", [])
    )
    assert collect_sorted_rows(margins_df, "cost", "margin", "loss_lines") == [
        (8, 0, 1)
    ]


def test_fifo_values_stock_from_newest_layers_including_partial_layer(spark):
    times = [at(f"2026-0{month}-01") for month in (1, 2, 3, 4)]
    layers_df = delivered(
        spark, *zip(times, [9, 4, 5, 3], [D(1), D(10), None, D(100)], strict=True)
    )
    products_df = table(spark, "products", [dict(product_id=1)])
    inventory_df = table(spark, "inventory", [(1, 1, 7, None), (1, 2, -2, None)])
    valuation_df = purchasing.compute_fifo_inventory_value(
        products_df, inventory_df, layers_df
    )
    assert collect_sorted_rows(valuation_df) == [(1, 5, 5, 320, times[1], None)]


def test_rebalance_allocates_largest_surplus_to_largest_deficit_first(spark):
    stock_levels = {1: 3, 2: 7, 3: 0, 4: 1, 5: -1}
    demand = {3: 5, 4: 9, 5: 50}
    inventory_df = table(
        spark, "inventory", [(1, w, n, None) for w, n in stock_levels.items()]
    )
    lines_df = sold(
        spark,
        *(dict(product_id=1, warehouse_id=w, quantity=n) for w, n in demand.items()),
    )
    transfers_df = replenishment.suggest_rebalance_transfers(
        inventory_df, lines_df, date(2026, 7, 1)
    )
    assert collect_sorted_rows(transfers_df) == [
        (1, 1, 3, 2),
        (1, 1, 4, 1),
        (1, 2, 4, 7),
    ]


def test_duplicate_sales_ignore_line_order_but_not_line_counts_or_null_positions(spark):
    a, b, b_swapped = (1, 2), (None, 5), (5, None)
    baskets = {1: [a, a, b], 2: [b, a, a], 3: [a, b, b], 4: [a, a, b_swapped]}
    headers = [
        dict(sale_id=n, customer_id=1, sold_at=DAY, status="PENDIENTE") for n in baskets
    ]
    lines = [
        dict(sale_id=n, product_id=p, quantity=q)
        for n in baskets
        for p, q in baskets[n]
    ]
    duplicates_df = sales.find_duplicate_sales(
        table(spark, "sale_headers", headers), table(spark, "sale_details", lines)
    )
    assert collect_sorted_rows(duplicates_df) == [(2, 1, 3, False)]


@pytest.mark.parametrize(
    "other",
    [{"a": [1, 3]}, {"a": [1]}, {"a": [1, 2, 2]}, {"b": [1, 2]}, {"a": [1.0, 2.0]}],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1, 2]}), pa.table(other))
