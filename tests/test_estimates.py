"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.operators.estimates import approx_amount_quantiles, approx_best_sellers
from tallyhouse.plans import sales, sales_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "unruly_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(query: str, data_dir: str) -> dict:
    rows = [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_approx_distinct_customers_within_error_bounds(spark, folder):
    exact = query_exact_values(sales_sql.EXACT_DISTINCT_CUSTOMERS, folder)
    estimates = collect_sorted_rows(sales.approx_distinct_customers(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact)
    for category, period, line_count, estimate in estimates:
        exact_lines, exact_customers = exact[category, period]
        assert line_count == exact_lines
        assert abs(estimate - exact_customers) <= max(1, 0.04 * exact_customers)


def test_approx_amount_quantiles_within_error_bounds(spark, folder):
    exact = query_exact_values(sales_sql.SORTED_LINE_AMOUNTS, folder)
    estimates = collect_sorted_rows(sales.approx_amount_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact)
    for warehouse_id, year, line_count, *quantiles in estimates:
        (amounts,) = exact[warehouse_id, year]
        assert line_count == len(amounts)
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) <= (probability + 0.005) * line_count + 1
            )
            assert (
                bisect_right(amounts, amount) >= (probability - 0.005) * line_count - 1
            )


def test_quantiles_return_input_values_beyond_double_precision(spark):
    lines_df = spark.range(5).selectExpr(
        "1L AS warehouse_id",
        "timestamp_ntz'2026-01-01' AS sold_at",
        "299706476171234567.89 * id AS amount",
    )
    ((*_, p50, p90, p99),) = collect_sorted_rows(approx_amount_quantiles(lines_df))
    assert {(p50,), (p90,), (p99,)} <= set(collect_sorted_rows(lines_df, "amount"))


def test_approx_best_sellers_within_error_bounds(spark, folder):
    exact = query_exact_values(sales_sql.EXACT_PICKED_LINES, folder)
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sales.approx_best_sellers(spark, folder))
    }
    assert {
        key for key, (total, count) in exact.items() if count * 100 >= total
    } <= set(estimates)
    for key, (warehouse_lines, estimate) in estimates.items():
        total, count = exact[key]
        assert warehouse_lines == total
        assert abs(estimate - count) <= 0.002 * warehouse_lines
        assert count >= 0.006 * warehouse_lines


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END AS product_id"
    lines_df = spark.range(400_000).selectExpr("1L AS warehouse_id", product_expr)
    ((_, product_id, _, estimate),) = collect_sorted_rows(approx_best_sellers(lines_df))
    assert product_id == -1
    assert abs(estimate - 4000) <= 400
