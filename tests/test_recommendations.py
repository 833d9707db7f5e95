"""Tests for join strategy and partitioning in product recommendations."""

import pytest

from tallyhouse.models import recommendations
from tests.shuffles import NO_BROADCAST_CONF, get_shuffles
from tests.support import collect_sorted_rows


@pytest.fixture
def trade(spark):
    """Return sales, products and inventory DataFrames.

    Customer n has purchased the first n products. Two products have no category.
    """
    sold_lines = spark.range(1, 25).selectExpr(
        "id customer_id", "explode(sequence(1L, id)) product_id"
    )
    products = spark.range(1, 27).selectExpr(
        "id product_id",
        "IF(id IN (22, 25), NULL, id % 2) category_id",
        "'ACTIVO' status",
    )
    return (
        sold_lines,
        products,
        products.selectExpr("product_id", "1L warehouse_id", "1L stock"),
    )


def test_top_ranked_products_are_broadcast(trade, settings, capsys):
    settings(NO_BROADCAST_CONF)
    recommendations_df = recommendations.recommend_products(*trade)
    recommendations_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert (
        sum("BroadcastHashJoin" in line and "rank#" in line for line in plan_lines) == 2
    )
    shuffle_keys = {"customer_id", "product_id"}
    assert (shuffle_keys, shuffle_keys | {"weight"}) in get_shuffles(recommendations_df)


def test_recommendations_are_unchanged_beyond_broadcast_rank_limit(trade, monkeypatch):
    expected = collect_sorted_rows(recommendations.recommend_products(*trade))
    assert len(expected) == sum(
        min(5, 26 - num_purchased) for num_purchased in range(1, 25)
    )
    monkeypatch.setattr(recommendations, "_HEAD_RANKS", 4)
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 100)
    assert collect_sorted_rows(recommendations.recommend_products(*trade)) == expected
