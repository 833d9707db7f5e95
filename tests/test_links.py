"""Tests for graph and frequent itemset operators on inputs where naive algorithms don't scale."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tallyhouse.operators.baskets import find_frequent_itemsets
from tallyhouse.operators.identity import group_identities
from tallyhouse.operators.recall import get_first_deliveries, trace_deliveries
from tallyhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.shop import request, create_requests_df
from tests.support import collect_sorted_rows, table


def test_identity_resolution_handles_long_chains_and_skewed_keys(spark):
    chain = random.Random(4).sample(range(1000), 1000)
    # Synthetic document numbers: one per adjacent pair in the chain, plus one hot key.
    records = [
        (c, f"n-{link}") for link, pair in enumerate(pairwise(chain)) for c in pair
    ]
    records += [(c, "zx 1" if c % 2 else "ZX1") for c in range(2000, 5000)]
    records += [(7000, "SIN DATO"), (7001, "SIN DATO"), (7002, None)]
    customers_df = table(
        spark, "customers", [(c, None, None, doc_no) for c, doc_no in records]
    )

    groups = Counter(
        collect_sorted_rows(group_identities(customers_df), "group_id", "group_size")
    )
    assert groups == {
        (0, 1000): 1000,
        (2000, 3000): 3000,
        (7000, 1): 1,
        (7001, 1): 1,
        (7002, 1): 1,
    }


@pytest.mark.parametrize("slice_rows", [1_000_000, 60])
def test_traces_delivery_through_long_transfer_chain(spark, settings, slice_rows):
    settings({MIN_SLICE_ROWS_SETTING: slice_rows})
    early_transfer = request("TRANSFER", 1, 0, 1, to_warehouse_id=-1)
    chain = [
        request("TRANSFER", 1, src, 1, to_warehouse_id=src + 1) for src in range(200)
    ]
    direct_transfer = request("TRANSFER", 1, 0, 1, to_warehouse_id=150)
    requests_df = create_requests_df(
        spark, early_transfer, request("PURCHASE", 1, 0, 5), *chain, direct_transfer
    )

    hops = dict(
        collect_sorted_rows(
            trace_deliveries(get_first_deliveries(requests_df), requests_df),
            "warehouse_id",
            "hops",
        )
    )
    assert hops == {warehouse_id: warehouse_id for warehouse_id in range(201)} | {
        150: 1
    }


def test_oversized_baskets_count_toward_support_without_expansion(spark):
    rng = random.Random(6)
    small_baskets = [
        set(rng.choices(range(14), range(14, 0, -1), k=rng.randint(1, 6)))
        for _ in range(90)
    ]
    # One small basket each makes these products frequent; expansion would yield 36 billion triples.
    small_baskets += [{product} for product in range(14, 6000)]
    oversized_baskets = [set(range(start, 6000)) for start in range(4)]
    baskets = small_baskets + oversized_baskets
    lines = [
        dict(sale_id=sale, product_id=p)
        for sale, basket in enumerate(baskets)
        for p in basket
    ]
    lines_df = table(spark, "sale_details", lines + lines[:50] + [dict(sale_id=-1)])

    def compute_support(*products) -> float:
        return sum(basket.issuperset(products) for basket in baskets) / len(baskets)

    candidates = {
        s
        for basket in small_baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(basket), size)
    }
    expected = {
        ",".join(map(str, itemset)): compute_support(*itemset)
        / math.prod(map(compute_support, itemset))
        for itemset in candidates
        if round(compute_support(*itemset) * len(baskets)) >= 5
    }
    itemsets_df = find_frequent_itemsets(lines_df, max_size=4)
    assert dict(
        collect_sorted_rows(itemsets_df, "product_ids", "lift")
    ) == pytest.approx(expected)


def test_counts_are_exact_with_too_many_oversized_baskets_to_handle_separately(spark):
    rng = random.Random(7)
    baskets = [sorted(rng.sample(range(220), rng.randint(60, 150))) for _ in range(70)]
    lines = [
        dict(sale_id=sale, product_id=p)
        for sale, items in enumerate(baskets)
        for p in items
    ]
    pair_counts = Counter(
        f"{a},{b}" for basket in baskets for a, b in combinations(basket, 2)
    )
    itemsets_df = find_frequent_itemsets(
        table(spark, "sale_details", lines), max_size=2
    )
    expected = {pair: count for pair, count in pair_counts.items() if count >= 5}
    assert (
        dict(collect_sorted_rows(itemsets_df, "product_ids", "basket_count"))
        == expected
    )
