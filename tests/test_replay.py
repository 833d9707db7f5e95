"""Tests comparing the distributed replay with a sequential reference model."""

import random
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators import openings
from tallyhouse.operators import replay as replay_module
from tallyhouse.operators.ledger import (
    STOCK_KEY,
    build_audit_trail,
    compute_closing_inventory,
)
from tallyhouse.operators.replay import (
    replay,
    replay_additions,
    replay_counts,
    replay_sales,
)
from tallyhouse.sources.schemas import LONG, TEXT, TIME, table_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_small_df
from tests.clerks import MOVEMENT_KINDS, StockReferenceModel
from tests.shop import NOW
from tests.support import get_physical_plan, collect_sorted_rows, table

MOVEMENTS = table_schema(
    seq=LONG,
    line_id=LONG,
    ts=TIME,
    kind=TEXT,
    product_id=LONG,
    warehouse_id=LONG,
    to_warehouse_id=LONG,
    quantity=LONG,
)


def assert_replay_matches_reference(
    spark, stock: dict, movements: list[tuple], replay_fn=replay
):
    reference = StockReferenceModel(stock)
    rows = []
    for index, movement in enumerate(movements):
        # Timestamp order differs from seq order, and each pair of movements shares a timestamp.
        seq = 2 * (len(movements) - index // 2) + index % 2
        reference.apply(seq, *movement)
        rows.append((seq, 0, NOW + timedelta(microseconds=index // 2), *movement))
    inventory = table(
        spark, "inventory", [(*key, level, None) for key, level in stock.items()]
    )
    ledger = materialize(
        replay_fn(inventory, create_small_df(spark, rows + rows[::5], MOVEMENTS))
    )

    actual = collect_sorted_rows(
        ledger, "seq", "verdict", "stock_before", "stock_after"
    )
    assert actual == sorted(reference.verdicts)
    closing = collect_sorted_rows(
        compute_closing_inventory(inventory, ledger), *STOCK_KEY, "stock"
    )
    assert {
        (product, warehouse): level for product, warehouse, level in closing
    } == reference.stock
    audit = build_audit_trail(ledger)
    assert (
        collect_sorted_rows(
            audit, "audit_id", *STOCK_KEY, "stock_before", "stock_after"
        )
        == reference.audit
    )
    return reference


def test_rejected_sale_leaves_stock_unchanged(spark):
    sales = [("SALE", 1, 1, None, quantity) for quantity in (8, 5, 2)]
    reference = assert_replay_matches_reference(spark, {(1, 1): 10}, sales)
    assert [row[1:] for row in reference.verdicts] == [
        ("OK", 10, 2),
        ("SHORT", 2, 2),
        ("OK", 2, 0),
    ]


def test_stock_beyond_double_precision_stays_exact(spark):
    movements = [("TRANSFER", 1, 1, 2**62 + 1, 2**60 + 1), ("SALE", 1, 2, None, 1)]
    assert_replay_matches_reference(spark, {(1, 1): 2**61 + 3, (1, 2): None}, movements)


ids = st.sampled_from([1, 1, 1, 2, 2, 3])
id_strategy = st.sampled_from([1, 1, 1, 1, 2, 2, 3, None])
quantity_strategy = st.sampled_from([1, 1, 2, 3, 5, 8, 0, -1, None])
movement_strategy = st.tuples(
    st.sampled_from(MOVEMENT_KINDS * 3 + ["sale", None]),
    *[id_strategy] * 3,
    quantity_strategy
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(st.tuples(ids, ids), quantity_strategy),
    st.lists(movement_strategy, min_size=40, max_size=90),
)
def test_replay_matches_reference_for_arbitrary_movements(spark, stock, movements):
    assert_replay_matches_reference(spark, stock, movements)


@pytest.fixture
def trials(monkeypatch) -> list[int]:
    """Record the number of movements processed in each trial pass over the slices."""
    movement_counts, original_try = [], openings._try

    def try_spy(guesses, movements, order):
        movement_counts.append(movements.count())
        return original_try(guesses, movements, order)

    monkeypatch.setattr(openings, "_try", try_spy)
    return movement_counts


def generate_random_movements(weights: list[int], num_movements: int) -> list[tuple]:
    """Generate movements with the given ``MOVEMENT_KINDS`` weights, skewed 90% to one product."""
    rng = random.Random(3)
    products, randint = [1] * 9 + [2], rng.randint
    kinds = rng.choices(MOVEMENT_KINDS, weights, k=num_movements)
    return [
        (kind, rng.choice(products), randint(1, 4), randint(1, 4), randint(1, 9))
        for kind in kinds
    ]


@pytest.mark.parametrize(
    ("weights", "opening"),
    [
        pytest.param([15, 60, 15, 5, 5], {1: 40, 2: None, 3: -4}, id="everyday trade"),
        pytest.param([0, 1, 0, 0, 0], {1: 700, 2: 1500, 3: None}, id="selling off"),
        pytest.param([6, 3, 1, 0, 1], {1: 0}, id="piling up"),
        pytest.param(
            [0, 0, 1, 0, 0], dict.fromkeys([1, 2, 3, 4], 5000), id="ample transfers"
        ),
    ],
)
def test_skewed_product_converges_in_few_passes(
    spark, tiny_slices, trials, weights, opening
):
    stock = {(1, warehouse): level for warehouse, level in opening.items()}
    assert_replay_matches_reference(
        spark, stock, generate_random_movements(weights, 4000)
    )
    assert 1 <= len(trials) <= 5


@pytest.mark.parametrize(
    ("weights", "most_trials"),
    [([0, 0, 1, 0, 0], 0), ([1, 0, 300, 0, 0], 4)],
    ids=["only transfers", "mostly transfers"],
)
def test_non_converging_stock_is_propagated_through_each_slice_once(
    spark, tiny_slices, trials, monkeypatch, weights, most_trials
):
    """Transfers preserve errors in the estimated opening stock, so slices must run sequentially."""
    processed_seqs = []
    original_close = openings._close

    def close_spy(opening, movements, order):
        processed_seqs.extend(collect_sorted_rows(movements, "seq"))
        return original_close(opening, movements, order)

    monkeypatch.setattr(openings, "_close", close_spy)
    assert_replay_matches_reference(
        spark, {(1, 1): 30, (1, 2): 9}, generate_random_movements(weights, 4000)
    )
    assert len(trials) <= most_trials and sum(trials) <= 4 * 4000
    assert len(processed_seqs) == len(set(processed_seqs)) > 0


@pytest.fixture
def judged(monkeypatch) -> dict[str, set]:
    """Record the stock keys and history keys that reach the row-by-row pass."""
    seen_keys = {"stock": set(), "histories": set()}
    original_judge = replay_module.judge

    def judge_spy(stock, movements, *args):
        seen_keys["stock"].update(collect_sorted_rows(stock, *STOCK_KEY))
        seen_keys["histories"].update(
            collect_sorted_rows(movements, *openings.HISTORY_KEY)
        )
        return original_judge(stock, movements, *args)

    monkeypatch.setattr(replay_module, "judge", judge_spy)
    return seen_keys


def test_stock_without_movements_skips_python_udf(spark, judged):
    stock = {(product, warehouse): 5 for product in (1, 2) for warehouse in (1, 2, 3)}
    assert_replay_matches_reference(spark, stock, [("TRANSFER", 1, 1, 2, 4)])
    assert judged["stock"] == {(1, 1), (1, 2)}


def test_only_oversubscribed_stock_reaches_python_udf_grouped_by_stock_key(
    spark, judged
):
    stock = {(1, 1): 10, (1, 2): 99, (1, 3): None, (1, 4): 1}
    sales = [
        ("SALE", 1, warehouse, None, units)
        for warehouse in (1, 2, 3, 4)
        for units in (8, 5, 2)
    ]
    reference = assert_replay_matches_reference(spark, stock, sales, replay_sales)
    assert [row[1] for row in reference.verdicts[:3]] == ["OK", "SHORT", "OK"]
    assert judged["stock"] == judged["histories"] == {(1, 1), (1, 4)}


@pytest.mark.parametrize(
    ("kind", "run"), [("SALE", replay_sales), ("ADJUST", replay_counts)]
)
def test_single_kind_replay_handles_hot_stock_keys(spark, tiny_slices, kind, run):
    choose = random.Random(8).choice
    movements = [
        (kind, 1, choose([1, 2, 3, 4, None]), None, choose([1, 4, 0, -1]))
        for _ in range(400)
    ]
    assert_replay_matches_reference(
        spark, {(1, 1): 60, (1, 2): None, (1, 3): 10**6}, movements, run
    )


@pytest.mark.parametrize("kind", ["PURCHASE", "CANCEL"])
def test_replay_additions_uses_no_python_udf(spark, tiny_slices, kind):
    choose = random.Random(5).choice
    additions = [
        (kind, 1, choose([1, 2, 3, None]), None, choose([1, 4, 0])) for _ in range(200)
    ]

    def replay_and_check_plan(inventory, movements):
        ledger = replay_additions(inventory, movements, create_rows=kind == "PURCHASE")
        assert "Arrow" not in get_physical_plan(ledger)
        return ledger

    assert_replay_matches_reference(
        spark, {(1, 1): -3, (1, 2): None}, additions, replay_and_check_plan
    )
