"""Tests for the warehouse load, using the sample shop dataset."""

import json
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col, upper, when

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.jobs import warehouse
from tallyhouse.jobs.warehouse import (
    COUNTS,
    FACTS,
    SUMMARY,
    Sources,
    load_warehouse,
    read_star,
)
from tallyhouse.operators import skew, star
from tallyhouse.operators.cancellations import mark_cancelled
from tallyhouse.plans.warehouse import load_fact_sales
from tallyhouse.sources.schemas import STAR_SCHEMAS
from tests import shop
from tests.shop import request, create_requests_df
from tests.shuffles import NO_BROADCAST_CONF, get_shuffle_keys
from tests.support import (
    FULL_PLAN_PATHS_CONF,
    at,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    count_table_scans,
    table,
)


@pytest.fixture
def sources(spark, shop_dir) -> Sources:
    return Sources.from_extract(spark, shop_dir)


def append_source_rows(sources: Sources, **rows_by_table: list) -> Sources:
    spark = sources.products.sparkSession
    updated_tables = {
        name: getattr(sources, name).union(table(spark, name, rows))
        for name, rows in rows_by_table.items()
    }
    return replace(sources, **updated_tables)


def collect_star_tables(state) -> dict:
    return {name: collect_sorted_rows(state.read(name)) for name in STAR_SCHEMAS}


def test_load_populates_star_schema_and_is_idempotent(spark, shop_dir, store):
    first = warehouse.run_etl(spark, shop_dir, store.root)
    second = warehouse.run_etl(spark, shop_dir, store.root)

    assert collect_sorted_rows(
        star.build_monthly_sales_report(first.read(SUMMARY))
    ) == [
        (1, "Cable", "SIN CATEGORIA", 2026, "JULIO     ", 3, D("30.15")),
        (2, "Laptop", "Computación", 2026, "MAYO      ", 1, D("1200.00")),
        (3, "Mouse", "Accesorios", 2026, "MAYO      ", 4, D("80.00")),
    ]
    customer_names = collect_sorted_rows(
        star.build_sales_detail(read_star(first)), "full_name"
    )
    assert customer_names == [("Ana Pérez",)] * 3 + [("Luis",)]
    assert collect_star_tables(second) == collect_star_tables(first)
    assert dict(
        collect_sorted_rows(
            second.read(COUNTS).filter("load = 2"), "target", "rows_written"
        )
    ) == {
        "dim_date": 0,
        "dim_product": 5,
        "dim_customer": 2,
        "fact_sales": 0,
        "monthly_sales": 3,
    }


@pytest.mark.parametrize(
    ("match", "lines", "changes"),
    [("value", [1, 2, 3, 6], (0, 0)), ("line", [1, 2, 3, 7], (1, 1))],
)
def test_only_line_matching_applies_repeat_sales_and_cancellations(
    spark, store, sources, match, lines, changes
):
    load_warehouse(store, sources, match)
    updated_sources = append_source_rows(
        sources,
        sale_headers=[(5, *shop.TABLES["sale_headers"][1][1:])],
        sale_details=[(7, 5, *shop.TABLES["sale_details"][2][2:])],
    )
    updated_headers_df = mark_cancelled(
        updated_sources.sale_headers,
        create_requests_df(spark, request("CANCEL", sale_id=4)),
    )
    state = load_warehouse(
        store, replace(updated_sources, sale_headers=updated_headers_df), match
    )

    assert [
        line_id for (line_id,) in collect_sorted_rows(state.read(FACTS), "line_id")
    ] == lines
    counts_df = state.read(COUNTS).filter(f"load = 2 AND target = '{FACTS}'")
    assert collect_sorted_rows(counts_df, "rows_written", "rows_removed") == [changes]


def test_product_renames_preserve_keys_and_update_summary_only_on_refresh(
    store, sources
):
    first = load_warehouse(store, sources)
    products_df = sources.products.withColumns(
        {"name": upper("name"), "status": when(col("product_id") != 1, "ACTIVO")}
    )
    second = load_warehouse(
        store, replace(sources, products=products_df), refresh=False
    )
    assert collect_sorted_rows(store.read(SUMMARY)) == collect_sorted_rows(
        first.read(SUMMARY)
    )

    warehouse.refresh_summary(store)
    names = [
        name for (name,) in collect_sorted_rows(store.read(SUMMARY), "product_name")
    ]
    assert names == ["ARCHIVADOR", "CABLE", "Laptop", "MOUSE"]
    old_keys, new_keys = (
        dict(
            collect_sorted_rows(state.read("dim_product"), "product_id", "product_key")
        )
        for state in (first, second)
    )
    assert new_keys.pop(4) > max(old_keys.values())
    assert new_keys == old_keys


def test_invalid_rows_are_quarantined_or_fail_strict_load(store, sources):
    dirty_sources = append_source_rows(
        sources,
        customers=[(3, None, " ", "0303")],
        products=[(7, "n" * 101, 1, None, D("1.00"), 0, "ACTIVO")],
        sale_details=[
            (7, 1, 1, 1, 10**10, None, D("1.00")),
            (8, 1, 7, 1, None, None, None),
        ],
    )
    with pytest.raises(ConstraintViolationError):
        load_warehouse(store, dirty_sources, strict=True)
    assert store.latest().tables == {}

    state = load_warehouse(store, dirty_sources)
    assert collect_sorted_rows(
        state.read(warehouse.QUARANTINE), "target", "row_id", "reason"
    ) == [
        ("dim_customer", 3, "NOT_NULL full_name"),
        ("dim_product", 7, "LENGTH product_name"),
        ("fact_sales", 7, "PRECISION quantity"),
    ]


def test_failed_load_is_logged_and_leaves_warehouse_unchanged(store, sources, caplog):
    before = collect_star_tables(load_warehouse(store, sources, strict=True))

    def reject_load(staged_star):
        raise ConstraintViolationError(f"{staged_star.fact_sales.count()} facts")

    updated_sources = append_source_rows(
        sources, sale_details=[(7, 1, 6, 1, 1, D("100.00"), None)]
    )
    with pytest.raises(ConstraintViolationError):
        load_warehouse(store, updated_sources, approve=reject_load)
    assert "CONSTRAINT_VIOLATION: 5 facts" in caplog.text
    assert collect_star_tables(store.latest()) == before
    assert load_warehouse(store, updated_sources).row_count(FACTS) == 5


def test_orphaned_facts_are_not_published(store, sources, monkeypatch):
    original_fact_rows = star.fact_rows

    def fact_rows_with_invalid_keys(*args):
        valid_df, rejected_df = original_fact_rows(*args)
        return valid_df.withColumn("customer_key", col("customer_key") + 1), rejected_df

    monkeypatch.setattr(star, "fact_rows", fact_rows_with_invalid_keys)
    with pytest.raises(ConstraintViolationError, match="unknown customer_key"):
        load_warehouse(store, sources)
    assert store.latest().tables == {}


def test_retry_after_interrupted_load_does_not_post_twice(spark, books, store):
    requests_df = create_requests_df(
        spark, request("SALE", 3, 1, 2, unit_price=D("80.05"), customer_id=1)
    )

    def interrupt_load(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.post_and_load(books, requests_df, store, approve=interrupt_load)
    summary_df = warehouse.post_and_load(books, requests_df, store).read(SUMMARY)
    chair_sales_df = summary_df.filter("product_name = 'Silla'")
    assert collect_sorted_rows(chair_sales_df, "total_units", "total_revenue") == [
        (2, D("160.10"))
    ]


def get_fact_partition_paths(state) -> dict[str, list[str]]:
    fact_table = state.tables[FACTS]
    return {month: fact_table.parts_of([month]) for month in ("2026-05", "2026-07")}


def test_single_month_load_prunes_other_fact_partitions(store, sources, monkeypatch):
    load_warehouse(store, sources)
    store.compact(FACTS, "date_key")
    input_files = []
    original_with_new_values = star.with_new_values

    def spy_with_new_values(candidates, stored):
        input_files.extend(stored.inputFiles())
        return original_with_new_values(candidates, stored)

    monkeypatch.setattr(star, "with_new_values", spy_with_new_values)
    updated_sources = append_source_rows(
        sources, sale_details=[(7, 4, 6, 1, 1, D("100.00"), None)]
    )
    july_sources = replace(
        updated_sources, sale_headers=updated_sources.sale_headers.filter("sale_id = 4")
    )
    assert load_warehouse(store, july_sources).row_count(FACTS) == 5
    assert input_files and all("=2026-07/" in file for file in input_files)


def test_cancellation_rewrites_only_affected_month_partition(spark, store, sources):
    paths_before = get_fact_partition_paths(load_warehouse(store, sources, "line"))
    updated_headers_df = mark_cancelled(
        sources.sale_headers, create_requests_df(spark, request("CANCEL", sale_id=2))
    )
    state = load_warehouse(
        store, replace(sources, sale_headers=updated_headers_df), "line"
    )

    assert collect_sorted_rows(state.read(FACTS), "line_id") == [(1,), (2,), (6,)]
    assert get_fact_partition_paths(state)["2026-07"] == paths_before["2026-07"]
    assert set(get_fact_partition_paths(state)["2026-05"]).isdisjoint(
        paths_before["2026-05"]
    )


def test_surrogate_keys_are_unique_positive_stable_and_increasing(store, sources):
    large_id = 2**49
    updated_sources = append_source_rows(
        sources,
        products=[(large_id, "Mesa", 3, None, D("9.00"), 0, "ACTIVO")],
        customers=[(-large_id, "Eva", None, "0303")],
        sale_headers=[
            (large_id, -large_id, 1, "V-0", at("2020-01-01"), None, "COMPLETADA", None)
        ],
        sale_details=[(-large_id, large_id, large_id, 1, 1, D("9.00"), None)],
    )
    first, _, last = (
        collect_star_tables(load_warehouse(store, batch))
        for batch in (sources, sources, updated_sources)
    )
    for name in set(STAR_SCHEMAS) - {SUMMARY}:
        *existing_rows, new_row = last[name]
        assert existing_rows == first[name]
        assert (
            len({row[0] for row in existing_rows}) == len(existing_rows)
            and existing_rows[0][0] > 0
        )
        assert new_row[0] == existing_rows[-1][0] + 1


def test_lines_are_shuffled_by_product_only_above_broadcast_threshold(
    store, sources, settings, monkeypatch
):
    star_schema = read_star(warehouse.load_dimensions(store, sources.dimension_rows()))
    settings(NO_BROADCAST_CONF)
    broadcast_join_df, _ = star.fact_rows(
        star_schema, sources.sale_headers, sources.sale_details
    )
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 0)
    shuffle_join_df, _ = star.fact_rows(
        star_schema, sources.sale_headers, sources.sale_details
    )

    assert get_shuffle_keys(broadcast_join_df, "line_id") == [{"sale_id"}]
    assert get_shuffle_keys(shuffle_join_df, "line_id") == [{"sale_id"}, {"product_id"}]
    assert get_shuffle_keys(shuffle_join_df, "sale_month") == []
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        broadcast_join_df
    )


def test_amounts_are_accepted_up_to_decimal_precision_limit(spark, store, sources):
    star_schema = read_star(warehouse.load_dimensions(store, sources.dimension_rows()))
    cases = [
        (1000001, "9999.99"),
        (-1000001, "9999.99"),
        (10**6, "10000"),
        (-(10**6), "10000"),
    ]
    rows = [
        (n, 1, 1, 1, quantity, D(price), None)
        for n, (quantity, price) in enumerate(cases)
    ]
    lines_df = table(spark, "sale_details", rows)
    valid_df, rejected_df = star.fact_rows(star_schema, sources.sale_headers, lines_df)

    assert collect_sorted_rows(valid_df, "line_id", "amount") == [
        (0, D("9999999999.99")),
        (1, D("-9999999999.99")),
    ]
    assert collect_sorted_rows(rejected_df, "line_id", "reason") == [
        (n, "PRECISION amount") for n in (2, 3)
    ]


def test_reconcile_shuffles_facts_only_for_count_aggregation(
    spark, store, sources, settings
):
    before = read_star(load_warehouse(store, sources, "line", refresh=False))
    updated_headers_df = mark_cancelled(
        sources.sale_headers, create_requests_df(spark, request("CANCEL", sale_id=4))
    )
    updated_sources = replace(sources, sale_headers=updated_headers_df)
    after = read_star(load_warehouse(store, updated_sources, "line", refresh=False))
    settings(NO_BROADCAST_CONF)
    diff_df = star.reconcile(before, after)

    assert len(get_shuffle_keys(diff_df, "amount")) == 1
    assert collect_sorted_rows(diff_df, "amount", "problem") == [
        (D("30.15"), "SURPLUS")
    ]


def create_facts_df(spark, num_rows: int, value_expr: str):
    return spark.range(num_rows).selectExpr(
        *(f"{value_expr} AS {name}" for name in star.FACT_VALUE_COLUMNS)
    )


def test_with_new_values_shuffles_existing_facts_once(spark, settings):
    settings(NO_BROADCAST_CONF)
    new_facts_df = star.with_new_values(
        create_facts_df(spark, 8, "id DIV 2"), create_facts_df(spark, 5, "id DIV 2")
    )
    assert len(get_shuffle_keys(new_facts_df, "amount")) == 2
    assert collect_sorted_rows(new_facts_df, "amount") == [(3,), (3,)]


def test_with_new_values_excludes_existing_values_under_skew(spark, tiny_slices):
    existing_df = create_facts_df(spark, 500, "greatest(id - 497, 0)")
    new_facts_df = star.with_new_values(
        create_facts_df(spark, 8, "id DIV 2"), existing_df
    )
    assert collect_sorted_rows(new_facts_df, "amount") == [(3,), (3,)]


def test_merge_dimension_evaluates_source_rows_once(spark, store):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    # Synthetic customer records.
    customers_df = spark.range(9).selectExpr(
        "id customer_id", "'Eva' full_name", "'03' identification"
    )
    existing_df = read_star(store.latest()).dim_customer
    initial_df, last_key = star.merge_dimension(
        star.CUSTOMERS, existing_df, customers_df.filter("id < 4"), 0, 1
    )
    source_df = customers_df.mapInArrow(count_rows, customers_df.schema)
    merged_df, _ = star.merge_dimension(
        star.CUSTOMERS, initial_df.drop("action"), source_df, last_key, 2
    )

    assert collect_sorted_rows(merged_df, "customer_key", "customer_id") == [
        (n + 1, n) for n in range(9)
    ]
    assert row_counter.value == 9


def test_summary_reaggregates_only_products_with_duplicate_names(
    store, sources, monkeypatch
):
    reaggregated_rows = []
    original_add_up_summaries = star.add_up_summaries

    def spy_add_up_summaries(df):
        reaggregated_rows.extend(collect_sorted_rows(df, "product_name"))
        return original_add_up_summaries(df)

    monkeypatch.setattr(star, "add_up_summaries", spy_add_up_summaries)
    updated_sources = append_source_rows(
        sources,
        products=[(7, *shop.TABLES["products"][0][1:])],
        sale_details=[(7, 1, 7, 1, 2, D("100.00"), None)],
    )
    summary_df = load_warehouse(store, updated_sources).read(SUMMARY)

    assert collect_sorted_rows(
        summary_df, "product_name", "total_units", "total_revenue"
    ) == [
        ("Cable", 3, D("30.15")),
        ("Laptop", 3, D("1400.00")),
        ("Mouse", 4, D("80.00")),
    ]
    assert reaggregated_rows == [("Laptop",)] * 2


def test_source_id_lookup_does_not_shuffle_facts(spark, shop_dir, settings):
    settings(NO_BROADCAST_CONF)
    facts_df = load_fact_sales(spark, shop_dir)
    assert get_shuffle_keys(facts_df, "fact_key") == []
    assert collect_sorted_rows(facts_df, "fact_key") == [(1,), (2,), (3,), (4,)]


def test_load_scans_headers_twice_and_other_sources_once(store, sources, settings):
    settings(FULL_PLAN_PATHS_CONF)
    expected = dict(
        categories=1, products=1, customers=1, sale_headers=2, sale_details=1
    )
    for _ in range(2):
        with recorded_plans("collect", "count") as plans:
            state = load_warehouse(store, sources, refresh=False)
        assert {name: count_table_scans(name, plans) for name in expected} == expected
    assert (
        count_table_scans(
            FACTS, [get_physical_plan(star.find_unmatched_keys(read_star(state)))]
        )
        == 1
    )


def test_null_and_unmatched_keys_are_reported_once_per_dimension(spark):
    dimensions = (
        spark.range(n, n + 1).toDF(dim.key) for n, dim in enumerate(star.DIMENSIONS)
    )
    facts_df = spark.range(4).selectExpr(
        "nullif(id * 0, id) AS date_key",
        "1L AS product_key",
        "id % 2 + 1 AS customer_key",
    )
    unmatched_df = star.find_unmatched_keys(star.StarSchema(*dimensions, facts_df))
    assert collect_sorted_rows(unmatched_df) == [
        ("customer_key", 1),
        ("date_key", None),
    ]


@pytest.mark.parametrize("match", ["value", "line"])
def test_invalid_lines_are_quarantined_even_if_id_is_already_loaded(
    store, sources, match
):
    load_warehouse(store, sources, match, refresh=False)
    existing_id_line = (1, 1, 1, None, None, D("1200.00"), D("1200.00"))
    overflow_line = (7, 1, 1, 1, 10**9, D("20.00"), None)
    orphan_lines = [
        (8, *ids, 1, None, None, None) for ids in ((None, 1), (1, None), (3, 1), (1, 4))
    ]
    valid_line = (9, 1, 6, 1, 1, D("100.00"), None)
    dirty_sources = append_source_rows(
        sources,
        sale_details=[
            existing_id_line,
            existing_id_line,
            overflow_line,
            *orphan_lines,
            valid_line,
            valid_line,
        ],
    )
    state = load_warehouse(store, dirty_sources, match, refresh=False)

    assert collect_sorted_rows(state.read(FACTS).filter("added_in = 2"), "line_id") == [
        (9,),
        (9,),
    ]
    *duplicate_rows, overflow_row = collect_sorted_rows(
        state.read(warehouse.QUARANTINE), "row_id", "reason", "row"
    )
    assert [row[:2] for row in duplicate_rows] == [(1, "NOT_NULL quantity")] * 2
    assert overflow_row[:2] == (7, "PRECISION amount")
    ids = dict(line_id=7, sale_id=1, product_id=1, warehouse_id=1)
    assert json.loads(overflow_row[2]) == dict(
        ids, quantity=10**9, unit_price=20, amount=2 * 10**10
    )


def test_missing_dim_date_row_defers_valid_lines_and_rejects_invalid_lines(
    store, sources
):
    star_schema = read_star(warehouse.load_dimensions(store, sources.dimension_rows()))
    star_without_dates = replace(star_schema, dim_date=star_schema.dim_date.limit(0))
    dirty_sources = append_source_rows(
        sources, sale_details=[(7, 1, 1, 1, None, None, None)]
    )
    valid_df, rejected_df = star.fact_rows(
        star_without_dates, dirty_sources.sale_headers, dirty_sources.sale_details
    )
    assert (
        collect_sorted_rows(valid_df),
        collect_sorted_rows(rejected_df, "line_id"),
    ) == ([], [(7,)])
