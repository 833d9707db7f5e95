"""Check that every plan with an exact result matches the rows and types of its reference SQL.

Each plan runs on the sample extract, on a much dirtier extract with hot-key slicing, and on
empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tallyhouse.plans import (
    events,
    events_sql,
    movements,
    movements_sql,
    predictions,
    predictions_sql,
    pricing,
    pricing_sql,
    records,
    records_sql,
    sales,
    sales_sql,
    stock,
    stock_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, get_physical_plan, recorded_plans, run_sql

PLAN_SQL_PAIRS = [
    (stock.stock_totals, stock_sql.STOCK_TOTALS),
    (stock.stock_status, stock_sql.STOCK_STATUS),
    (stock.low_stock_alerts, stock_sql.LOW_STOCK_ALERTS),
    (stock.inventory_value, stock_sql.INVENTORY_VALUE),
    (stock.inventory_value_rollup, stock_sql.INVENTORY_VALUE_ROLLUP),
    (stock.stale_inventory, stock_sql.STALE_INVENTORY),
    (stock.stock_by_warehouse, stock_sql.STOCK_BY_WAREHOUSE),
    (stock.register_sql_functions, stock_sql.STOCK_FUNCTION_RESULTS),
    (stock.reorder_list, stock_sql.REORDER_LIST),
    (stock.fifo_inventory_value, stock_sql.FIFO_INVENTORY_VALUE),
    (stock.days_of_cover, stock_sql.DAYS_OF_COVER),
    (stock.rebalance_transfers, stock_sql.REBALANCE_TRANSFERS),
    (stock.suggest_min_stock, stock_sql.SUGGESTED_MIN_STOCK),
    (movements.apply_movements, movements_sql.LEDGER),
    (movements.movement_audit_trail, movements_sql.AUDIT_TRAIL),
    (movements.close_inventory, movements_sql.CLOSING_INVENTORY),
    (movements.record_purchases, movements_sql.PURCHASE_RECEIPTS),
    (movements.record_sales, movements_sql.SALE_RECEIPTS),
    (movements.record_and_cancel_sales, movements_sql.SALES_WITH_CANCELLATIONS),
    (movements.transfer_stock, movements_sql.TRANSFER_VERDICTS),
    (movements.cancel_sales, movements_sql.RESTOCKED_INVENTORY),
    (movements.cancel_sales_once, movements_sql.INVENTORY_RESTOCKED_ONCE),
    (movements.cancel_sales_by_invoice, movements_sql.INVOICE_CANCELLATIONS),
    (movements.audit_stock_changes, movements_sql.COUNT_AUDIT),
    (movements.stock_card, movements_sql.STOCK_CARD),
    (movements.lost_sales, movements_sql.LOST_SALES),
    (movements.stockout_periods, movements_sql.STOCKOUT_PERIODS),
    (movements.daily_stock_value, movements_sql.DAILY_STOCK_VALUE),
    (movements.trace_delivery, movements_sql.DELIVERY_TRACE),
    (pricing.price_list, pricing_sql.PRICE_LIST),
    (pricing.validate_prices, pricing_sql.UPDATE_VERDICTS),
    (pricing.price_history, pricing_sql.PRICE_HISTORY),
    (pricing.reprice_category, pricing_sql.REPRICED_CATEGORY),
    (pricing.reprice_all_categories, pricing_sql.REPRICED_CATEGORIES),
    (pricing.markdown_stale_products, pricing_sql.MARKDOWNS),
    (pricing.markdown_until_floor, pricing_sql.CLEARANCE_PRICES),
    (warehouse.run_etl, warehouse_sql.LOAD_COUNTS),
    (warehouse.run_etl_incremental, warehouse_sql.INCREMENTAL_LOAD_COUNTS),
    (warehouse.run_etl_restart, warehouse_sql.ROWS_VISIBLE_PER_ATTEMPT),
    (warehouse.load_dim_date, warehouse_sql.DATE_DIMENSION),
    (warehouse.load_dim_product, warehouse_sql.PRODUCT_DIMENSION),
    (warehouse.load_dim_customer, warehouse_sql.CUSTOMER_DIMENSION),
    (warehouse.load_fact_sales, warehouse_sql.FACTS_BY_VALUE),
    (warehouse.load_fact_sales_by_line, warehouse_sql.FACTS_BY_LINE),
    (warehouse.monthly_sales_summary, warehouse_sql.MONTHLY_SALES_SUMMARY),
    (warehouse.monthly_sales_report, warehouse_sql.MONTHLY_SALES_REPORT),
    (warehouse.refresh_summary, warehouse_sql.SUMMARY_AROUND_REFRESH),
    (warehouse.sales_detail, warehouse_sql.SALES_DETAIL),
    (warehouse.history, warehouse_sql.FACT_LISTING),
    (warehouse.list_dimensions, warehouse_sql.DIMENSION_LISTING),
    (warehouse.reconcile_warehouse, warehouse_sql.FACT_DIFFERENCES),
    (warehouse.post_requests_and_load_warehouse, warehouse_sql.SUMMARY_AFTER_POSTING),
    (records.read_table, records_sql.COLUMN_PROFILE),
    (records.write_table, records_sql.ARCHIVE_STEPS),
    (records.assign_keys, records_sql.NEW_SALE_IDS),
    (records.check_constraints, records_sql.VIOLATIONS),
    (records.upsert, records_sql.MERGED_PRODUCTS),
    (records.upsert_customers, records_sql.MERGED_CUSTOMERS),
    (records.customer_identity_groups, records_sql.IDENTITY_GROUPS),
    (records.recompute_purchase_totals, records_sql.RECOMPUTED_PURCHASE_TOTALS),
    (records.purchases_by_invoice, records_sql.PURCHASES_BY_INVOICE),
    (records.sales_by_invoice, records_sql.SALES_BY_INVOICE),
    (records.sale_lines_by_invoice, records_sql.SALE_LINES_BY_INVOICE),
    (records.purchase_history, records_sql.PURCHASE_HISTORY),
    (records.supplier_spend, records_sql.SUPPLIER_SPEND),
    (sales.sales_rollup, sales_sql.SALES_ROLLUP),
    (sales.sales_growth, sales_sql.SALES_GROWTH),
    (sales.top_products_by_month, sales_sql.TOP_PRODUCTS_BY_MONTH),
    (sales.abc_classes, sales_sql.ABC_CLASSES),
    (sales.gross_margin, sales_sql.GROSS_MARGIN),
    (sales.double_entered_sales, sales_sql.DUPLICATE_SALES),
    (sales.frequent_baskets, sales_sql.FREQUENT_ITEMSETS),
    (events.stock_update_events, events_sql.STOCK_UPDATE_EVENTS),
    (events.low_stock_events, events_sql.LOW_STOCK_EVENTS),
    (events.new_product_events, events_sql.NEW_PRODUCT_ATTRIBUTES),
    (events.log_payload_profile, events_sql.PAYLOAD_PROFILE),
    (events.stock_log_gaps, events_sql.STOCK_LOG_GAPS),
    (streams.stream_movements, streams_sql.LIVE_LEDGER),
    (streams.stream_low_stock_alerts, streams_sql.MIN_STOCK_CROSSINGS),
    (streams.stream_request_volume, streams_sql.REQUEST_VOLUME),
    (streams.stream_sales_summary, warehouse_sql.MONTHLY_SALES_SUMMARY),
    (streams.stream_purchase_totals, streams_sql.PURCHASE_TOTALS),
    (streams.stream_product_updates, streams_sql.CURRENT_PRODUCTS),
    (streams.stream_alert_restocks, streams_sql.ALERT_RESTOCKS),
    (predictions.price_elasticity, predictions_sql.PRICE_ELASTICITY),
]
SORTED_PLANS = {
    stock.stock_status,
    stock.stock_by_warehouse,
    movements.movement_audit_trail,
    pricing.price_list,
    warehouse.monthly_sales_report,
    warehouse.sales_detail,
    warehouse.history,
    warehouse.list_dimensions,
    records.purchase_history,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["sample", "unruly", "empty"])
def runs(request, spark):
    """Run the selected plans concurrently and yield the extract directory and their futures.

    Also yield the physical plans of all intermediate writes and checkpoints.
    """
    extract_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "unruly":
        session.conf.set(MIN_SLICE_ROWS_SETTING, 5)
        session.conf.set("spark.sql.shuffle.partitions", 3)

    def run_plan(plan):
        df = plan(session, extract_dir)
        return df.toArrow(), get_physical_plan(df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    plans = [case["plan"] for case in cases if case["runs"] == request.param]
    with recorded_plans() as intermediate_plans, ThreadPoolExecutor(5) as pool:
        yield extract_dir, {
            plan: pool.submit(run_plan, plan) for plan in plans
        }, intermediate_plans
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("plan", "statement"),
    PLAN_SQL_PAIRS,
    ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS],
)
def test_plan_matches_reference_sql(runs, plan, statement):
    extract_dir, futures, intermediate_plans = runs
    actual, physical_plan = futures[plan].result()
    assert_same_rows(
        actual, run_sql(statement, extract_dir), ordered=plan in SORTED_PLANS
    )
    while intermediate_plans:
        physical_plan += intermediate_plans.pop()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]
