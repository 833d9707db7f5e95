"""Tests comparing reports on a sample shop dataset with hand-calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from tallyhouse.plans import (
    events,
    movements,
    predictions,
    pricing,
    records,
    sales,
    stock,
    warehouse,
)
from tallyhouse.sources.schemas import STOCK_REQUESTS
from tests import shop
from tests.shop import NOW, request
from tests.support import at, collect_sorted_rows
from tests.unruly import write_extract

LATER = NOW + timedelta(days=2)
MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))
LOGGED_AT = at("2026-06-01T10:00")

REQUESTS = [
    request("SALE", 5, 1, 5, unit_price=D("10.00")),
    request("SALE", 5, 1, 7),
    request("TRANSFER", 5, 1, 4, to_warehouse_id=3),
    request("PURCHASE", 5, 1, 2, invoice_no="C-1", ts=LATER),
    request("SALE", 5, 1, 1, ts=LATER),
    request("ADJUST", 5, 3, 0, ts=LATER),
    request("CANCEL", sale_id=4, ts=LATER),
]


def document(event_type: str, minute: int = 0, **details) -> str:
    event_time = f"2026-06-01T10:{minute:02d}:00Z"
    envelope = {"fecha_evento": event_time, "tipo_evento": event_type, "producto_id": 7}
    return json.dumps(envelope | {"detalles": details})


LOG_EVENTS = [
    document("ACTUALIZACION_STOCK", 0, cantidad_anterior=10, cantidad_nueva=8),
    document("ACTUALIZACION_STOCK", 2, cantidad_anterior=3, cantidad_nueva=9),
    document("ACTUALIZACION_STOCK", 1, cantidad_anterior=8, cantidad_nueva=5),
    document("ACTUALIZACION_STOCK", 0, cantidad_anterior=10, cantidad_nueva=8),
    document("ALERTA_STOCK_BAJO", stock_actual=3, umbral_minimo=5, alerta_enviada=True),
    document("ALERTA_STOCK_BAJO", stock_actual="3", umbral_minimo=5),
    document(
        "REGISTRO_PRODUCTO_NUEVO",
        categoria="Audio",
        etiquetas_extra=["nuevo", "nuevo"],
        especificaciones_tecnicas={"horas": 30, "color": None},
    ),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run reports on the sample shop plus purchases, feeds and a log; sale 1 was recorded in 2025."""
    first_header, *other_headers = shop.TABLES["sale_headers"]
    request_rows = [
        {"seq": seq, "ts": NOW, **row} for seq, row in enumerate(REQUESTS, start=1)
    ]
    tables = shop.TABLES | {
        "sale_headers": [(*first_header[:-1], at("2025-12-31")), *other_headers],
        "sale_details": [
            *shop.TABLES["sale_details"],
            (7, 4, 2, 1, 8, D("10.00"), None),
        ],
        "purchases": [
            (1, 7, "C-1", D(99), at("2026-03-01")),
            (2, 8, "c-1", None, at("2026-02-01")),
        ],
        "purchase_lines": [
            (1, 1, 3, 1, 2, D(48), D(96), None),
            (2, 2, 3, 1, 1, D(51), None, None),
            (3, 1, 6, 1, 0, D(90), D(0), None),
        ],
        "product_updates": [
            (
                update_id,
                at(f"2026-07-0{day}"),
                2,
                "Mouse",
                2,
                D(10),
                D(price),
                10,
                "ACTIVO",
            )
            for update_id, (day, price) in enumerate(
                [(1, 20), (2, 99), (2, 22), (3, 10), (4, 25)]
            )
        ],
        "stock_requests": [
            tuple(map(row.get, STOCK_REQUESTS.names)) for row in request_rows
        ],
        "event_log": list(enumerate(LOG_EVENTS, start=1)),
    }
    extract_dir = write_extract(tmp_path_factory.mktemp("reports"), tables)
    return lambda plan, **options: collect_sorted_rows(
        plan(spark, extract_dir, **options)
    )


def test_stock_card(report):
    assert report(movements.stock_card) == [
        (2, 1, 30, 0, 8, 0, 0, 0, 0, 38),
        (4, 1, 0, 0, 1, 0, 0, 0, 0, 1),
        (5, 1, 4, 2, 0, 0, 4, 1, 0, 1),
        (5, 2, 6, 0, 3, 0, 0, 0, 0, 9),
        (5, 3, 0, 0, 0, 4, 0, 0, -4, 0),
    ]


def test_stock_cards_reconcile_unless_opening_stock_is_null(spark, unruly_dir):
    inventory = spark.read.parquet(f"{unruly_dir}/inventory.parquet")
    null_stock_keys = set(
        collect_sorted_rows(
            inventory.filter("stock IS NULL"), "product_id", "warehouse_id"
        )
    )
    for card in movements.stock_card(spark, unruly_dir).collect():
        assert (card.opening_stock is None) == (card[:2] in null_stock_keys)
        if card.opening_stock is not None:
            inflow = card.purchased + card.returned + card.received + card.corrected
            assert (
                card.opening_stock + inflow - card.sent - card.sold
                == card.closing_stock
            )


def test_lost_sales(report):
    assert report(movements.lost_sales) == [(5, 1, 2, 12, 50, 1)]


def test_stockout_periods(report):
    assert report(movements.stockout_periods) == [
        (4, 1, 1, None, LATER),
        (5, 1, 1, NOW, LATER),
        (5, 3, 1, LATER, None),
    ]


def test_daily_stock_value(report):
    days = [date(2026, 8, day) for day in (3, 4, 5)]
    levels = {
        1: [(48, 9700), (48, 9700), (58, 9815)],
        2: [(6, 30), (6, 30), (9, 45)],
        3: [(4, 20), (4, 20), (0, 0)],
    }
    assert report(movements.daily_stock_value) == [
        (warehouse_id, day, *level)
        for warehouse_id in levels
        for day, level in zip(days, levels[warehouse_id])
    ]


def test_sales_rollup(report):
    assert [
        row[1:] for row in report(sales.sales_rollup) if row[0] == "Accesorios"
    ] == [
        ("2026", 3, 2, 12, 160),
        ("2026-05", 2, 1, 4, 80),
        ("2026-07", 1, 1, 8, 80),
        ("2026-Q2", 2, 1, 4, 80),
        ("2026-Q3", 1, 1, 8, 80),
        ("ALL", 3, 2, 12, 160),
    ]


def test_sales_growth(report):
    assert [
        row[1:] for row in report(sales.sales_growth) if row[0] == "Accesorios"
    ] == [
        (MAY, 80, 80, None, None),
        (JUNE, 0, 80, 0.0, None),
        (JULY, 80, 160, None, None),
    ]


def test_top_products_by_month(report):
    assert report(sales.top_products_by_month) == [
        ("Accesorios", MAY, 1, 2, 4, 80),
        ("Accesorios", JULY, 1, 2, 8, 80),
        ("Computación", MAY, 1, 1, 1, 1200),
        ("Oficina", JULY, 1, 4, 1, 45),
        ("SIN CATEGORIA", JULY, 1, 5, 3, D("30.15")),
    ]


def test_days_of_cover(report):
    assert report(stock.days_of_cover)[:3] == [
        (1, 1, 10, 1, 900.0, at("2026-05-10T09:30")),
        (2, 1, 30, 4, 675.0, at("2026-07-15T11:00")),
        (3, 1, 8, 0, None, None),
    ]


def test_reorder_list(report):
    assert report(stock.reorder_list) == [
        (3, 8, 0, 7, at("2026-03-01"), 48),
        (6, 0, 3, None, None, None),
    ]


def test_inventory_value_rollup(report):
    assert [
        row for row in report(stock.inventory_value_rollup) if row[0] != "BOTH"
    ] == [
        ("CATEGORY", None, "Accesorios", 1, 30, 300, 0),
        ("CATEGORY", None, "Computación", 1, 10, 9000, 0),
        ("CATEGORY", None, "Oficina", 2, 8, 400, 0),
        ("CATEGORY", None, "SIN CATEGORIA", 2, 10, 50, 20),
        ("TOTAL", None, None, 6, 58, 9750, 20),
        ("WAREHOUSE", 1, None, 5, 52, 9720, 20),
        ("WAREHOUSE", 2, None, 1, 6, 30, 0),
    ]


def test_price_history(report):
    assert [row[1:] for row in report(pricing.price_history) if row[0] == 2] == [
        (1, 20, None, at("2026-07-02")),
        (2, 22, at("2026-07-02"), at("2026-07-04")),
        (3, 25, at("2026-07-04"), None),
    ]


def test_markdown_until_floor(report):
    """10.05 drops to 9.05, 8.15, 7.34, 6.61, 5.95 and 5.36; another markdown would be below cost."""
    assert report(pricing.markdown_until_floor) == [(5, 1, 6, D("5.36"), "PRICE_RULE")]


def test_price_elasticity(report):
    """Halving the mouse's price quadruples units sold, giving an elasticity of -2."""
    assert report(predictions.price_elasticity) == [
        (1, 1, 1, None),
        (2, 3, 1, pytest.approx(-2)),
        (3, 1, 1, None),
    ]


def test_reconcile_warehouse(report):
    assert report(warehouse.reconcile_warehouse) == [
        (date(2026, 5, 10), 2, 1, 2, 40, 1, 2, "MISSING"),
        (date(2026, 7, 15), 2, 2, 8, 80, 1, 0, "SURPLUS"),
        (date(2026, 7, 15), 5, 2, 3, D("30.15"), 1, 0, "SURPLUS"),
    ]


def test_history_lists_fact_or_dimension_rows(report):
    assert [(row[-1], row[-3]) for row in report(warehouse.history)] == list(
        enumerate([1, 2, 3, 6, 7], start=1)
    )
    assert report(warehouse.history, table="dim_customer") == [
        (1, 1, "Ana Pérez", "0101", 1, 1),
        (2, 2, "Luis", "0202", 1, 2),
    ]


def test_purchases_by_invoice(report):
    assert report(records.purchases_by_invoice) == [
        (1, 1, "C-1", 99, 2, 48, 96),
        (3, 1, "C-1", 99, 0, 90, 0),
    ]


def test_purchase_history(report):
    assert report(records.purchase_history) == [
        ("purchase_lines", 1, 3, 1, 0),
        ("purchase_lines", 2, 2, 2, None),
        ("purchase_lines", 3, 1, 1, 96),
        ("purchases", 1, 2, 2, None),
        ("purchases", 2, 1, 1, 99),
    ]


def test_low_stock_events(report):
    assert report(events.low_stock_events) == [
        (5, LOGGED_AT, 7, 3, 5, True),
        (6, LOGGED_AT, 7, None, 5, None),
    ]


def test_new_product_events(report):
    assert [row[3:] for row in report(events.new_product_events)] == [
        ("CATEGORY", "categoria", "Audio"),
        ("SPEC", "color", None),
        ("SPEC", "horas", "30"),
        ("TAG", "1", "nuevo"),
        ("TAG", "2", "nuevo"),
    ]


def test_stock_log_gaps(report):
    assert report(events.stock_log_gaps) == [(2, 7, at("2026-06-01T10:02"), 3, -2)]


def test_log_payload_profile(report):
    profile = report(events.log_payload_profile)
    assert [row[1:] for row in profile if row[0] == "ALERTA_STOCK_BAJO"] == [
        ("alerta_enviada", "boolean", 1, 5, 5),
        ("stock_actual", "number", 1, 5, 5),
        ("stock_actual", "string", 1, 6, 6),
        ("umbral_minimo", "number", 2, 5, 6),
    ]
