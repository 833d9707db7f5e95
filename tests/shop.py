"""Synthetic data for a six-product shop, small enough to compute expected results by hand."""

from datetime import timedelta
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from tests.support import at, table

NOW = at("2026-08-03T12:00")

_SALES = [
    (1, 1, 1, "V-1", at("2026-05-10T09:30"), D("1240.00"), "COMPLETADA"),
    (2, 1, 1, "V-2", at("2026-05-10T17:00"), D("40.00"), "COMPLETADA"),
    (3, 2, 1, "V-3", at("2026-06-01T10:00"), D("80.05"), "ANULADA"),
    (4, 2, 1, "V-4", at("2026-07-15T11:00"), D("75.15"), "COMPLETADA"),
]
TABLES = {
    "categories": [(1, "Computación"), (2, "Accesorios"), (3, "Oficina")],
    "products": [
        (1, "Laptop", 1, D("900.00"), D("1200.00"), 5, "ACTIVO"),
        (2, "Mouse", 2, D("10.00"), D("20.00"), 10, "ACTIVO"),
        (3, "Silla", 3, D("50.00"), D("80.05"), 8, "ACTIVO"),
        (4, "Archivador", 3, D("30.00"), D("45.00"), 2, "INACTIVO"),
        (5, "Cable", None, D("5.00"), D("10.05"), None, "ACTIVO"),
        (6, "Monitor", 1, D("95.00"), D("100.00"), 3, "ACTIVO"),
    ],
    "customers": [(1, "Ana", "Pérez", "0101"), (2, "Luis", None, "0202")],
    "inventory": [
        (1, 1, 10, at("2026-07-01")),
        (2, 1, 30, at("2026-07-01")),
        (3, 1, 8, NOW - timedelta(days=180)),
        (4, 1, 0, at("2026-07-01")),
        (5, 1, 4, at("2025-12-01")),
        (5, 2, 6, at("2026-01-15")),
    ],
    "sale_headers": [(*sale, sale[4]) for sale in _SALES],
    "sale_details": [
        (1, 1, 1, 1, 1, D("1200.00"), D("1200.00")),
        (2, 1, 2, 1, 2, D("20.00"), None),
        (3, 2, 2, 1, 2, D("20.00"), D("40.00")),
        (4, 3, 3, 1, 1, D("80.05"), D("80.05")),
        (5, 4, 4, 1, 1, D("45.00"), D("45.00")),
        (6, 4, 5, 2, 3, D("10.05"), D("30.15")),
    ],
}


def request(kind: str, product=None, warehouse=None, quantity=None, **fields) -> dict:
    """Build a stock request as a dict of column values."""
    return dict(
        kind=kind,
        product_id=product,
        warehouse_id=warehouse,
        quantity=quantity,
        **fields
    )


def create_requests_df(
    spark: SparkSession, *rows: dict, first_seq: int = 1
) -> DataFrame:
    """Create a stock requests DataFrame; by default ``seq`` is sequential and ``ts`` is ``NOW``."""
    records = [
        {"seq": seq, "ts": NOW, **row} for seq, row in enumerate(rows, first_seq)
    ]
    return table(spark, "stock_requests", records)
