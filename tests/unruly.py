"""Generate a small random extract of dirty, synthetic data that respects the tables' keys.

Values are sampled from short lists, so ties, duplicates and cross-table matches are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import EXTRACT_SCHEMAS

PRODUCT_IDS = [-3, 0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**40]
WAREHOUSE_IDS = [1, 1, 2, 2, 3, -1, 2**35]
CUSTOMER_IDS = [1, 1, 1, 1, *range(-2, 14), 2**41]
PRICES = [
    Decimal(text)
    for text in "0.00 0.04 0.50 9.50 10.00 10.05 20.00 20.00 -3.35 999.99".split()
]
QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 8, 13, 0, -1]
NAMES = [
    "Mesa",
    "Mesa",
    "mesa ",
    "Silla\nalta",
    "Café",
    "Café",
    "🙂" * 100,
    "n" * 101,
    " ",
    "",
]
IDENTIFICATION_NUMBERS = [f"ZX{number}" for number in range(12)] + [
    "zx 1",
    "Z-X2",
    "SIN DATO",
    "٣",
    "9" * 21,
    "",
]
INVOICE_NUMBERS = [f"V{number}" for number in range(60)] + ["v1", " V2", ""]
# Timestamps around the plans' date boundaries and inside a New York daylight saving gap.
TIMESTAMPS = [
    datetime.fromisoformat(text) + timedelta(microseconds=offset)
    for text in (
        "2024-12-31 2025-06-30 2025-11-02T01:30 2026-01-01 2026-01-02T06:00 2026-03-08T02:30"
        " 2026-04-02 2026-05-11 2026-06-01 2026-06-29 2026-07-01"
    ).split()
    for offset in (-1, 0)
]


class DirtyDataGenerator:
    """Generates the rows of every table from one seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list, null_rate: float = 0.06):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def with_copies(self, rows: list) -> list:
        return self.random.sample(
            rows + rows[::7] + rows[:1] * 5, len(rows) + len(rows[::7]) + 5
        )

    def product(self, product_id: int) -> tuple:
        return (
            product_id,
            self.pick(NAMES),
            self.pick([1, 2, 3, 3, 3, 4, 5, 6, 99]),
            self.pick(PRICES[:5]),
            self.pick(PRICES),
            self.pick([0, 5, 10, 20, 40, -2]),
            self.pick(["ACTIVO"] * 8 + ["INACTIVO", "activo"]),
        )

    def customer(self, customer_id: int) -> tuple:
        return (
            customer_id,
            self.pick(NAMES),
            self.pick(NAMES[:6], 0.3),
            self.pick(IDENTIFICATION_NUMBERS),
        )

    def line(self, line_id: int, num_headers: int) -> tuple:
        quantity = self.pick(QUANTITIES * 4 + [9_999_999_999, 10**10, 299_706_476_171])
        header_id = self.random.randrange(num_headers + 2)
        inventory_key = self.pick(PRODUCT_IDS + [77]), self.pick(WAREHOUSE_IDS)
        return (
            line_id,
            header_id,
            *inventory_key,
            quantity,
            self.pick(PRICES),
            self.pick(PRICES, 0.4),
        )

    def sale(self, sale_id: int) -> tuple:
        return (
            sale_id,
            self.pick(CUSTOMER_IDS + [55]),
            self.pick([1, 2, 3]),
            self.pick(INVOICE_NUMBERS),
            self.pick(TIMESTAMPS),
            self.pick(PRICES),
            self.pick(["COMPLETADA"] * 6 + ["PENDIENTE", "ANULADA", "anulada"]),
            self.pick(TIMESTAMPS),
        )

    def request(self, seq: int) -> tuple:
        request_types = (
            ["SALE"] * 7
            + ["TRANSFER"] * 5
            + ["PURCHASE"] * 3
            + ["CANCEL", "ADJUST", "sale"]
        )
        return (
            seq,
            datetime(2026, 3, 6) + timedelta(minutes=150 * self.random.randrange(60)),
            self.pick(request_types + ["OPENING"], 0.02),
            self.pick(PRODUCT_IDS + [77]),
            self.pick(WAREHOUSE_IDS),
            self.pick(WAREHOUSE_IDS + [9]),
            self.pick(QUANTITIES * 8 + [5 * 10**9]),
            self.pick(PRICES),
            self.pick([1, 2]),
            self.pick(CUSTOMER_IDS),
            self.pick([1, 2]),
            self.pick(INVOICE_NUMBERS[::3]),
            self.pick(list(range(105))),
        )

    def body(self) -> str | None:
        quantities = [0, 1, 2, 3, 5, 5, -4, "5", 2.5, 4.0, True, 2**70]
        event_time = datetime(2026, 3, 1) + timedelta(
            hours=12 * self.random.randrange(40)
        )
        details = {
            "cantidad_anterior": self.pick(quantities),
            "cantidad_nueva": self.pick(quantities),
            "motivo": self.pick(NAMES + [7]),
            "stock_actual": self.pick(quantities),
            "umbral_minimo": self.pick(quantities),
            "alerta_enviada": self.pick([True, False, "true", 1]),
            "categoria": self.pick(NAMES + [7]),
            "etiquetas_extra": self.pick(
                [[], ["a", "a", 3, None, False], '["a"]', {"a": 1}]
            ),
            "especificaciones_tecnicas": self.pick(
                [{}, {"a.b": 1, "ñ": None, "": "x"}, [1], "{}"]
            ),
        }
        event_types = ["ACTUALIZACION_STOCK"] * 4 + [
            "ALERTA_STOCK_BAJO",
            "REGISTRO_PRODUCTO_NUEVO",
            "",
            3,
        ]
        event = {
            "fecha_evento": event_time.isoformat()
            + self.pick(["Z", "Z", "Z", "-12:00", ".25Z", "", "x"], 0),
            "tipo_evento": self.pick(event_types),
            "usuario": self.pick(["ana", "Ana ", 5]),
            "producto_id": self.pick([1, 1, 1, 1, 2, 2**40, "1"]),
            "detalles": self.pick([details] * 9 + ["sin detalle", [details]]),
        }
        fields = self.random.sample(list(event.items()), self.pick([4] + [5] * 9, 0))
        payload = json.dumps(dict(fields), ensure_ascii=self.random.random() < 0.5)
        return self.pick(
            [payload] * 20
            + [f" {payload}\n", payload[:-9], f"{payload} x", f"[{payload}]", "503", ""]
        )

    def tables(self) -> dict[str, list[tuple]]:
        product_ids = sorted(set(PRODUCT_IDS))
        customer_ids = sorted(set(CUSTOMER_IDS))
        sales = [self.sale(sale_id) for sale_id in range(100)]
        lines = [self.line(line_id, 100) for line_id in range(-5, 1200, 3)]
        duplicate_sales = [
            (sale[0] + 200, *sale[1:-1], self.pick(TIMESTAMPS)) for sale in sales[:12]
        ]
        duplicate_lines = [
            (line[0] + 2000, line[1] + 200, *line[2:]) for line in lines if line[1] < 12
        ]
        payloads = [self.body() for _ in range(400)]
        return {
            "categories": [
                (1, "Hogar"),
                (2, "Hogar"),
                (3, "Papel"),
                (4, None),
                (5, ""),
                (6, "c" * 51),
            ],
            "products": [self.product(product_id) for product_id in product_ids],
            "product_updates": self.with_copies(
                [
                    (
                        update_id,
                        self.pick(TIMESTAMPS[:6], 0),
                        *self.product(self.pick(PRODUCT_IDS + [77], 0)),
                    )
                    for update_id in range(60)
                ]
            ),
            "customers": [self.customer(customer_id) for customer_id in customer_ids],
            "customer_updates": self.with_copies(
                [
                    (
                        update_id,
                        self.pick(TIMESTAMPS[:4], 0),
                        *self.customer(self.pick(CUSTOMER_IDS + [55], 0)),
                    )
                    for update_id in range(14)
                ]
            ),
            "inventory": [
                (
                    product_id,
                    warehouse_id,
                    self.pick([0, 0, 1, 4, 9, 30, -2], 0.12),
                    self.pick(TIMESTAMPS),
                )
                for product_id in [*product_ids[1:], 77]
                for warehouse_id in sorted(set(WAREHOUSE_IDS))
                if self.random.random() < 0.7
            ],
            "purchases": [
                (
                    purchase_id,
                    self.pick([1, 2]),
                    self.pick(INVOICE_NUMBERS),
                    self.pick(PRICES),
                    self.pick(TIMESTAMPS),
                )
                for purchase_id in range(30)
            ],
            "purchase_lines": [
                (*self.line(line_id, 30), self.pick(TIMESTAMPS))
                for line_id in range(90)
            ],
            "sale_headers": sales + duplicate_sales,
            "sale_details": lines + duplicate_lines,
            "stock_requests": self.with_copies(
                [self.request(seq) for seq in range(-20, 1500, 3)]
            ),
            "event_log": list(enumerate(payloads + payloads[::9], start=2**33)),
        }


def write_extract(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each extract table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
