"""Row-by-row models of the stock rules and the books, to hold the distributed jobs against."""

from collections import defaultdict
from itertools import count
from operator import itemgetter

import pyarrow.parquet as pq

from tallyhouse.sources.tables import table_path

MOVEMENT_KINDS = ["PURCHASE", "SALE", "TRANSFER", "ADJUST", "CANCEL"]


class StockReferenceModel:
    """Keeps all stock in one dictionary, and writes down verdicts and changes as they happen."""

    def __init__(self, stock: dict):
        self.stock = dict(stock)
        self.verdicts, self.audit = [], []

    def set(self, place: tuple, level: int | None) -> None:
        old = self.stock.get(place)
        if None not in (old, level) and old != level:
            self.audit.append((len(self.audit) + 1, *place, old, level))
        self.stock[place] = level

    def change(self, place: tuple, by: int) -> None:
        old = self.stock.get(place, 0)
        self.set(place, None if old is None else old + by)

    def verdict(self, kind, product, warehouse, destination, quantity) -> str:
        needed = [product, warehouse, quantity] + [destination] * (kind == "TRANSFER")
        if (
            kind not in MOVEMENT_KINDS
            or None in needed
            or quantity < (kind != "ADJUST")
        ):
            return "INVALID"
        level = self.stock.get((product, warehouse), 0)
        if kind in ("SALE", "TRANSFER") and level is not None and level < quantity:
            return "SHORT"
        if kind in ("ADJUST", "CANCEL") and (product, warehouse) not in self.stock:
            return "NO_ROW"
        return "OK"

    def apply(self, seq, kind, product, warehouse, destination, quantity) -> None:
        place = (product, warehouse)
        before = self.stock.get(place)
        verdict = self.verdict(kind, product, warehouse, destination, quantity)
        if verdict == "OK" and kind == "ADJUST":
            self.set(place, quantity)
        elif verdict == "OK":
            self.change(
                place, quantity if kind in ("PURCHASE", "CANCEL") else -quantity
            )
            if kind == "TRANSFER":
                self.change((product, destination), quantity)
        levels = (
            (None, None) if verdict == "INVALID" else (before, self.stock.get(place))
        )
        self.verdicts.append((seq, verdict, *levels))


def read_deduplicated_records(folder: str, name: str, *order: str) -> list[dict]:
    """The rows of an extract's table in ``order``, those that are equal in it once."""
    rows = pq.read_table(table_path(folder, name)).to_pylist()
    return [
        row for _, row in sorted({itemgetter(*order)(row): row for row in rows}.items())
    ]


class PostingReferenceModel:
    """Posts whole requests one at a time, and keeps the sales that they make and cancel."""

    def __init__(self, folder: str):
        rows = read_deduplicated_records(
            folder, "inventory", "product_id", "warehouse_id"
        )
        self.clerk = StockReferenceModel(
            {(row["product_id"], row["warehouse_id"]): row["stock"] for row in rows}
        )
        self.sales = {}
        self.lines = defaultdict(list)
        self.invoices = defaultdict(list)
        for sale in read_deduplicated_records(folder, "sale_headers", "sale_id"):
            self._store(sale["sale_id"], sale)
        for line in read_deduplicated_records(folder, "sale_details", "line_id"):
            self.lines[line["sale_id"]].append(line)
        self.outcomes, self.trail = {}, []

    def post(self, request: dict, by_invoice: bool) -> None:
        seq, kind = request["seq"], request["kind"]
        if kind == "CANCEL":
            return self._cancel(request, by_invoice)
        verdict, after = self._move(seq, kind, request, legs=count(1))
        self.outcomes[seq] = [seq, verdict, after, 0, None]
        if (kind, verdict) == ("SALE", "OK"):
            self._store(
                ("new", seq),
                request | {"status": "COMPLETADA", "sold_at": request["ts"]},
            )
            self.lines["new", seq].append(request | {"line_id": None, "subtotal": None})

    def _store(self, key, sale: dict) -> None:
        self.sales[key] = sale
        if sale["invoice_no"] is not None:
            self.invoices[sale["invoice_no"]].append(key)

    def _move(self, seq: int, kind: str, row: dict, legs) -> tuple[str, int | None]:
        place = (row["product_id"], row["warehouse_id"])
        audited = len(self.clerk.audit)
        self.clerk.apply(seq, kind, *place, row.get("to_warehouse_id"), row["quantity"])
        for leg, (number, *change) in zip(
            legs, self.clerk.audit[audited:], strict=False
        ):
            self.trail.append(
                (number, seq, leg if change[1] == place[1] else 2, kind, *change)
            )
        _, verdict, _, after = self.clerk.verdicts[-1]
        return verdict, after

    def _cancel(self, request: dict, by_invoice: bool) -> None:
        seq, named = request["seq"], request["sale_id"]
        taken = [named] if named in self.sales or self.lines.get(named) else []
        if named is None and by_invoice:
            numbered = self.invoices[request["invoice_no"]]
            taken = [key for key in numbered if self.sales[key]["status"] != "ANULADA"]
        units = 0
        for key in taken:
            self.sales.get(key, {})["status"] = "ANULADA"
            if isinstance(key, tuple):
                self.outcomes[key[1]][-1] = seq
            for line in self.lines[key]:
                verdict, _ = self._move(seq, "CANCEL", line, legs=[line["line_id"]])
                units += line["quantity"] if verdict == "OK" else 0
        self.outcomes[seq] = [seq, "OK" if taken else "UNMATCHED", None, units, None]


class ClosingReferenceModel(PostingReferenceModel):
    """Also merges changes and loads the facts, one period after another."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.categories, self.products, self.customers = (
            {row[key]: row for row in read_deduplicated_records(folder, name, key)}
            for name, key in (
                ("categories", "category_id"),
                ("products", "product_id"),
                ("customers", "customer_id"),
            )
        )
        self.labels = {}
        self.buyers = set()
        self.facts = []

    def close(
        self, products: list[dict], customers: list[dict], requests: list[dict]
    ) -> tuple:
        """The closing figures after these feeds, each in the order in which it was made."""
        for row in products:
            prices = row["sale_price"], row["purchase_price"]
            if None in prices or prices[0] > prices[1]:
                self.products[row["product_id"]] = row
        self.customers |= {row["customer_id"]: row for row in customers}
        sales, facts = len(self.sales), len(self.facts)
        for request in requests:
            self.post(request, by_invoice=True)
        self._load_dimensions()
        self._load_facts()

        stock = defaultdict(int)
        for (product, _), units in self.clerk.stock.items():
            stock[product] += units or 0
        minimums = {key: row["min_stock"] for key, row in self._active().items()}
        return (
            len(self.sales) - sales,
            len(self.facts) - facts,
            sum(
                stock[key] * (row["purchase_price"] or 0)
                for key, row in self.products.items()
            ),
            sum(
                least is not None and stock[key] <= least
                for key, least in minimums.items()
            ),
            len(self.labels),
            len(self.buyers),
            len(
                {
                    (self.labels[product], day.year, day.month)
                    for day, product, *_ in self.facts
                }
            ),
            sum(fact[-1] for fact in self.facts),
        )

    def _active(self) -> dict:
        return {
            key: row for key, row in self.products.items() if row["status"] == "ACTIVO"
        }

    def _load_dimensions(self) -> None:
        for key, row in self._active().items():
            category = (
                self.categories.get(row["category_id"], {}).get("name")
                or "SIN CATEGORIA"
            )
            fits = 0 < len(row["name"] or "") <= 100 and len(category) <= 50
            if fits and row["sale_price"] is not None:
                self.labels[key] = row["name"], category
        for key, row in self.customers.items():
            name = f"{row['first_names'] or ''} {row['last_names'] or ''}".strip(" ")
            if 0 < len(name) <= 100 and 0 < len(row["identification"] or "") <= 20:
                self.buyers.add(key)

    def _load_facts(self) -> None:
        known = set(self.facts)
        for key, sale in self.sales.items():
            stands = sale["sold_at"] and sale["status"] not in (None, "ANULADA")
            if not stands or sale["customer_id"] not in self.buyers:
                continue
            for line in self.lines[key]:
                product = line["product_id"]
                units = line["quantity"]
                amount = line["subtotal"]
                if amount is None and None not in (units, line["unit_price"]):
                    amount = units * line["unit_price"]
                fact = (
                    sale["sold_at"].date(),
                    product,
                    sale["customer_id"],
                    units,
                    amount,
                )
                fits = None not in fact and max(abs(units), abs(amount)) < 10**10
                if fits and product in self.labels and fact not in known:
                    self.facts.append(fact)
