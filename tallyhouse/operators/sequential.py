"""Stateful row-by-row rules, implemented as ``mapInArrow`` functions.

Each row's outcome depends on the outcomes of earlier rows, which window functions cannot express.
Spark partitions and sorts the rows by product and slice. Each function keeps state for one group
at a time (one number per warehouse) and preserves it across Arrow batches.

The module is pickled by value and sent to the executors with each task, so it imports nothing from
the package.
"""

import sys
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOME_SCHEMA = pa.schema(
    [
        ("verdict", pa.string()),
        ("stock_before", pa.int64()),
        ("stock_after", pa.int64()),
        ("destination_before", pa.int64()),
        ("destination_after", pa.int64()),
        ("best_stock", pa.int64()),
    ]
)


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    # Converting via pandas is many times faster than to_pylist, and keeps 64-bit integers exact.
    values = (
        batch[column].to_pandas(integer_object_nulls=True).tolist()
        for column in columns
    )
    return zip(*values, strict=True)


def _move(
    stock: dict, kind: str, warehouse_id, dest_id, quantity: int
) -> tuple[str, int | None]:
    """Apply one movement in place and return its verdict and the destination's previous stock.

    A warehouse missing from ``stock`` has no inventory row; a None value means its stock is null.
    """
    if kind in ("SALE", "TRANSFER"):
        on_hand = stock.get(warehouse_id, 0)
        if on_hand is not None:
            if on_hand < quantity:
                return "SHORT", None
            stock[warehouse_id] = on_hand - quantity
        if kind == "SALE":
            return "OK", None
        warehouse_id = dest_id
    elif kind in ("ADJUST", "CANCEL") and warehouse_id not in stock:
        return "NO_ROW", None
    if kind in ("OPENING", "ADJUST") or warehouse_id not in stock:
        stock[warehouse_id] = quantity
        return "OK", None
    if (on_hand := stock[warehouse_id]) is not None:
        stock[warehouse_id] = on_hand + quantity
    return "OK", on_hand if kind == "TRANSFER" else None


def judge_movements(
    batches: Iterator[pa.RecordBatch], compare_warehouses: bool = False
) -> Iterator[pa.RecordBatch]:
    """Append ``OUTCOME_SCHEMA`` columns to valid movements, sorted after their group's OPENING rows."""
    current_key, stock = None, {}
    for batch in batches:
        outcomes = []
        keys = _rows(batch, "product_id", "_lane", "_slice")
        movements = _rows(batch, "kind", "warehouse_id", "to_warehouse_id", "quantity")
        for key, (kind, warehouse_id, dest_id, quantity) in zip(
            keys, movements, strict=True
        ):
            if key != current_key:
                current_key, stock = key, {}
            stock_before = stock.get(warehouse_id)
            dest_after = None
            max_stock = None
            verdict, dest_before = _move(stock, kind, warehouse_id, dest_id, quantity)
            if verdict == "OK" and kind == "TRANSFER":
                dest_after = stock[dest_id]
            elif verdict == "SHORT" and compare_warehouses:
                max_stock = max(filter(None, stock.values()), default=0)
            outcomes.append(
                (
                    verdict,
                    stock_before,
                    stock.get(warehouse_id),
                    dest_before,
                    dest_after,
                    max_stock,
                )
            )
        if outcomes:
            for field, values in zip(
                OUTCOME_SCHEMA, zip(*outcomes, strict=True), strict=True
            ):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch


def close_stock(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield only each group's closing stock, which is much cheaper than ``judge_movements``."""
    columns = (
        "product_id",
        "_lane",
        "kind",
        "warehouse_id",
        "to_warehouse_id",
        "quantity",
    )
    rows = chain.from_iterable(_rows(batch, *columns) for batch in batches)
    for (product_id, lane), movements in groupby(rows, itemgetter(0, 1)):
        stock = {}
        for _, _, kind, warehouse_id, dest_id, quantity in movements:
            _move(stock, kind, warehouse_id, dest_id, quantity)
        arrays = [
            [product_id] * len(stock),
            [lane] * len(stock),
            list(stock),
            list(stock.values()),
        ]
        yield pa.record_batch(arrays, schema=schema)


def follow_transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep transfers that reach their destination in fewer ``hops`` than any earlier path.

    Input rows with ``hops`` already set are seed rows rather than transfers. They mark their
    destination as reached and are excluded from the output.
    """
    current_key, min_hops = None, {}
    for batch in batches:
        hop_counts = []
        keys = _rows(batch, "product_id", "_slice")
        transfers = _rows(batch, "warehouse_id", "to_warehouse_id", "hops")
        for key, (source_id, dest_id, seed_hops) in zip(keys, transfers, strict=True):
            if key != current_key:
                current_key, min_hops = key, {}
            hops = None
            if seed_hops is not None:
                min_hops[dest_id] = seed_hops
            elif source_id in min_hops and (
                dest_id not in min_hops or min_hops[source_id] + 1 < min_hops[dest_id]
            ):
                min_hops[dest_id] = hops = min_hops[source_id] + 1
            hop_counts.append(hops)
        column = pa.array(hop_counts, pa.int32())
        index = batch.schema.get_field_index("hops")
        yield batch.set_column(index, "hops", column).filter(column.is_valid())
