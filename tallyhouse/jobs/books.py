"""The books: the state store of operational tables that the other jobs keep up to date."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators import purchasing
from tallyhouse.operators.merge import (
    ACTION,
    INSERTED,
    UPDATED,
    get_newer_changes,
    require_unique,
    upsert,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.sources.tables import conform_to_schema, read_tables, table_path


def _widen_totals(schema: StructType) -> StructType:
    """Widen ``AMOUNT`` fields to ``MONEY`` to avoid overflow, as posting accepts any quantity."""
    return StructType(
        [
            (
                StructField(field.name, schemas.MONEY)
                if field.dataType == schemas.AMOUNT
                else field
            )
            for field in schema
        ]
    )


def open_books(
    spark: SparkSession,
    extract_dir: str,
    books_dir: str,
    tables: Iterable[str] = schemas.OPERATIONAL_SCHEMAS,
) -> Store:
    """Initialise the books from an extract, skipping tables that already exist.

    No data is copied: the books reference the extract's files and never modify them.
    """
    store = Store(spark, books_dir)
    snapshot = store.latest()
    if missing := [name for name in tables if name not in snapshot]:
        read_tables(spark, extract_dir, *missing)
        with store.publish() as txn:
            for name in missing:
                txn.adopt(
                    name,
                    table_path(extract_dir, name),
                    _widen_totals(schemas.OPERATIONAL_SCHEMAS[name]),
                )
    return store


def read_row_versions(txn: Transaction, table: str, key: str) -> DataFrame:
    """Read the timestamp and id of each row's last change, omitting rows no feed has changed."""
    columns = {key: schemas.LONG, "changed_at": schemas.TIME, "update_id": schemas.LONG}
    return txn.read(f"{table}_versions", schemas.table_schema(**columns))


def merge_changes(txn: Transaction, table: str, key: str, updates: DataFrame) -> int:
    """Upsert the latest change per key, skipping stale ones. Returns the number of rows written."""
    versions = read_row_versions(txn, table, key)
    newer_changes = materialize(get_newer_changes(updates, versions, key))
    writes = [
        partial(txn.update, table, newer_changes, [key]),
        partial(
            txn.update,
            f"{table}_versions",
            newer_changes.select(*versions.columns),
            [key],
        ),
    ]
    return run_in_parallel(txn.spark, writes)[0]


def update_customers(store: Store, updates: DataFrame) -> int:
    """Merge a change feed, tolerating late and duplicate rows. Returns the count written."""
    with store.publish() as txn:
        return merge_changes(txn, "customers", "customer_id", updates)


def upsert_customers(
    store: Store, source: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Upsert full customer rows into the books, rejecting a source with duplicate ids.

    Returns all customers with their ``action``, and the matched and inserted row counts.
    """
    with store.publish() as txn:
        merged = upsert(txn.read("customers"), source, ["customer_id"])
        observation = Observation()
        observed = merged.observe(
            observation,
            count_if(col(ACTION) == UPDATED).alias("matched"),
            count_if(col(ACTION) == INSERTED).alias("inserted"),
        )
        txn.replace("customers", observed.drop(ACTION))
        txn.notes["last_customer_merge"] = observation.get
    return merged, observation.get


def recompute_purchase_totals(store: Store, changed_lines: DataFrame) -> DataFrame:
    """Update the totals of the affected purchases. Returns all purchases with their old totals."""
    with store.publish() as txn:
        return _recompute_totals(txn, changed_lines)


def correct_purchase_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert purchase lines and recompute totals in the same transaction.

    Moving a line to another purchase updates the totals of both.
    """
    with store.publish() as txn:
        existing_lines = txn.read("purchase_lines")
        changed_lines = conform_to_schema(lines, existing_lines.schema)
        require_unique(changed_lines, ["line_id"])
        txn.update("purchase_lines", changed_lines, ["line_id"])
        overwritten_lines = existing_lines.join(changed_lines, "line_id", "left_semi")
        return _recompute_totals(txn, changed_lines.unionByName(overwritten_lines))


def _recompute_totals(txn: Transaction, changed_lines: DataFrame) -> DataFrame:
    purchases = txn.read("purchases")
    lines = txn.read("purchase_lines")
    recomputed = purchasing.recompute_purchase_totals(purchases, lines, changed_lines)
    txn.update("purchases", recomputed.filter("touched"), ["purchase_id"])
    return recomputed
