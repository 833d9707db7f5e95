"""Command-line interface: one subcommand per batch job, plus two for inspecting results."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.jobs import (
    books,
    closing,
    event_log,
    posting,
    pricing,
    quality,
    warehouse,
)
from tallyhouse.operators.ledger import is_accepted
from tallyhouse.session import build_session
from tallyhouse.sources import schemas
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

Plan = Callable[[SparkSession, str], DataFrame]


def open_books(spark: SparkSession, extract_dir: str, books_dir: str) -> None:
    """Initialise the books from an extract of the operational tables."""
    books.open_books(spark, extract_dir, books_dir)


def post(
    spark: SparkSession,
    books_dir: str,
    requests_path: str,
    by_invoice: bool = False,
    cancel_recorded: bool = False,
) -> None:
    """Post a batch of stock requests, optionally allowing them to cancel posted sales."""
    store = Store(spark, books_dir)
    requests = read_table(spark, requests_path, schemas.STOCK_REQUESTS)
    _show_verdict_counts(
        posting.post_requests(store, requests, cancel_recorded, by_invoice)
    )


def cancel(
    spark: SparkSession,
    books_dir: str,
    requests_path: str,
    by_invoice: bool = False,
    skip_cancelled: bool = False,
) -> None:
    """Post only the cancellations in a batch, which may reference any sale in the books."""
    store = Store(spark, books_dir)
    requests = read_table(spark, requests_path, schemas.STOCK_REQUESTS)
    if by_invoice:
        outcomes = posting.cancel_sales_by_invoice(store, requests)
        _show(outcomes.groupBy("outcome").count().orderBy("outcome"))
    else:
        _show_verdict_counts(posting.cancel_sales(store, requests, skip_cancelled))


def update_products(
    spark: SparkSession, books_dir: str, updates_path: str, strict: bool = False
) -> None:
    """Merge a product change feed into the books, enforcing the price rule."""
    updates = read_table(spark, updates_path, schemas.PRODUCT_UPDATES)
    verdicts = pricing.update_products(Store(spark, books_dir), updates, strict)
    _show(
        verdicts.groupBy("operation", "accepted")
        .count()
        .orderBy("operation", "accepted")
    )


def update_customers(spark: SparkSession, books_dir: str, updates_path: str) -> None:
    """Merge a customer change feed into the books."""
    updates = read_table(spark, updates_path, schemas.CUSTOMER_UPDATES)
    print(
        f"{books.update_customers(Store(spark, books_dir), updates)} customers written"
    )


def correct_purchases(spark: SparkSession, books_dir: str, lines_path: str) -> None:
    """Upsert purchase lines into the books and recompute the affected purchase totals."""
    lines = read_table(spark, lines_path, schemas.PURCHASE_LINES)
    books.correct_purchase_lines(Store(spark, books_dir), lines)


def reprice(
    spark: SparkSession, books_dir: str, category_id: int, percent: float
) -> None:
    """Atomically adjust the prices of a category's active products by a percentage."""
    pricing.reprice_category(Store(spark, books_dir), category_id, percent)


def mark_down(
    spark: SparkSession, books_dir: str, as_of: datetime, strict: bool = False
) -> None:
    """Mark down the prices of stale products."""
    markdowns = pricing.mark_down_stale_products(
        Store(spark, books_dir), as_of, strict=strict
    )
    _show(markdowns.groupBy("error_code").count())


def load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    by_line: bool = False,
    strict: bool = False,
) -> None:
    """Load the sales warehouse from an extract or from the books."""
    snapshot = Store(spark, source_dir).latest()
    if snapshot.tables:
        sources = warehouse.Sources.from_books(snapshot)
    else:
        sources = warehouse.Sources.from_extract(spark, source_dir)
    match = "line" if by_line else "value"
    loaded = warehouse.load_warehouse(
        Store(spark, warehouse_dir), sources, match, strict
    )
    _show(
        loaded.read(warehouse.COUNTS)
        .filter(f"load = {loaded.notes['loads']}")
        .orderBy("target")
    )


def close(spark: SparkSession, books_dir: str, run: int, feeds_dir: str) -> None:
    """Close a numbered period: apply its three feeds, load the warehouse and write the metrics."""
    feeds = closing.Feeds.from_folder(spark, feeds_dir)
    _show(closing.close_period(Store(spark, books_dir), run, feeds))


def refresh(spark: SparkSession, warehouse_dir: str) -> None:
    """Rebuild the warehouse's monthly summary."""
    warehouse.refresh_summary(Store(spark, warehouse_dir))


def check(spark: SparkSession, extract_dir: str, report_dir: str) -> None:
    """Validate an extract's files and rows, and store the violations."""
    tables = quality.read_validated_extract(spark, extract_dir)
    report = quality.check_constraints(Store(spark, report_dir), tables)
    _show(
        report.read(quality.VIOLATION_COUNTS).orderBy(
            "table_name", "column_name", "rule"
        )
    )


def ingest_log(
    spark: SparkSession, files: str, events_dir: str, arrays: bool = False
) -> None:
    """Load JSON Lines files or JSON array files into an event table."""
    event_log.ingest_log_files(Store(spark, events_dir), files, arrays)


def compact(spark: SparkSession, state_dir: str, table: str, key: str) -> None:
    """Compact a table's small appends into one directory, sorted by a key."""
    Store(spark, state_dir).compact(table, key)


def query(spark: SparkSession, plan: Plan, extract_dir: str, output: str = "") -> None:
    """Run a plan such as stock.stock_status; print its first rows or write all as Parquet."""
    result = plan(spark, extract_dir)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def show(
    spark: SparkSession, state_dir: str, table: str = "", order_by: str = ""
) -> None:
    """List the tables in a state store, or print the first rows of one, optionally sorted."""
    snapshot = Store(spark, state_dir).latest()
    if table:
        _show(
            snapshot.read(table).orderBy(order_by) if order_by else snapshot.read(table)
        )
    else:
        print(f"version {snapshot.version}")
        for name in sorted(snapshot.tables):
            print(f"{name}: {snapshot.row_count(name)} rows")


COMMANDS = (
    open_books,
    post,
    cancel,
    update_products,
    update_customers,
    correct_purchases,
    reprice,
    mark_down,
    load,
    close,
    refresh,
    check,
    ingest_log,
    compact,
    query,
    show,
)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def _show_verdict_counts(result: posting.Posting) -> None:
    verdicts = result.ledger.filter(is_accepted()).unionByName(
        result.quarantined, allowMissingColumns=True
    )
    _show(verdicts.groupBy("verdict", "reason").count().orderBy("verdict", "reason"))


def _find_plan(dotted_name: str) -> Plan:
    module, _, name = dotted_name.partition(".")
    try:
        return getattr(import_module(f"tallyhouse.plans.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"no plan {dotted_name}; the README lists them"
        ) from None


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add CLI arguments from a command's signature. Parameters with a default become options."""
    converters = {datetime: datetime.fromisoformat, Plan: _find_plan}
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        converter = converters.get(parameter.annotation, parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        elif converter is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=converter, default=parameter.default)
    parser.set_defaults(command=command)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Business rule violations print a one-line error and exit with status 1."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.pop("command")(
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except TallyhouseError as error:
        print(f"error {error.code}: {error}", file=sys.stderr)
        return 1
    return 0
