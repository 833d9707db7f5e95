"""Plans for operational records: validation, upserts, key assignment and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.functions.money import total
from tallyhouse.jobs import books, quality
from tallyhouse.operators import keys, lookups, merge, purchasing
from tallyhouse.operators.cancellations import mark_cancelled
from tallyhouse.operators.constraints import profile_tables
from tallyhouse.operators.identity import group_identities
from tallyhouse.operators.movements import filter_by_kind
from tallyhouse.operators.pricing import split_by_price_rule
from tallyhouse.plans.common import (
    LAST_MONTH_START,
    YEAR_START,
    create_seeded_store,
    create_scratch_store,
)
from tallyhouse.sources.schemas import AMOUNT, MONEY, OPERATIONAL_SCHEMAS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import WriteMode
from tallyhouse.sources.tables import open_table, read_tables
from tallyhouse.vocabulary import CANCEL, CANCELLED, PURCHASE, SALE


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each operational column in the extract: data type, row count and null count."""
    return profile_tables(quality.read_validated_extract(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows in the extract that violate the standard constraints."""
    table_names = [name for name in OPERATIONAL_SCHEMAS if name != "inventory"]
    tables = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    report = quality.check_constraints(create_scratch_store(spark, "checks"), tables)
    return report.read(quality.VIOLATIONS)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive prior-year sales, append the rest and apply cancellations, summarising each write."""
    headers, requests = read_tables(spark, data_dir, "sale_headers", "stock_requests")
    archive = create_scratch_store(spark, "archive")

    def write_and_summarise(mode: WriteMode, df: DataFrame) -> DataFrame:
        rows_written = archive.write_table("sales", df, mode)
        snapshot = archive.latest()
        return snapshot.read("sales").agg(
            lit(snapshot.version).alias("step"),
            lit(mode).alias("mode"),
            lit(rows_written).cast("long").alias("rows_written"),
            count("*").alias("rows_stored"),
            count_if(col("status") == CANCELLED).alias("cancelled"),
            total("total").cast(MONEY).alias("total_amount"),
        )

    is_prior_year = coalesce(
        col("recorded_at") < timestamp_ntz_literal(YEAR_START), lit(False)
    )
    create_stats = write_and_summarise("CREATE", headers.filter(is_prior_year))
    append_stats = write_and_summarise("APPEND", headers.filter(~is_prior_year))
    replace_stats = write_and_summarise(
        "REPLACE",
        mark_cancelled(archive.read("sales"), filter_by_kind(requests, CANCEL)),
    )
    return create_stats.union(append_stats).union(replace_stats)


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive sale ids to pending sales in chronological order."""
    requests, headers = read_tables(spark, data_dir, "stock_requests", "sale_headers")
    (max_sale_id,) = keys.get_max_keys(headers.select("sale_id"))
    pending_sales = materialize(
        filter_by_kind(requests, SALE).select("seq", "ts").distinct()
    )
    return keys.assign_keys(pending_sales, "new_sale_id", ["ts", "seq"], max_sale_id)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of valid product updates, returning each product with its merge action."""
    products, updates = read_tables(spark, data_dir, "products", "product_updates")
    valid_updates, _ = split_by_price_rule(updates)
    return merge.upsert(
        products, merge.get_latest_changes(valid_updates, "product_id"), ["product_id"]
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending customer updates and return each customer with its merge action."""
    latest_updates = merge.get_latest_changes(
        open_table(spark, data_dir, "customer_updates"), "customer_id"
    )
    merged, _ = books.upsert_customers(
        create_seeded_store(spark, data_dir, "customers"), materialize(latest_updates)
    )
    return merged


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids of one person, matching on current and past identifications."""
    customers, updates = read_tables(spark, data_dir, "customers", "customer_updates")
    return group_identities(customers.union(updates.select(*customers.columns)))


def recompute_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the totals of purchases whose lines changed since the start of last month."""
    store = create_seeded_store(spark, data_dir, "purchases", "purchase_lines")
    changed_lines = store.read("purchase_lines").filter(
        col("changed_at") >= timestamp_ntz_literal(LAST_MONTH_START)
    )
    return books.recompute_purchase_totals(store, changed_lines).select(
        "purchase_id", "touched", col("old_total").cast(AMOUNT), "total"
    )


def purchases_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing purchases whose invoice number matches a pending purchase request."""
    *purchase_tables, requests = read_tables(
        spark, data_dir, "purchases", "purchase_lines", "stock_requests"
    )
    return lookups.get_purchases_by_invoice(
        *purchase_tables, filter_by_kind(requests, PURCHASE)
    )


def sales_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose invoice number matches a pending cancellation."""
    headers, requests = read_tables(spark, data_dir, "sale_headers", "stock_requests")
    return lookups.get_sales_by_invoice(headers, filter_by_kind(requests, CANCEL))


def sale_lines_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of sales whose invoice number matches a pending cancellation."""
    *sale_tables, requests = read_tables(
        spark, data_dir, "sale_headers", "sale_details", "stock_requests"
    )
    return lookups.get_sale_lines_by_invoice(
        *sale_tables, filter_by_kind(requests, CANCEL)
    )


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all purchases followed by all purchase lines, each sorted newest first."""

    def build_history(table_name: str, df: DataFrame, amount_col: str) -> DataFrame:
        key_col = df.columns[0]
        return lookups.list_history(df, key_col).select(
            lit(table_name).alias("table_name"),
            "position",
            col(key_col).alias("row_id"),
            "purchase_id",
            col(amount_col).alias("amount"),
        )

    purchases, lines = read_tables(spark, data_dir, "purchases", "purchase_lines")
    history = build_history("purchases", purchases, "total").union(
        build_history("purchase_lines", lines, "subtotal")
    )
    return history.orderBy(desc("table_name"), "position")


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly spend per supplier and the amount paid above the lowest unit prices."""
    return purchasing.compute_supplier_spend(
        *read_tables(spark, data_dir, "purchases", "purchase_lines")
    )
