"""The sales star schema: three dimensions, a fact table at sale line grain and a monthly summary."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    day,
    format_string,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    quarter,
    struct,
    to_date,
    when,
    year,
)

from tallyhouse.functions.calendar import month_name
from tallyhouse.functions.money import try_line_amount, line_amount
from tallyhouse.functions.text import full_name
from tallyhouse.operators.catalog import is_active, with_category_name
from tallyhouse.operators.constraints import (
    MaxDigits,
    MaxLength,
    NotNull,
    RowRule,
    validate_rows,
)
from tallyhouse.operators.keys import assign_keys, allocate_keys
from tallyhouse.operators.merge import ACTION, INSERTED, upsert
from tallyhouse.operators.sales import get_valid_sales
from tallyhouse.operators.skew import broadcast_if_small, find_slicing
from tallyhouse.sources.schemas import AMOUNT, REVENUE
from tallyhouse.sources.scratch import materialize

SUMMARY_KEY = ("product_name", "category", "year", "month_name")
FACT_VALUE_COLUMNS = ["date_key", "product_key", "customer_key", "quantity", "amount"]
INVALID_ROW = "unfit"


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key, natural key and row validation rules."""

    table: str
    key: str
    natural_key: str
    rules: tuple[RowRule, ...] = ()


DATES = Dimension("dim_date", "date_key", "date")
PRODUCTS = Dimension(
    "dim_product",
    "product_key",
    "product_id",
    (
        NotNull("dim_product", "product_name"),
        NotNull("dim_product", "current_price"),
        MaxLength("dim_product", "product_name", 100),
        MaxLength("dim_product", "category", 50),
    ),
)
CUSTOMERS = Dimension(
    "dim_customer",
    "customer_key",
    "customer_id",
    (
        NotNull("dim_customer", "full_name"),
        NotNull("dim_customer", "identification"),
        MaxLength("dim_customer", "full_name", 100),
        MaxLength("dim_customer", "identification", 20),
    ),
)
DIMENSIONS = (DATES, PRODUCTS, CUSTOMERS)
FACT_RULES = (
    NotNull("fact_sales", "quantity"),
    NotNull("fact_sales", "amount"),
    MaxDigits("fact_sales", "quantity", 10),
    MaxDigits("fact_sales", "amount", 10),
)


@dataclass(frozen=True)
class StarSchema:
    """A snapshot of the data warehouse's four tables."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame


def build_date_rows(headers: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct sale date, including cancelled sales."""
    dates = headers.filter(isnotnull("sold_at")).select(
        to_date("sold_at").alias("date")
    )
    return dates.distinct().withColumns(
        {
            "year": year("date"),
            "quarter": quarter("date"),
            "month": month("date"),
            "month_name": month_name("date"),
            "day": day("date"),
        }
    )


def sale_month() -> Column:
    """Return the year and month of ``date``, used to partition the fact table."""
    return format_string("%04d-%02d", year("date"), month("date")).alias("sale_month")


def with_sale_month(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add ``sale_month`` to each fact. With one row per day, ``dim_date`` is safe to broadcast."""
    return facts.join(broadcast(dim_date.select("date_key", sale_month())), "date_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Map active products to the product dimension schema."""
    return with_category_name(products.filter(is_active()), categories).select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        col("sale_price").alias("current_price"),
    )


def customer_rows(customers: DataFrame) -> DataFrame:
    """Map all customers to the customer dimension schema."""
    return customers.select(
        "customer_id",
        full_name("first_names", "last_names").alias("full_name"),
        "identification",
    )


def merge_dimension(
    dimension: Dimension, stored: DataFrame, rows: DataFrame, above: int, load: int
) -> tuple[DataFrame, int]:
    """Upsert ``rows`` and return the dimension, with each row's ``action``, and the last key.

    No rows are deleted and existing keys never change. New surrogate keys start after ``above``.
    """
    insert_only = {dimension.key: lit(None).cast("long"), "added_in": lit(load)}
    merged = materialize(
        upsert(
            stored,
            rows.withColumns(insert_only),
            [dimension.natural_key],
            insert_only,
            check=False,
        )
    )
    is_new = col(ACTION) == INSERTED
    new_rows, last_key = allocate_keys(
        merged.filter(is_new), dimension.key, [dimension.natural_key], above
    )
    return merged.filter(~is_new).union(new_rows), last_key


def _build_key_lookup(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Build a natural-to-surrogate key lookup, prepared for a join with a much larger table."""
    keys = getattr(star, dimension.table).select(dimension.key, dimension.natural_key)
    return broadcast(keys) if dimension is DATES else broadcast_if_small(keys)


def fact_rows(
    star: StarSchema,
    headers: DataFrame,
    lines: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """Resolve dimension keys for the lines of valid sales and return (valid, rejected) rows.

    Lines whose product or customer is missing from its dimension appear in neither result and are
    deferred to a later load. Date and customer keys are looked up per sale, before joining lines.

    Both results share the same joins and then pass through ``keep``, where the caller can filter
    out valid lines and checkpoint the rest. At that point, the ``INVALID_ROW`` column is non-null
    only for lines that will be rejected.
    """
    priced_lines = lines.withColumn("amount", try_line_amount())
    is_invalid = reduce(or_, (rule.is_broken(priced_lines) for rule in FACT_RULES))
    keyed_sales = (
        get_valid_sales(headers)
        .join(_build_key_lookup(star, DATES), to_date("sold_at") == col("date"), "left")
        .join(_build_key_lookup(star, CUSTOMERS), "customer_id")
        .select("sale_id", "date_key", "customer_key")
    )
    keyed_lines = keep(
        priced_lines.withColumn(INVALID_ROW, when(is_invalid, struct(*lines.columns)))
        .join(keyed_sales, "sale_id")
        .join(_build_key_lookup(star, PRODUCTS), "product_id")
        .select(*FACT_VALUE_COLUMNS, "sale_id", "line_id", INVALID_ROW)
    )
    valid = keyed_lines.filter(isnull(INVALID_ROW) & isnotnull("date_key")).drop(
        INVALID_ROW
    )
    invalid = keyed_lines.filter(isnotnull(INVALID_ROW)).select(f"{INVALID_ROW}.*")
    # Only rejected lines need the full-precision amount, to distinguish nulls from overflows.
    _, rejected = validate_rows(invalid.withColumn("amount", line_amount()), FACT_RULES)
    return valid, rejected


def find_unmatched_keys(star: StarSchema) -> DataFrame:
    """Return orphaned foreign keys as (dimension, key) pairs, scanning each table once."""
    key_cols = [dimension.key for dimension in DIMENSIONS]
    unpivoted = star.fact_sales.select(
        posexplode(array(*key_cols)).alias("place", "key")
    )
    fact_keys = unpivoted.select("key", "place").distinct()
    dim_keys = (
        getattr(star, dim.table).select(
            col(dim.key).alias("key"), lit(index).alias("place")
        )
        for index, dim in enumerate(DIMENSIONS)
    )
    unmatched = fact_keys.join(
        reduce(DataFrame.union, dim_keys), fact_keys.columns, "left_anti"
    )
    return unmatched.select(lit(key_cols)[col("place")].alias("dimension"), "key")


def with_new_values(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return candidates that match no stored fact on date, product, customer, quantity and amount.

    Duplicate candidates are preserved. Duplicate stored facts are rare and do not affect the anti
    join, so only values too frequent for one task are deduplicated first.
    """
    existing = stored.select(*FACT_VALUE_COLUMNS)
    if slicing := find_slicing(existing, FACT_VALUE_COLUMNS, []):
        existing = existing.filter(~slicing.applies).union(
            existing.filter(slicing.applies).distinct()
        )
    # The join sorts by these keys in order, which is fastest with a high-cardinality key first.
    join_keys = [
        "customer_key",
        *(name for name in FACT_VALUE_COLUMNS if name != "customer_key"),
    ]
    return candidates.join(existing, join_keys, "left_anti").select(*candidates.columns)


def add_up_summaries(rows: DataFrame) -> DataFrame:
    """Aggregate summary rows to one row per product name, category and month."""
    return rows.groupBy(*SUMMARY_KEY).agg(
        F.sum("total_units").alias("total_units"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
    )


def build_monthly_sales_summary(star: StarSchema) -> DataFrame:
    """Aggregate monthly units and revenue by current product name and category.

    Facts are pre-aggregated by product and month before the product join. Only products that share
    a name and category need a second aggregation.
    """
    dates = star.dim_date.withColumn("period", col("year") * 12 + col("month"))
    months = broadcast(dates.select("period", "year", "month_name").distinct())
    product_totals = (
        star.fact_sales.join(broadcast(dates.select("date_key", "period")), "date_key")
        .groupBy("product_key", "period")
        .agg(
            F.sum("quantity").alias("total_units"),
            F.sum("amount").cast(REVENUE).alias("total_revenue"),
        )
    )
    unique_products = (
        star.dim_product.groupBy("product_name", "category")
        .agg(F.min("product_key").alias("product_key"), count("*").alias("products"))
        .filter("products = 1")
    )
    same_name_products = star.dim_product.join(
        unique_products, "product_key", "left_anti"
    )

    def get_totals(products: DataFrame) -> DataFrame:
        joined = product_totals.join(products, "product_key").join(months, "period")
        return joined.select(*SUMMARY_KEY, "total_units", "total_revenue")

    return get_totals(unique_products).union(
        add_up_summaries(get_totals(same_name_products))
    )


def build_monthly_sales_report(summary: DataFrame) -> DataFrame:
    """Sort and number the summary by year, month name (alphabetically) and descending revenue."""
    order = ["year", "month_name", -col("total_revenue"), "product_name", "category"]
    numbered = assign_keys(summary, "position", order)
    return numbered.select("position", *summary.columns).orderBy("position")


def list_dimension_rows(star: StarSchema) -> DataFrame:
    """Union all dimension rows into a common schema, numbered within each dimension.

    The date dimension is ordered by date, and the others by surrogate key.
    """

    def build_listing(dimension: Dimension, name_col: str, order_col: str) -> DataFrame:
        rows = getattr(star, dimension.table)
        return assign_keys(rows, "position", [order_col]).select(
            lit(dimension.table).alias("dimension"),
            "position",
            col(dimension.key).alias("surrogate_key"),
            col(dimension.natural_key).cast("string").alias("source_key"),
            col(name_col).alias("name"),
            *rows.drop(
                dimension.key, dimension.natural_key, name_col, "added_in"
            ).columns,
        )

    listings = (
        build_listing(DATES, "month_name", DATES.natural_key),
        build_listing(PRODUCTS, "product_name", PRODUCTS.key),
        build_listing(CUSTOMERS, "full_name", CUSTOMERS.key),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), listings
    )
    return combined.orderBy("dimension", "position")


def denormalize_facts(star: StarSchema, keys_only: bool = False) -> DataFrame:
    """Join the facts to all three dimensions, renaming ``date`` to ``sale_date``.

    With ``keys_only``, add only the natural keys: sale_date, product_id and customer_id.
    """
    facts = star.fact_sales
    for dim in DIMENSIONS:
        rows = (
            _build_key_lookup(star, dim)
            if keys_only
            else getattr(star, dim.table).drop("added_in")
        )
        facts = facts.join(rows, dim.key)
    return facts.withColumnRenamed("date", "sale_date")


def build_sales_detail(star: StarSchema) -> DataFrame:
    """Return the facts with their descriptive attributes, sorted by date.

    The secondary sort on ``fact_key`` lets a high-volume date be split across several tasks.
    """
    return (
        denormalize_facts(star)
        .orderBy("sale_date", "fact_key")
        .select(
            "sale_date", "product_name", "category", "full_name", "quantity", "amount"
        )
    )


def reconcile(stored: StarSchema, source: StarSchema) -> DataFrame:
    """Find fact values with fewer (MISSING) or more (SURPLUS) rows in ``stored`` than ``source``."""
    value_cols = ["sale_date", "product_id", "customer_id", "quantity", "amount"]
    stored_facts, source_facts = (
        denormalize_facts(star, keys_only=True).select(
            *value_cols, lit(is_stored).alias("stored")
        )
        for star, is_stored in ((stored, True), (source, False))
    )
    is_missing = col("stored_count") < col("source_count")
    return (
        stored_facts.union(source_facts)
        .groupBy(*value_cols)
        .agg(
            count_if("stored").alias("stored_count"),
            count_if(~col("stored")).alias("source_count"),
        )
        .filter("stored_count != source_count")
        .withColumn("problem", when(is_missing, "MISSING").otherwise("SURPLUS"))
    )
