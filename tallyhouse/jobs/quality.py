"""Data quality checks for validating a source extract before use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import (
    ForeignKey,
    MaxDigits,
    MaxLength,
    NotNull,
    Rule,
    Tables,
    Unique,
    violation_counts,
    violations,
)
from tallyhouse.sources.schemas import OPERATIONAL_SCHEMAS
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import read_tables

VIOLATIONS = "violations"
VIOLATION_COUNTS = "violation_counts"

SOURCE_RULES = (
    NotNull("products", "name"),
    NotNull("products", "sale_price"),
    NotNull("customers", "identification"),
    NotNull("sale_headers", "customer_id"),
    NotNull("sale_headers", "sold_at"),
    NotNull("sale_details", "product_id"),
    NotNull("sale_details", "quantity"),
    Unique("customers", "identification"),
    Unique("sale_headers", "invoice_no"),
    ForeignKey("products", "category_id", "categories"),
    ForeignKey("sale_headers", "customer_id", "customers"),
    ForeignKey("sale_details", "sale_id", "sale_headers"),
    ForeignKey("sale_details", "product_id", "products"),
    ForeignKey("purchase_lines", "purchase_id", "purchases"),
    ForeignKey("purchase_lines", "product_id", "products"),
    MaxLength("products", "name", 100),
    MaxLength("categories", "name", 50),
    MaxLength("customers", "identification", 20),
    MaxDigits("sale_details", "quantity", 10),
)


def read_validated_extract(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Read the operational tables of a new extract, validating the columns of every file."""
    return dict(
        zip(
            OPERATIONAL_SCHEMAS,
            read_tables(spark, source_dir, *OPERATIONAL_SCHEMAS),
            strict=True,
        )
    )


def check_constraints(
    report_store: Store, tables: Tables, rules: Sequence[Rule] = SOURCE_RULES
) -> Snapshot:
    """Publish all constraint violations and the violation count per rule."""
    with report_store.publish() as draft:
        draft.replace(VIOLATIONS, violations(tables, rules))
        draft.replace(VIOLATION_COUNTS, violation_counts(draft.read(VIOLATIONS), rules))
    return draft
