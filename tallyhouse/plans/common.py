"""Shared plan utilities: reference dates, sold line loading and scratch state stores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.books import open_books
from tallyhouse.operators.sales import get_sold_lines
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_tables

EXTRACTED_AT = datetime(2026, 7, 1, 6)
TODAY = EXTRACTED_AT.date()
YEAR_START = date(2026, 1, 1)
LAST_MONTH_START = date(2026, 6, 1)


def load_sold_lines_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Return the extract's sold lines, followed by the requested tables."""
    headers, lines, *tables = read_tables(
        spark, data_dir, "sale_headers", "sale_details", *table_names
    )
    return [get_sold_lines(headers, lines), *tables]


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty state store in a new scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def create_seeded_store(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a scratch state store seeded with the given tables from the extract."""
    return open_books(spark, data_dir, new_scratch_path(spark, "books"), table_names)


def stored(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a table in a new scratch store and read it back."""
    store = create_scratch_store(df.sparkSession, table_name)
    store.write_table(table_name, df)
    return store.read(table_name)
