"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tallyhouse.sources.schemas import EXTRACT_SCHEMAS
from tallyhouse.sources.tables import create_small_df, table_path

# Prevent Spark from truncating file paths in query plans.
FULL_PLAN_PATHS_CONF = {"spark.sql.maxMetadataStringLength": 2000}


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create an extract table from full tuples or from dicts, where missing columns are null."""
    schema = EXTRACT_SCHEMAS[name]
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_df(spark, tuples, schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in an extract directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the plan printed by ``explain``; after an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(*actions: str) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed within the context.

    ``actions`` names additional DataFrame methods to intercept.
    """
    plans = []
    write = DataFrameWriter.parquet
    checkpoint = ClassicDataFrame.checkpoint

    def make_spy(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_physical_plan(get_df(instance)))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", make_spy(write, lambda writer: writer._df)
        )
        patch.setattr(
            ClassicDataFrame, "checkpoint", make_spy(checkpoint, lambda df: df)
        )
        for name in actions:
            spy = make_spy(getattr(ClassicDataFrame, name), lambda df: df)
            patch.setattr(ClassicDataFrame, name, spy)
        yield plans


def count_table_scans(name: str, plans: list[str]) -> int:
    """Count the plans' file scans of a table in an extract or state directory."""
    return len(
        re.findall(rf"FileScan.*/{name}(?:\.parquet|-\w+-m\d)", "\n".join(plans))
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query."""
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for floats."""
    assert _get_column_types(actual) == _get_column_types(expected)
    normalize = list if ordered else _sort_rows
    actual_rows = normalize(_to_tuples(actual))
    expected_rows = normalize(_to_tuples(expected))
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _strip_timezones(result: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in result.schema
    ]
    return result.cast(pa.schema(fields))


def _get_column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in _strip_timezones(result).schema]


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _strip_timezones(result)), strict=True)
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)
