"""Helpers for building column expressions."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def spare_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def with_fields(df: DataFrame, struct: Column, field_names: Iterable[str]) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any with the same names."""
    temp_col = spare_name("fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
