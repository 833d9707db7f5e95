"""String expressions for names, identification numbers and reason labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    regexp_replace,
    trim,
    upper,
    when,
)


def is_blank(col_name: str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings do not count as blank."""
    return col(col_name).isNull() | (col(col_name) == "")


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate first and last names with a space, skipping nulls and trimming the result."""
    return trim(concat_ws(" ", first_name_col, last_name_col))


def normalise_identification(col_name: str) -> Column:
    """Normalise an ID number to uppercase ASCII letters and digits; null if it has no digits."""
    normalised = upper(regexp_replace(col_name, "[^A-Za-z0-9]", ""))
    return when(col(col_name).rlike("[0-9]"), normalised)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
