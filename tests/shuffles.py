"""Helpers for inspecting the shuffles in a DataFrame's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Disable automatic broadcasting so joins are planned as they would be for large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_shuffles(df: DataFrame) -> list[tuple[set[str], set[str]]]:
    """Return the partition keys and input columns of each planned shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan.getvalue())
    parse_columns = re.compile(r"(\w+)#\d+").findall
    return [
        (set(parse_columns(keys)), set(parse_columns(columns)))
        for columns, keys in exchanges
    ]


def get_shuffle_keys(df: DataFrame, column: str) -> list[set[str]]:
    """Return the partition keys of each planned shuffle whose input includes ``column``."""
    return [keys for keys, columns in get_shuffles(df) if column in columns]
