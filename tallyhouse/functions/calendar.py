"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    element_at,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

# Month names as displayed in the sales warehouse.
MONTH_NAMES = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def during(ts_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Supports Parquet predicate pushdown."""
    return (col(ts_col) >= timestamp_ntz_literal(start)) & (
        col(ts_col) < timestamp_ntz_literal(end)
    )


def add_elapsed_time(ts_col: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Interval arithmetic would follow daylight saving."""
    return timestamp_micros(unix_micros(ts_col) + duration // timedelta(microseconds=1))


def month_name(date_col: Column | str) -> Column:
    """Return the Spanish month name, right-padded with spaces to the longest name's length."""
    width = max(map(len, MONTH_NAMES))
    return element_at(lit([name.ljust(width) for name in MONTH_NAMES]), month(date_col))


def month_start(ts_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(ts_col), "month")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = to_date(ts_col).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(ts_col))


def weeks_since(ts_col: Column | str, origin: date) -> Column:
    """Return the week index: week 0 starts on ``origin`` and week -1 ends the day before."""
    return floor(datediff(to_date(ts_col), lit(origin)) / 7).cast("int")


def period_labels(month_col: Column | str, quarters: bool = True) -> Column:
    """Return an array of a month's rollup periods, such as 2025-03, 2025-Q1, 2025 and ALL."""
    year = F.year(month_col)
    labels = [format_string("%04d-%02d", year, month(month_col))]
    if quarters:
        labels.append(format_string("%04d-Q%d", year, quarter(month_col)))
    return array(*labels, format_string("%04d", year), lit("ALL"))
