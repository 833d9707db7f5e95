"""Skew-tolerant window functions: row numbers, running sums and previous/next non-null values.

A plain window sorts each group in a single task, or the whole table if it has no partition keys.
``with_running_measures`` produces the same results by splitting large groups into slices, then
combining a window within each slice with the aggregates of the preceding or following slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tallyhouse.operators.skew import SLICE, find_slicing, sort_key


@dataclass(frozen=True)
class Measure:
    """A window aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    summed: bool
    ahead: bool
    start: int = 0

    def over(
        self, value: Column, partition_keys: Sequence, order: Sequence[Column | str]
    ) -> Column:
        """Return the window expression that computes this measure over ``value``."""
        direction = desc if self.ahead else asc
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.summed else last(value, ignorenulls=True)).over(
            window
        )

    def of_slice(self, order: Sequence[Column | str]) -> Column:
        """Return the partial aggregate that a slice contributes to the other slices in its group."""
        if self.summed:
            return F.sum(self.value)
        agg_func = min_by if self.ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key(order)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial results, ordered nearest first, into the final value."""
        return (
            sum(map(zeroifnull, partials), self.start)
            if self.summed
            else coalesce(*partials)
        )


def position(from_end: bool = False) -> Measure:
    """Number the rows in each group consecutively, starting at 1."""
    return Measure(lit(1), summed=True, ahead=from_end, start=1)


def sum_before(value: Column) -> Measure:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""
    return Measure(value, summed=True, ahead=False)


def sum_after(value: Column) -> Measure:
    """Sum ``value`` over the following rows, defaulting to 0 if there are none."""
    return Measure(value, summed=True, ahead=True)


def last_before(value: Column) -> Measure:
    """Select the last non-null value from the preceding rows."""
    return Measure(value, summed=False, ahead=False)


def first_after(value: Column) -> Measure:
    """Select the first non-null value from the following rows."""
    return Measure(value, summed=False, ahead=True)


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order``.

    The sort key must be unique within a group. ``rows`` is scanned up to four times, the first two
    eagerly, so checkpoint it if it is expensive to compute.
    """
    slicing = find_slicing(rows, keys, order)
    if slicing is None:
        return rows.withColumns(
            {
                name: m.combine(m.over(m.value, keys, order))
                for name, m in measures.items()
            }
        )

    slice_keys = [*keys, SLICE]
    sliced = slicing.label(rows)
    slice_aggregates = (
        sliced.filter(slicing.applies)
        .groupBy(*slice_keys)
        .agg(*(m.of_slice(order).alias(name) for name, m in measures.items()))
    )
    # Without keys, the slices form one small group. A dummy partition key avoids Spark's warning.
    partition_keys = keys or [col(SLICE) >= 0]
    carryover = slice_aggregates.select(
        sort_key(slice_keys).alias("_group"),
        *(
            m.over(col(n), partition_keys, [SLICE]).alias(f"_carried_{n}")
            for n, m in measures.items()
        ),
    )
    # Safe to broadcast: one row per slice, bounded by the number of shuffle partitions.
    joined = sliced.join(
        broadcast(carryover), sort_key(slice_keys) == col("_group"), "left"
    )
    return joined.withColumns(
        {
            name: m.combine(m.over(m.value, slice_keys, order), col(f"_carried_{name}"))
            for name, m in measures.items()
        }
    ).drop(SLICE, *carryover.columns)
