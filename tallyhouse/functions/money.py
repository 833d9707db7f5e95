"""Exact arithmetic on quantities and prices. Monetary values never use floating-point types."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    isnull,
    least,
    lit,
    log1p,
    when,
)

from tallyhouse.sources.schemas import AMOUNT, PRICE


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def extended_price() -> Column:
    """Return quantity times unit price, in a type wide enough for any quantity."""
    return col("quantity") * col("unit_price")


def line_amount() -> Column:
    """Return the line's subtotal, falling back to quantity times unit price."""
    return coalesce("subtotal", extended_price())


def try_line_amount() -> Column:
    """Return ``line_amount`` as ``AMOUNT``, or null on overflow. Subtotals are not widened first."""
    computed = extended_price().try_cast(AMOUNT)
    subtotal = col("subtotal").try_cast(AMOUNT)
    return when(isnull("subtotal"), computed).otherwise(subtotal)


def at_or_below_cost(sale_price: Column) -> Column:
    """Check for a price rule violation: ``sale_price <= purchase_price``. False for nulls."""
    return coalesce(sale_price <= col("purchase_price"), lit(False))


def percent_factor(percent: Decimal | float | str) -> Decimal:
    """Return the exact multiplier for a percentage change, e.g. 1.025 for 2.5."""
    return 1 + Decimal(str(percent)) / 100


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a price."""
    return (cents * lit(Decimal("0.01"))).cast(PRICE)


def apply_discount(cents: Column, factor: Decimal) -> Column:
    """Multiply ``cents`` by ``factor``, rounding to the nearest cent with ties away from zero."""
    numerator, denominator = factor.as_integer_ratio()
    rounding_offset = when(cents < 0, -denominator).otherwise(denominator)
    return call_function(
        "div", cents * (2 * numerator) + rounding_offset, lit(2 * denominator)
    )


def discounts_to_converge(cents: Column, factor: Decimal) -> Column:
    """Return an upper bound on the number of discounts needed to reach a fixed point.

    At a few cents, rounding cancels out the discount. The distance to that fixed point shrinks by
    ``factor`` per iteration, so capping a loop at this bound is exact for any larger count.
    """
    if not 0 < factor < 1:
        raise ValueError(f"a markdown factor lies between 0 and 1, not {factor}")
    return (ceil(log1p(F.abs(cents)) / -math.log(factor)) + 2).cast("int")


def apply_repeated_discounts(
    cents: Column, num_discounts: Column, factor: Decimal
) -> Column:
    """Apply a discount repeatedly, rounding each time: 10% off 10.05 twice is 8.15, not 8.14."""
    steps = array_repeat(
        lit(0), least(num_discounts, discounts_to_converge(cents, factor)).cast("int")
    )
    return when(
        cents.isNotNull(),
        aggregate(steps, cents, lambda price, _: apply_discount(price, factor)),
    )
