"""Price changes subject to the price rule: the sale price must exceed the purchase price.

These functions compute new prices and flag violations; ``jobs.pricing`` persists the results.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from tallyhouse.functions.money import (
    at_or_below_cost,
    apply_discount,
    apply_repeated_discounts,
    discounts_to_converge,
    from_cents,
    percent_factor,
    to_cents,
)
from tallyhouse.operators.catalog import is_active
from tallyhouse.operators.merge import CHANGE_ORDER, apply_changes
from tallyhouse.operators.ordered import (
    first_after,
    last_before,
    position,
    with_running_measures,
)
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.stock import IDLE_DAYS, is_stale
from tallyhouse.sources.schemas import PRICE
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import PRICE_RULE_VIOLATION_CODE

MARKDOWN_FACTOR = Decimal("0.90")
APPLIED = "A"
REFUSED = "R"

Percent = Decimal | float | str


def _is_invalid_price(price: Column) -> Column:
    overflows = price.isNotNull() & price.try_cast(PRICE).isNull()
    return at_or_below_cost(price) | overflows


def split_by_price_rule(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split product rows by the price rule into valid rows and rejected rows with an ``error_code``."""
    violates_rule = at_or_below_cost(col("sale_price"))
    rejected = rows.filter(violates_rule).withColumn(
        "error_code", lit(PRICE_RULE_VIOLATION_CODE)
    )
    return rows.filter(~violates_rule), rejected


def apply_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates that satisfy the price rule into ``products``."""
    accepted, _ = split_by_price_rule(updates)
    return apply_changes(products, accepted, "product_id")


def judge_product_updates(
    products: DataFrame, updates: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Evaluate updates in time order, returning each one's operation, status and resulting price.

    ``versions`` identifies the change already applied to each product. Older updates do not affect
    its price.
    """
    is_valid = ~at_or_below_cost(col("sale_price"))
    # Wrap the record in a struct to distinguish a null price from a missing product.
    record = struct(*CHANGE_ORDER, "sale_price")
    current_versions = (updates.limit(0) if versions is None else versions).select(
        "product_id", *CHANGE_ORDER
    )
    products = products.join(current_versions, "product_id", "left")
    attempts = updates.select(
        "product_id", *CHANGE_ORDER, when(is_valid, record).alias("written")
    )
    evaluated = with_running_measures(
        materialize(attempts.distinct()),
        ["product_id"],
        CHANGE_ORDER,
        earlier=last_before(col("written")),
    ).join(
        products.select("product_id", record.alias("original")), "product_id", "left"
    )
    product_exists = coalesce("earlier", "original").isNotNull()
    return evaluated.select(
        "update_id",
        "product_id",
        when(product_exists, "UPDATE").otherwise("INSERT").alias("operation"),
        isnotnull("written").alias("accepted"),
        when(isnull("written"), PRICE_RULE_VIOLATION_CODE).alias("error_code"),
        greatest("written", "earlier", "original")["sale_price"].alias("price_after"),
    )


def price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each product's sale price history with validity intervals (SCD Type 2).

    The initial price from ``products`` has a null ``valid_from``, and the current price has a null
    ``valid_to``.
    """
    accepted, _ = split_by_price_rule(updates)
    prices = materialize(
        accepted.groupBy("product_id", col("changed_at").alias("valid_from"))
        .agg(max_by("sale_price", "update_id").alias("sale_price"))
        .unionByName(
            products.select("product_id", "sale_price"), allowMissingColumns=True
        )
    )
    price = struct("sale_price")
    changes = materialize(
        with_running_measures(
            prices, ["product_id"], ["valid_from"], previous=last_before(price)
        )
        .filter(~price.eqNullSafe(col("previous")))
        .drop("previous")
    )
    versions = with_running_measures(
        changes,
        ["product_id"],
        ["valid_from"],
        version=position(),
        valid_to=first_after(col("valid_from")),
    )
    return versions.select(
        "product_id", col("version").cast("int"), "sale_price", "valid_from", "valid_to"
    )


def propose_prices(
    products: DataFrame, category_id: int, percent: Percent
) -> DataFrame:
    """Add ``proposed_price`` for a category's active products and flag invalid prices in ``offends``."""
    is_affected = (col("category_id") == category_id) & is_active()
    proposed = when(
        is_affected, F.round(col("sale_price") * percent_factor(percent), 2)
    )
    return products.withColumns(
        {"proposed_price": proposed, "offends": _is_invalid_price(proposed)}
    )


def _price_after_changes(percents: Sequence[Percent]) -> Column:
    """Return the sale price after the changes marked as applied in the row's ``outcomes``."""
    price = col("sale_price")
    for index, percent in enumerate(percents, start=1):
        is_applied = substring("outcomes", index, 1) == APPLIED
        factor = when(is_applied, lit(percent_factor(percent))).otherwise(
            lit(Decimal(1))
        )
        price = F.round(price * factor, 2).cast(PRICE)
    return price


def compute_repricing_outcomes(
    products: DataFrame, categories: DataFrame, percents: Sequence[Percent]
) -> DataFrame:
    """Return each category's outcomes for a series of changes, one status code each (e.g. ARAA).

    A single invalid price rejects a change for the whole category, and the next change starts from
    the last accepted prices. Each change requires one aggregation across all categories.
    """
    active_products = products.filter(is_active())
    outcomes = categories.select("category_id", lit("").alias("outcomes"))
    for index, percent in enumerate(percents):
        proposed = F.round(
            _price_after_changes(percents[:index]) * percent_factor(percent), 2
        )
        statuses = (
            active_products.join(outcomes, "category_id")
            .select(*outcomes.columns, _is_invalid_price(proposed).alias("offends"))
            .unionByName(outcomes.withColumn("offends", lit(False)))
            .groupBy(*outcomes.columns)
            .agg(when(bool_or("offends"), REFUSED).otherwise(APPLIED).alias("letter"))
        )
        updated = statuses.select(
            "category_id", concat("outcomes", "letter").alias("outcomes")
        )
        outcomes = broadcast_if_small(materialize(updated))
    return outcomes


def apply_repricing(
    products: DataFrame, outcomes: DataFrame, percents: Sequence[Percent]
) -> DataFrame:
    """Return all products with their final price, ``old_price`` and, if affected, ``outcomes``."""
    return (
        products.join(outcomes, "category_id", "left")
        .withColumn("outcomes", when(is_active(), col("outcomes")))
        .withColumns(
            {
                "old_price": col("sale_price"),
                "sale_price": _price_after_changes(percents),
            }
        )
        .select(*products.columns, "old_price", "outcomes")
    )


def _with_markdown_count(
    products: DataFrame, inventory: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    stale = inventory.filter(is_stale(as_of, days))
    return products.join(
        stale.groupBy("product_id").agg(count("*").alias("cuts")), "product_id"
    )


def compute_markdowns(
    products: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    days: int = IDLE_DAYS,
    factor: Decimal = MARKDOWN_FACTOR,
) -> DataFrame:
    """Discount each product once for every warehouse where its stock is stale.

    If any discount lands at or below cost, the product keeps its price and gets an error code.
    """
    cents = to_cents(col("sale_price"))
    proposed = from_cents(apply_repeated_discounts(cents, col("cuts"), factor))
    # Discounts move a price monotonically towards zero, so the minimum is the first or last result.
    violates_rule = at_or_below_cost(
        least(from_cents(apply_discount(cents, factor)), "proposed_price")
    )
    final_price = when(violates_rule, col("sale_price")).otherwise(
        col("proposed_price")
    )
    return (
        _with_markdown_count(products, inventory, as_of, days)
        .withColumn("proposed_price", proposed)
        .select(
            "product_id",
            "cuts",
            col("sale_price").alias("old_price"),
            "proposed_price",
            final_price.alias("sale_price"),
            when(violates_rule, PRICE_RULE_VIOLATION_CODE).alias("error_code"),
        )
    )


def compute_clearance_prices(
    products: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    days: int = IDLE_DAYS,
    factor: Decimal = MARKDOWN_FACTOR,
) -> DataFrame:
    """Return each stale product's lowest price under repeated markdowns, with the stop reason.

    Iteration stops before a run that would end at or below cost (PRICE_RULE) or leave the price
    unchanged (NO_CHANGE). Products are independent, so the whole loop is one expression per row.
    """

    def build_state(cents: Column, runs: Column, stop_reason: Column) -> Column:
        return struct(
            cents.alias("cents"), runs.alias("runs"), stop_reason.alias("stop")
        )

    def try_markdown(state: Column) -> Column:
        discounted = apply_repeated_discounts(state.cents, col("cuts"), factor)
        return (
            when(state.stop != "", state)
            .when(
                discounted <= col("cost"),
                build_state(state.cents, state.runs, lit("PRICE_RULE")),
            )
            .when(
                discounted == state.cents,
                build_state(state.cents, state.runs, lit("NO_CHANGE")),
            )
            .otherwise(build_state(discounted, state.runs + 1, state.stop))
        )

    initial_cents = to_cents(col("sale_price"))
    steps = array_repeat(lit(0), discounts_to_converge(initial_cents, factor) + 1)
    final_state = aggregate(
        steps,
        build_state(initial_cents, lit(0), lit("")),
        lambda acc, _: try_markdown(acc),
    )
    return (
        _with_markdown_count(
            products.filter(isnotnull("sale_price")), inventory, as_of, days
        )
        .withColumn("cost", to_cents(col("purchase_price")))
        .withColumn("end", final_state)
        .select(
            "product_id",
            col("cuts").alias("cuts_per_run"),
            "end.runs",
            from_cents(col("end.cents")).alias("final_price"),
            col("end.stop").alias("stop_reason"),
        )
    )
