"""Jobs that update products and prices in the state store, enforcing the price rule.

Each job validates the rule before committing. If it raises ``PriceRuleViolationError``, the
products are left unchanged.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    when,
)

from tallyhouse.errors import PriceRuleViolationError
from tallyhouse.jobs.books import merge_changes, read_row_versions
from tallyhouse.operators import pricing
from tallyhouse.operators.merge import get_new_rows
from tallyhouse.operators.pricing import MARKDOWN_FACTOR, Percent
from tallyhouse.operators.stock import IDLE_DAYS, find_stale_inventory
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.vocabulary import PRICE_RULE_VIOLATION_CODE

UPDATE_QUARANTINE = "product_update_quarantine"
REPRICING_QUARANTINE = "repricing_quarantine"
REFUSED_REPRICINGS = "refused_repricings"
MARKDOWN_NOTICES = "markdown_notices"
MARKDOWN_QUARANTINE = "markdown_quarantine"

_REFUSED_PRICE = schemas.table_schema(
    product_id=schemas.LONG, proposed_price=schemas.MONEY, error_code=schemas.INT
)


def _raise_on_price_violation(violations: DataFrame) -> None:
    if violation := violations.select("product_id").first():
        raise PriceRuleViolationError(
            f"the new sale price of product {violation.product_id} does not exceed its purchase "
            "price, or is too large"
        )


def update_products(
    store: Store, updates: DataFrame, strict: bool = False, verdicts: bool = True
) -> DataFrame | None:
    """Merge updates that satisfy the price rule and quarantine the rest. Returns their outcomes.

    A late or duplicate update never overwrites a newer one, even across batches. With ``strict``,
    any rejected update fails the whole batch. Outcomes are not persisted and require another pass
    over the updates, so set ``verdicts=False`` if they are not needed.
    """
    with store.publish() as draft:
        products = draft.read("products")
        versions = read_row_versions(draft, "products", "product_id")
        accepted, rejected = pricing.split_by_price_rule(updates)
        if strict:
            _raise_on_price_violation(rejected)
        merge_changes(draft, "products", "product_id", accepted)
        quarantine_updates(draft, rejected)
    return (
        pricing.judge_product_updates(products, updates, versions) if verdicts else None
    )


def quarantine_updates(draft: Transaction, refused: DataFrame) -> None:
    """Append rejected product updates to the quarantine table, deduplicating resubmissions."""
    existing = draft.read(UPDATE_QUARANTINE, refused.schema)
    draft.append(
        UPDATE_QUARANTINE, get_new_rows(refused, existing, "update_id").distinct()
    )


def reprice_category(
    store: Store, category_id: int, percent: Percent, strict: bool = True
) -> None:
    """Atomically adjust the sale prices of a category's active products by a percentage.

    With ``strict``, any price rule violation fails the job. Otherwise, violating products keep
    their price and are quarantined while the rest are repriced.
    """
    with store.publish() as draft:
        proposals = pricing.propose_prices(draft.read("products"), category_id, percent)
        violations = proposals.filter("offends").withColumn(
            "error_code", lit(PRICE_RULE_VIOLATION_CODE)
        )
        if strict:
            _raise_on_price_violation(violations)
        else:
            draft.append(
                REPRICING_QUARANTINE, conform_to_schema(violations, _REFUSED_PRICE)
            )
        accepted_price = when(~col("offends"), col("proposed_price"))
        repriced = proposals.withColumn(
            "sale_price", coalesce(accepted_price, "sale_price")
        )
        draft.replace("products", conform_to_schema(repriced, schemas.PRODUCTS))


def reprice_all_categories(store: Store, percents: Sequence[Percent]) -> DataFrame:
    """Apply a sequence of percentage changes to every category and record the rejected ones.

    Returns the affected products with their old and new price and their category's outcomes.
    """
    with store.publish() as draft:
        products = draft.read("products")
        outcomes = pricing.compute_repricing_outcomes(
            products, draft.read("categories"), percents
        )
        repriced = pricing.apply_repricing(products, outcomes, percents)
        rejections = (
            outcomes.select("category_id", posexplode(split("outcomes", "")))
            .filter(col("col") == pricing.REFUSED)
            .select(
                "category_id",
                (col("pos") + 1).alias("call"),
                lit([str(percent) for percent in percents])[col("pos")].alias(
                    "percent"
                ),
                lit(PRICE_RULE_VIOLATION_CODE).alias("error_code"),
            )
        )
        draft.write(
            append={REFUSED_REPRICINGS: rejections},
            replace={"products": repriced.select(*products.columns)},
        )
    return repriced.filter(isnotnull("outcomes"))


def mark_down_stale_products(
    store: Store,
    as_of: datetime,
    days: int = IDLE_DAYS,
    factor: Decimal = MARKDOWN_FACTOR,
    strict: bool = False,
) -> DataFrame:
    """Mark down products with stale inventory and write markdown notices. Returns the markdowns.

    Products that would violate the price rule keep their price and are quarantined; with
    ``strict``, any violation fails the job. The job is not idempotent: the inventory remains stale,
    so a rerun lowers the prices again.
    """
    with store.publish() as draft:
        products = draft.read("products")
        inventory = draft.read("inventory")
        markdowns = materialize(
            pricing.compute_markdowns(products, inventory, as_of, days, factor)
        )
        violations = markdowns.filter(isnotnull("error_code"))
        if strict:
            _raise_on_price_violation(violations)
        accepted = markdowns.filter(isnull("error_code")).select(
            "product_id", "proposed_price"
        )
        notices = find_stale_inventory(inventory, as_of, days).join(
            accepted, "product_id", "left_semi"
        )
        repriced = products.join(accepted, "product_id", "left").withColumn(
            "sale_price", coalesce("proposed_price", "sale_price")
        )
        draft.write(
            append={MARKDOWN_NOTICES: notices, MARKDOWN_QUARANTINE: violations},
            replace={"products": repriced.select(*products.columns)},
        )
    return markdowns
