"""Streaming jobs for sale lines, purchase lines and product changes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.pricing import quarantine_updates
from tallyhouse.jobs.warehouse import (
    FACTS,
    SUMMARY,
    Load,
    Sources,
    load_dimensions,
    read_star,
)
from tallyhouse.operators import star
from tallyhouse.operators.merge import (
    CHANGE_ORDER,
    get_latest_per_key,
    filter_to_key_range,
)
from tallyhouse.operators.pricing import split_by_price_rule
from tallyhouse.operators.purchasing import purchase_totals
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction, Store
from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.streaming.feed import FileStreamSource
from tallyhouse.streaming.keyed import KeyedTable

PURCHASE_TOTALS = KeyedTable("purchase_totals", ("purchase_id",))
PRODUCTS = KeyedTable("current_products", ("product_id",), precedence=CHANGE_ORDER)


def keep_sales_summary(
    feed: FileStreamSource, warehouse: Store, sources: Sources
) -> StreamingQuery:
    """Load sale lines into the fact table, deduplicated by line ID, and update the summary.

    Dimensions are loaded from ``sources`` on the first run; its sale lines are not used. Each
    batch is aggregated into the affected summary rows, and only those rows are written.
    """
    if star.DATES.table not in warehouse.latest():
        load_dimensions(warehouse, sources.dimension_rows())

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines_df = materialize(batch_df.distinct())
        loader = Load(txn)
        loader.facts(
            filter_to_key_range(sources.sale_headers, lines_df, "sale_id"),
            lines_df,
            match="line",
        )
        batch_star = replace(read_star(txn), fact_sales=txn.last_written(FACTS))
        batch_summary_df = materialize(star.build_monthly_sales_summary(batch_star))
        key_cols = list(star.SUMMARY_KEY)
        existing_df = txn.read(SUMMARY, schemas.MONTHLY_SALES).join(
            batch_summary_df, key_cols, "left_semi"
        )
        txn.update(
            SUMMARY,
            star.add_up_summaries(existing_df.unionByName(batch_summary_df)),
            key_cols,
        )

    lines_df = feed.read(warehouse.spark, schemas.SALE_DETAILS)
    return feed.start("sales", lines_df, warehouse, apply_batch)


def keep_purchase_totals(
    feed: FileStreamSource, store: Store, purchases: DataFrame
) -> StreamingQuery:
    """Maintain the line count and total of each known purchase, however late its lines arrive.

    Lines are not deduplicated, so each must be delivered exactly once.
    """

    def apply_batch(txn: Transaction, updates_df: DataFrame) -> None:
        PURCHASE_TOTALS.merge(
            txn, updates_df.join(purchases, "purchase_id", "left_semi")
        )

    totals_df = purchase_totals(feed.read(store.spark, schemas.PURCHASE_LINES))
    return feed.start("purchase_totals", totals_df, store, apply_batch, "update")


def keep_products(
    feed: FileStreamSource, store: Store, products: DataFrame
) -> StreamingQuery:
    """Upsert incoming changes into ``products``, quarantining those that violate the price rule.

    Rows retain their change timestamp and ID, so a late change never overwrites a newer one.
    """
    if PRODUCTS.name not in store.latest():
        with store.publish() as init_txn:
            PRODUCTS.merge(
                init_txn, conform_to_schema(products, schemas.PRODUCT_UPDATES)
            )

    def apply_batch(txn: Transaction, updates_df: DataFrame) -> None:
        accepted_df, rejected_df = split_by_price_rule(updates_df)

        def upsert_products() -> None:
            PRODUCTS.merge(
                txn, get_latest_per_key(accepted_df, PRODUCTS.keys, CHANGE_ORDER)
            )

        run_in_parallel(
            store.spark,
            [upsert_products, partial(quarantine_updates, txn, rejected_df)],
        )

    updates_df = feed.read(store.spark, schemas.PRODUCT_UPDATES)
    return feed.start("products", updates_df, store, apply_batch)
