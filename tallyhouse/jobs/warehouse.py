"""Jobs that load the sales warehouse: a state store with the star schema and its monthly summary.

Each load builds on the stored warehouse and commits all tables atomically, along with its rejected
rows (``quarantine``) and metrics (``load_counts``). A failed load changes nothing and can be
retried by calling the same function again.

Facts are partitioned by sale month, so a load reads and rewrites only the affected partitions.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, struct, to_json

from tallyhouse.errors import ConstraintViolationError, error_code
from tallyhouse.functions.money import total
from tallyhouse.jobs.posting import post_requests
from tallyhouse.operators import star
from tallyhouse.operators.constraints import validate_rows
from tallyhouse.operators.keys import allocate_keys
from tallyhouse.operators.merge import (
    ACTION,
    INSERTED,
    KEPT,
    apply_changes,
    filter_to_key_range,
)
from tallyhouse.operators.pricing import apply_product_updates
from tallyhouse.operators.sales import recorded_before
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.star import Dimension, StarSchema
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import schemas
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import PARTITION_COLUMN, Transaction, Snapshot, Store
from tallyhouse.sources.tables import read_tables, create_small_df
from tallyhouse.vocabulary import CANCELLED

FACTS = "fact_sales"
SUMMARY = "monthly_sales"
QUARANTINE = "quarantine"
COUNTS = "load_counts"

Match = Literal["value", "line"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """The operational tables that the warehouse is loaded from."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    sale_headers: DataFrame
    sale_details: DataFrame

    @classmethod
    def from_extract(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(
            *read_tables(spark, source_dir, *(field.name for field in fields(cls)))
        )

    @classmethod
    def from_books(cls, snapshot: Snapshot) -> "Sources":
        return cls(*(snapshot.read(field.name) for field in fields(cls)))

    def recorded_before(self, cutoff: date) -> "Sources":
        """Return the sources with only sales recorded before ``cutoff``, for incremental loads."""
        return replace(self, sale_headers=recorded_before(self.sale_headers, cutoff))

    def with_updates(
        self, product_updates: DataFrame, customer_updates: DataFrame
    ) -> "Sources":
        """Return the sources with pending product and customer updates applied."""
        return replace(
            self,
            products=apply_product_updates(self.products, product_updates),
            customers=apply_changes(self.customers, customer_updates, "customer_id"),
        )

    def dimension_rows(self) -> dict[Dimension, DataFrame]:
        """Build the source rows for each dimension."""
        return {
            star.DATES: star.build_date_rows(self.sale_headers),
            star.PRODUCTS: star.product_rows(self.products, self.categories),
            star.CUSTOMERS: star.customer_rows(self.customers),
        }


def read_star(warehouse: Snapshot) -> StarSchema:
    """Read the star schema from a warehouse snapshot. Tables are empty before the first load."""
    return StarSchema(
        *(
            warehouse.read(field.name, schemas.STAR_SCHEMAS[field.name])
            for field in fields(StarSchema)
        )
    )


def run_etl(
    spark: SparkSession, source_dir: str, warehouse_dir: str, **options
) -> Snapshot:
    """Load the warehouse from an extract directory, passing ``options`` to ``load_warehouse``."""
    sources = Sources.from_extract(spark, source_dir)
    return load_warehouse(Store(spark, warehouse_dir), sources, **options)


def post_and_load(
    store: Store, requests: DataFrame, warehouse: Store, **options
) -> Snapshot:
    """Post requests to ``store``, then load the warehouse from it. Safe to retry if interrupted."""
    post_requests(store, requests)
    return load_warehouse(warehouse, Sources.from_books(store.latest()), **options)


def load_warehouse(
    warehouse: Store,
    sources: Sources,
    match: Match = "value",
    strict: bool = False,
    refresh: bool = True,
    approve: Callable[[StarSchema], None] | None = None,
) -> Snapshot:
    """Upsert the dimensions, append new facts and rebuild the summary. Returns the new snapshot.

    ``match`` controls how sale lines are deduplicated against earlier loads. "value" matches on
    date, product, customer, quantity and amount, which drops legitimate repeat sales and retains
    sales cancelled later. "line" matches on line id and removes cancelled sales.

    With ``strict``, any rejected row fails the load. Without ``refresh``, the stored summary is left
    unchanged. ``approve`` receives the written but uncommitted star schema and may raise to abort.
    """
    if match not in ("value", "line"):
        raise ValueError(f"match is 'value' or 'line', not {match!r}")
    with _load_transaction(warehouse) as load:
        source_rows = load.dimensions(sources.dimension_rows())
        if match == "line":
            load.remove_cancelled(sources.sale_headers)
        load.facts(
            sources.sale_headers, sources.sale_details, match, source_rows[star.DATES]
        )
        if strict:
            load.require_no_rejections()
        if approve:
            approve(read_star(load.draft))
        run_in_parallel(
            warehouse.spark, [load.verify, load.summary] if refresh else [load.verify]
        )
    return load.draft


def load_dimensions(
    warehouse: Store, source_rows: Mapping[Dimension, DataFrame]
) -> Snapshot:
    """Load only the given dimensions.

    Build the source rows with ``star.build_date_rows``, ``product_rows`` or ``customer_rows``.
    """
    with _load_transaction(warehouse) as load:
        load.dimensions(source_rows)
        load.quarantine()
    return load.draft


def refresh_summary(warehouse: Store) -> Snapshot:
    """Rebuild the summary from all stored facts. Readers see the old version until the commit."""
    with warehouse.publish() as draft:
        draft.replace(SUMMARY, star.build_monthly_sales_summary(read_star(draft)))
    return draft


def _distinct_months(days: DataFrame) -> list[str]:
    """Collect the distinct months in ``days``. One row per month is small enough for the driver."""
    return [month for (month,) in days.select(star.sale_month()).distinct().collect()]


@contextmanager
def _load_transaction(warehouse: Store) -> Iterator["Load"]:
    try:
        with warehouse.publish() as draft:
            load = Load(draft)
            yield load
            load.record_counts()
    except Exception as error:
        log.error(
            "loading %s failed with error %s: %s",
            warehouse.root,
            error_code(error),
            error,
        )
        raise


class Load:
    """Runs the steps of one numbered load in a warehouse transaction and tracks their metrics."""

    def __init__(self, draft: Transaction):
        self.draft = draft
        self.number = draft.notes["loads"] = draft.notes.get("loads", 0) + 1
        self.counts: dict[str, dict] = {}
        self._rejected: dict[str, DataFrame] = {}

    def dimensions(
        self, source_rows: Mapping[Dimension, DataFrame]
    ) -> dict[Dimension, DataFrame]:
        """Upsert the dimensions in parallel. Returns the checkpointed source rows."""
        merge_tasks = [partial(self._dimension, *item) for item in source_rows.items()]
        return dict(
            zip(
                source_rows, run_in_parallel(self.draft.spark, merge_tasks), strict=True
            )
        )

    def remove_cancelled(self, headers: DataFrame) -> None:
        """Delete the facts of cancelled sales, rewriting only the affected month partitions."""
        if FACTS not in self.draft:
            return
        existing = read_star(self.draft)
        sale_ids = materialize(
            headers.filter(col("status") == CANCELLED).select("sale_id")
        )
        cancelled = broadcast_if_small(sale_ids)
        candidate_facts = filter_to_key_range(existing.fact_sales, sale_ids, "sale_id")
        date_keys = (
            candidate_facts.join(cancelled, "sale_id", "left_semi")
            .select("date_key")
            .distinct()
        )
        if months := _distinct_months(date_keys.join(existing.dim_date, "date_key")):
            rows_removed = self.draft.rewrite(
                FACTS,
                lambda facts: facts.join(cancelled, "sale_id", "left_anti"),
                months,
            )
            self._count(FACTS, rows_removed=rows_removed)

    def facts(
        self,
        headers: DataFrame,
        lines: DataFrame,
        match: Match,
        days: DataFrame | None = None,
    ) -> None:
        """Append the new facts and quarantine all rows rejected during the load.

        If ``days`` provides the header dates, matching by value reads only their month partitions.
        """
        filter_new = partial(self._not_stored, lines=lines, match=match, days=days)
        new_facts, rejected = star.fact_rows(
            read_star(self.draft), headers, lines, filter_new
        )
        self._reject(FACTS, rejected, "line_id")
        run_in_parallel(
            self.draft.spark, [partial(self._add_facts, new_facts), self.quarantine]
        )

    def summary(self) -> None:
        """Rebuild the summary from all facts."""
        monthly_sales = star.build_monthly_sales_summary(read_star(self.draft))
        self._write_measured(
            self.draft.replace, SUMMARY, monthly_sales, "total_units", "total_revenue"
        )

    def quarantine(self) -> None:
        """Quarantine the rows rejected so far, each as JSON with its rejection reason."""
        if not self._rejected:
            return
        observation = Observation()
        count_exprs = [
            count_if(col("target") == name).alias(name) for name in self._rejected
        ]
        rejected = reduce(DataFrame.union, self._rejected.values())
        self.draft.append(QUARANTINE, rejected.observe(observation, *count_exprs))
        for target, row_count in observation.get.items():
            self._count(target, rows_rejected=row_count)

    def require_no_rejections(self) -> None:
        rejected_counts = {
            t: c["rows_rejected"] for t, c in self.counts.items() if c["rows_rejected"]
        }
        if rejected_counts:
            raise ConstraintViolationError(
                f"a strict load rejected rows: {rejected_counts}"
            )

    def verify(self) -> None:
        """Validate the foreign keys of the new facts.

        Dimension rows are never deleted, so the keys of existing facts remain valid.
        """
        incremental_star = replace(
            read_star(self.draft), fact_sales=self.draft.last_written(FACTS)
        )
        if orphan := star.find_unmatched_keys(incremental_star).first():
            raise ConstraintViolationError(
                f"a fact has the unknown {orphan.dimension} {orphan.key}"
            )

    def record_counts(self) -> None:
        rows = []
        for target, counts in self.counts.items():
            rows_stored = self.draft.row_count(target)
            row = {
                "load": self.number,
                "target": target,
                "rows_stored": rows_stored,
                **counts,
            }
            log.info("%s", row)
            rows.append([row.get(column) for column in schemas.LOAD_COUNTS.names])
        self.draft.append(
            COUNTS, create_small_df(self.draft.spark, rows, schemas.LOAD_COUNTS)
        )

    def _dimension(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        table = dimension.table
        metadata = self.draft.notes
        df = source_rows = materialize(df)
        if dimension.rules:
            df, rejected = validate_rows(source_rows, dimension.rules)
            self._reject(table, rejected, dimension.natural_key)
        existing = self.draft.read(table, schemas.STAR_SCHEMAS[table])
        merged, metadata[dimension.key] = star.merge_dimension(
            dimension, existing, df, metadata.get(dimension.key, 0), self.number
        )
        # Existing dates have nothing to update, whereas matched products and customers count as written.
        is_written = (
            col(ACTION) == INSERTED if dimension is star.DATES else col(ACTION) != KEPT
        )
        observation = Observation()
        self.draft.replace(
            table,
            merged.observe(
                observation, count_if(is_written).alias("rows_written")
            ).drop(ACTION),
        )
        self._count(table, **observation.get)
        return source_rows

    def _not_stored(
        self, keyed: DataFrame, lines: DataFrame, match: Match, days: DataFrame | None
    ) -> DataFrame:
        """Return new lines and all invalid ones, materialized for key allocation and quarantine."""
        if FACTS in self.draft and match == "value":
            existing_facts = self.draft.read(
                FACTS, partitions=None if days is None else _distinct_months(days)
            )
            # Invalid lines are retained because no stored fact matches their quantity and amount.
            keyed = star.with_new_values(keyed, existing_facts)
        elif FACTS in self.draft:
            # A sale's date may have been corrected, so look up its lines by id across all partitions.
            candidate_facts = filter_to_key_range(
                self.draft.read(FACTS), lines, "line_id"
            )
            is_stored = (keyed.line_id == candidate_facts.line_id) & isnull(
                star.INVALID_ROW
            )
            keyed = keyed.join(candidate_facts, is_stored, "left_anti")
        return materialize(keyed)

    def _add_facts(self, new_facts: DataFrame) -> None:
        metadata = self.draft.notes
        facts_with_month = star.with_sale_month(
            new_facts, self.draft.read(star.DATES.table, schemas.DIM_DATE)
        )
        keyed, metadata["fact_key"] = allocate_keys(
            facts_with_month,
            "fact_key",
            ["sale_month", "line_id"],
            metadata.get("fact_key", 0),
        )
        facts = keyed.withColumn("added_in", lit(self.number)).select(
            *schemas.FACT_SALES.names, col("sale_month").alias(PARTITION_COLUMN)
        )
        self._write_measured(self.draft.append, FACTS, facts, "quantity", "amount")

    def _write_measured(
        self,
        write_fn: Callable,
        table: str,
        df: DataFrame,
        units_col: str,
        revenue_col: str,
    ) -> None:
        observation = Observation()
        observed = df.observe(
            observation,
            total(units_col).alias("units"),
            total(revenue_col).alias("revenue"),
        )
        self._count(table, rows_written=write_fn(table, observed), **observation.get)

    def _reject(self, target: str, df: DataFrame, id_col: str) -> None:
        self._rejected[target] = df.select(
            lit(self.number).alias("load"),
            lit(target).alias("target"),
            col(id_col).alias("row_id"),
            "reason",
            to_json(struct(*df.drop("reason").columns)).alias("row"),
        )

    def _count(self, target: str, **counts) -> None:
        self.counts.setdefault(target, {"rows_rejected": 0, "rows_removed": 0}).update(
            counts
        )
