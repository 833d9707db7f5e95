"""Trace which warehouses a delivery may have reached, for product recalls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct

from tallyhouse.operators.movements import filter_by_kind
from tallyhouse.operators.sequential import follow_transfers
from tallyhouse.operators.skew import SLICE, find_slicing
from tallyhouse.sources.scratch import materialize
from tallyhouse.vocabulary import PURCHASE, TRANSFER

_ORDER = ["ts", "seq"]
_VALID_REQUEST_FILTER = (
    "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity > 0"
)


def get_first_deliveries(requests: DataFrame) -> DataFrame:
    """Return the timestamp, seq and warehouse of each product's first valid purchase request."""
    return (
        filter_by_kind(requests, PURCHASE)
        .filter(_VALID_REQUEST_FILTER)
        .groupBy("product_id")
        .agg(F.min(struct(*_ORDER, "warehouse_id")).alias("first"))
        .select("product_id", "first.*")
    )


def trace_deliveries(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Find every warehouse reachable through later transfers, given one delivery per product.

    ``reached_at`` is the earliest arrival and ``hops`` is the minimum number of transfers; they may
    come from different paths. A single pass in time order traverses paths of any length.
    """
    transfers = (
        filter_by_kind(requests, TRANSFER)
        .filter(f"{_VALID_REQUEST_FILTER} AND to_warehouse_id IS NOT NULL")
        .select("product_id", *_ORDER, "warehouse_id", "to_warehouse_id")
    )
    origins = deliveries.select(
        "product_id",
        *_ORDER,
        col("warehouse_id").alias("to_warehouse_id"),
        lit(0).alias("hops"),
    )
    events = transfers.distinct().unionByName(origins, allowMissingColumns=True)
    unsliced = events.withColumn(SLICE, lit(0))
    if slicing := find_slicing(transfers, ["product_id"], _ORDER):
        skewed = materialize(slicing.label(events.filter(slicing.applies)))
        arrivals = _propagate_arrivals(unsliced.filter(~slicing.applies)).unionByName(
            _propagate_arrivals_across_slices(skewed), allowMissingColumns=True
        )
    else:
        arrivals = _propagate_arrivals(unsliced)
    return arrivals.groupBy(
        "product_id", col("to_warehouse_id").alias("warehouse_id")
    ).agg(F.min("ts").alias("reached_at"), F.min("hops").alias("hops"))


def _propagate_arrivals(events: DataFrame) -> DataFrame:
    """Return the arrivals in ``events`` plus those reachable from them within the same slice."""
    slice_keys = ["product_id", SLICE]
    sorted_events = events.repartition(*slice_keys).sortWithinPartitions(
        *slice_keys, *_ORDER
    )
    return sorted_events.mapInArrow(follow_transfers, events.schema).union(
        events.dropna(subset="hops")
    )


def _propagate_arrivals_across_slices(events: DataFrame) -> DataFrame:
    """Trace skewed products in parallel slices, seeding each with arrivals from earlier slices.

    A slice is seeded only with the source warehouses of its own transfers, and is recomputed only
    when its seeds change.
    """
    location_keys = ["product_id", "to_warehouse_id"]
    seeds = materialize(
        events.select("product_id", col("warehouse_id").alias("to_warehouse_id"), SLICE)
        .distinct()
        .withColumn("hops", lit(None).cast("int"))
    )
    prior_slices = (
        Window.partitionBy(*location_keys)
        .orderBy(SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    arrivals = _propagate_arrivals(events)
    while True:
        min_exprs = (F.min(column).alias(column) for column in ("ts", "hops"))
        arrivals = materialize(arrivals.groupBy(*location_keys, SLICE).agg(*min_exprs))
        previous_seeds = seeds.select(
            *location_keys, SLICE, struct("hops").alias("knew")
        )
        seeds = materialize(
            previous_seeds.unionByName(arrivals.drop("ts"), allowMissingColumns=True)
            .withColumn("hops", F.min("hops").over(prior_slices))
            .filter(isnotnull("knew"))
        )
        stale = (
            seeds.filter("hops IS DISTINCT FROM knew.hops")
            .select("product_id", SLICE)
            .distinct()
        )
        if stale.isEmpty():
            return arrivals
        seeded_events = events.unionByName(
            seeds.drop("knew").dropna(), allowMissingColumns=True
        )
        # Safe to broadcast: the slice count is bounded by the number of shuffle partitions.
        recomputed = _propagate_arrivals(
            seeded_events.join(broadcast(stale), stale.columns, "left_semi")
        )
        arrivals = arrivals.unionByName(recomputed.select(*arrivals.columns))
