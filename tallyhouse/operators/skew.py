"""Data skew handling for joins and sorts, so that hot keys do not cause straggler tasks."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 250_000

_BROADCAST_BYTES = 64 * 2**20
_MIN_SLICES_PER_TABLE = 4
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def prepare_for_skew_join(rows: DataFrame) -> DataFrame:
    """Clear the known output partitioning so adaptive query execution can split a skewed join.

    Call this between an aggregation and a possibly skewed join on the same key, in either order.
    Otherwise they share one shuffle, and AQE only splits joins whose shuffles are not shared. The
    coalesce merges no partitions; it only discards the hash partitioning metadata.
    """
    return rows.coalesce(2**31 - 1)


def broadcast_if_small(rows: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Prepare ``rows`` for a join with a much larger table, broadcasting them if small enough.

    Spark does not know the size of a filtered or checkpointed table until it has also shuffled the
    large side. This estimates the size from ``rows``, or from ``bound``, a DataFrame that is
    cheaper to read and at least as large. All columns must be strings or fixed-width types.
    """
    sizing_df = rows if bound is None else bound
    column_sizes = [
        zeroifnull(octet_length(name)) + 16 if data_type == "string" else lit(16)
        for name, data_type in sizing_df.dtypes
    ]
    is_small = (
        sizing_df.agg(F.sum(sum(column_sizes))).first()[0] or 0
    ) <= _BROADCAST_BYTES
    return broadcast(rows) if is_small else prepare_for_skew_join(rows)


def deduplicate_for_lookup(lookup_keys: DataFrame) -> DataFrame:
    """Deduplicate lookup keys and prepare them for a join with a much larger table."""
    return broadcast_if_small(lookup_keys.distinct(), bound=lookup_keys)


def sort_key(columns: Sequence[Column | str]) -> Column:
    """Combine columns into a single struct that sorts ascending, nulls first."""
    exprs = [col(column) if isinstance(column, str) else column for column in columns]
    return struct(*(column.alias(f"c{index}") for index, column in enumerate(exprs)))


@dataclass(frozen=True)
class Slicing:
    """An order-preserving salt for hot keys, whose rows match the ``applies`` predicate."""

    applies: Column
    place: Column
    cuts: list[str]

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a slice number that is non-decreasing within each hot key and null for other keys.

        The slice number is the count of boundaries at or before the row, found by binary search.
        Each step is a separate projection, which keeps the search within Spark's generated code.
        """
        rows = rows.withColumns({"_place": self.place, SLICE: when(self.applies, 0)})
        pivots_type = ArrayType(rows.schema["_place"].dataType)
        for power in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            pivot = get(from_json(lit(f"[{pivots}]"), pivots_type), col(SLICE))
            rows = rows.withColumn(
                SLICE, col(SLICE) * 2 + when(pivot <= col("_place"), 1).otherwise(0)
            )
        return rows.drop("_place")


def find_slicing(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> Slicing | None:
    """Compute range boundaries that split keys too large for one task into consecutive slices.

    If ``keys`` is empty, the whole table is split. Returns None if no split is needed. Boundaries
    come from a sample whose size depends on the number of shuffle partitions, not on the data.
    They only affect load balancing, never the results.
    """
    conf = rows.sparkSession.conf
    max_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    row_count = rows.count()
    if not keys:
        min_slice_rows = min(min_slice_rows, row_count // _MIN_SLICES_PER_TABLE)
    slice_rows = max(1, min_slice_rows, math.ceil(row_count / max_slices))
    if row_count < 2 * slice_rows:
        return None

    key_hash = xxhash64(*keys) if keys else lit(0)
    sort_expr = sort_key([key_hash, *order])
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sort_keys = rows.select(sort_expr.alias("place"))
    boundaries = (
        sort_keys.sample(stride / slice_rows, seed=0)
        .agg(sort_array(collect_list("place")).alias("places"))
        .select(posexplode("places").alias("index", "place"))
        .filter(f"index > 0 AND index % {stride} = 0")
        .select("place.c0", to_json("place", _MICROSECOND_TIMESTAMP_OPTIONS))
        .collect()
    )
    boundaries_per_key = Counter(key for key, _ in boundaries)
    hot_keys = {key for key, count in boundaries_per_key.items() if count > 1}
    if not hot_keys:
        return None
    return Slicing(
        key_hash.isin(*hot_keys),
        sort_expr,
        [boundary for key, boundary in boundaries if key in hot_keys],
    )
