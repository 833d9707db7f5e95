"""Deterministic surrogate keys, so a retried task or run generates the same values."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row offset, below the partition id.
_ROW_OFFSET_BITS = 33


def get_max_keys(keys: DataFrame) -> list[int]:
    """Return the maximum of each column, or 0 for a column with no values."""
    return [max_key or 0 for max_key in keys.agg(*map(F.max, keys.columns)).first()]


def assign_keys(
    df: DataFrame, key_column: str, order: Sequence[Column | str], above: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at ``above`` + 1, sorted by a unique ``order``."""
    return allocate_keys(df, key_column, order, above)[0]


def allocate_keys(
    df: DataFrame, key_column: str, order: Sequence[Column | str], above: int = 0
) -> tuple[DataFrame, int]:
    """Like ``assign_keys``, but also return the last key used, to pass as the next call's ``above``.

    Rows are sorted with one range shuffle and checkpointed. A row's key is its position in its
    partition plus the sizes of all earlier partitions, so partition boundaries do not affect it.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(key_column, monotonically_increasing_id())
    )
    partition_id = shiftright(key_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=above))
    partition_offset = from_json(lit(str(offsets)), "array<long>")[partition_id]
    return (
        sorted_df.withColumn(
            key_column, partition_offset + col(key_column) % 2**_ROW_OFFSET_BITS + 1
        ),
        offsets[-1],
    )
