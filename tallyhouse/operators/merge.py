"""Upsert change feeds into tables and detect new rows for incremental loads."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from tallyhouse.errors import DuplicateKeyError
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize

ACTION = "action"
UPDATED = "UPDATED"
INSERTED = "INSERTED"
KEPT = "KEPT"

CHANGE_ORDER = ("changed_at", "update_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Uses an aggregate so hot keys are reduced before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def get_latest_changes(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest full row for each key in a change feed."""
    return get_latest_per_key(updates, [key], CHANGE_ORDER).drop(*CHANGE_ORDER)


def get_newer_changes(updates: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change, if it is newer than any recorded for it in ``versions``."""
    current_versions = versions.select(key, struct(*CHANGE_ORDER).alias("_shown"))
    latest = get_latest_per_key(updates, [key], CHANGE_ORDER).join(
        current_versions, key, "left"
    )
    is_newer = isnull("_shown") | (struct(*CHANGE_ORDER) > col("_shown"))
    return latest.filter(is_newer).select(*updates.columns)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"a merge source holds a key more than once: {duplicate.asDict()}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    check: bool = True,
) -> DataFrame:
    """Update matched target rows, insert new ones and record each row's ``action``.

    Nulls in the source overwrite target values. Columns in ``insert_only`` keep the target's
    value on a match. Disable ``check`` only if the source keys are known to be unique.
    """
    if check:
        require_unique(source, keys)
    value_columns = [column for column in target.columns if column not in keys]
    old, new = col("_old"), col("_new")
    joined = target.select(*keys, struct(*value_columns).alias("_old")).join(
        source.select(*keys, struct(*value_columns).alias("_new")), list(keys), "full"
    )

    def merge_column(column: str) -> Column:
        if column in keys:
            return col(column)
        use_source = old.isNull() if column in insert_only else new.isNotNull()
        return when(use_source, new[column]).otherwise(old[column]).alias(column)

    action = when(new.isNull(), KEPT).when(old.isNull(), INSERTED).otherwise(UPDATED)
    return joined.select(*map(merge_column, target.columns), action.alias(ACTION))


def apply_changes(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the latest row for each key in the change feed into ``table``."""
    return upsert(table, get_latest_changes(updates, key), [key], check=False).drop(
        ACTION
    )


def filter_to_key_range(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the integer key range that ``batch`` spans.

    Ids increase over time, so a join with the batch can then skip most files by min/max statistics.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return table.filter(col(key).between(min_key, max_key))


def get_new_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose integer key is not in ``existing``. The result is cheap to reread."""
    existing_keys = filter_to_key_range(existing, batch, key).select(key)
    if existing_keys.isEmpty():
        return batch
    new_rows = batch.join(
        prepare_for_skew_join(existing_keys.distinct()), key, "left_anti"
    )
    return materialize(new_rows.select(*batch.columns))


def split_into_batches(
    df: DataFrame, key: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ordered, similarly sized ranges of a non-null numeric or timestamp key."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = percentile_approx(key, probabilities, 100).cast("array<string>")
    split_points = df.agg(quantiles).first()[0] if probabilities else None
    bounds = [lit(point).cast(df.schema[key].dataType) for point in split_points or []]
    for lower, upper in pairwise([None, *bounds, None]):
        batch = df if lower is None else df.filter(col(key) > lower)
        yield batch if upper is None else batch.filter(col(key) <= upper)
