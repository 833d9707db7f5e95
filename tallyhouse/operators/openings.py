"""Evaluate slices of a stock history and compute the opening stock of each slice.

A history is the movements of one product, or of one ``LANE`` of it if its lanes share no stock.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.ledger import is_accepted, explode_legs
from tallyhouse.operators.sequential import OUTCOME_SCHEMA, close_stock, judge_movements
from tallyhouse.operators.skew import SLICE
from tallyhouse.sources.scratch import materialize, partitioned_copy, new_scratch_path
from tallyhouse.sources.tables import create_small_df
from tallyhouse.vocabulary import ADJUST, SALE, SHORT, TRANSFER

LANE = "_lane"
HISTORY_KEY = ["product_id", LANE]
STOCK_ROW_KEY = [*HISTORY_KEY, "warehouse_id"]

# Maps each history key to its slice ids. The number of shuffle partitions bounds the slice count.
Slices = dict[tuple[int, int], list[int]]

_SLICE_KEY = [*HISTORY_KEY, SLICE]
_SLICE_STOCK_KEY = [*_SLICE_KEY, "warehouse_id"]
_RETRIES_PER_SLICE = 3


def explode_affected_warehouses() -> Column:
    """Explode a movement into the one or two warehouses whose stock it affects."""
    warehouse_ids = array(
        "warehouse_id", when(col("kind") == TRANSFER, col("to_warehouse_id"))
    )
    return explode(array_compact(warehouse_ids)).alias("warehouse_id")


def judge(
    openings: DataFrame,
    sliced: DataFrame,
    order: Sequence[str],
    compare_warehouses: bool = False,
) -> DataFrame:
    """Build the ledger of each slice from its opening stock, in one shuffle and one pass."""
    rows = _union_and_sort(
        openings.select(*_SLICE_STOCK_KEY, "stock"), sliced, _SLICE_KEY, order
    )
    return rows.mapInArrow(
        partial(judge_movements, compare_warehouses=compare_warehouses),
        StructType(rows.schema.fields + from_arrow_schema(OUTCOME_SCHEMA).fields),
    ).where("kind != 'OPENING'")


def compute_slice_openings(
    stock: DataFrame, busy: DataFrame, order: Sequence[str], all_warehouses: bool
) -> DataFrame:
    """Compute the exact opening stock rows of every slice.

    Openings are computed speculatively in parallel where possible. Transfers between understocked
    warehouses never lose their dependence on the opening stock, so histories containing only such
    transfers are processed sequentially from the start.
    """
    stock, slices = materialize(stock), _collect_slices(busy)
    sequential_slices = {
        key: slices.pop(key) for key in _find_overdrawn_transfer_histories(stock, busy)
    }
    opening_dfs = []
    if sequential_slices:
        opening_dfs.append(
            _compute_openings_sequentially(stock, sequential_slices, busy, order)
        )
    if slices:
        speculative_rows = busy.join(
            _build_slice_index(slices, busy), _SLICE_KEY, "left_semi"
        )
        opening_dfs.append(
            _compute_openings_speculatively(
                stock, speculative_rows, order, all_warehouses
            )
        )
    return reduce(DataFrame.union, opening_dfs)


def _find_overdrawn_transfer_histories(
    stock: DataFrame, busy: DataFrame
) -> list[tuple[int, int]]:
    """The histories that hold only transfers, which together would overdraw some warehouse."""
    legs = array(
        struct("warehouse_id", (-col("quantity")).alias("change")),
        struct(
            col("to_warehouse_id").alias("warehouse_id"),
            col("quantity").alias("change"),
        ),
    )
    net_flows = (
        busy.select(*HISTORY_KEY, "kind", inline(legs))
        .groupBy(*STOCK_ROW_KEY)
        .agg(
            try_sum("change").alias("net"),
            bool_and(col("kind") == TRANSFER).alias("pure"),
        )
    )
    initial = stock.select(*STOCK_ROW_KEY, struct("stock").alias("initial"))
    closing = when(isnull("initial"), 0).otherwise(col("initial.stock")) + col("net")
    by_history = net_flows.join(initial, STOCK_ROW_KEY, "left").groupBy(*HISTORY_KEY)
    flagged = by_history.agg(
        (bool_and("pure") & bool_or(closing < 0)).alias("is_chain")
    )
    return list(map(tuple, flagged.where("is_chain").select(*HISTORY_KEY).collect()))


def _compute_openings_speculatively(
    stock: DataFrame, busy: DataFrame, order: Sequence[str], all_warehouses: bool
) -> DataFrame:
    """Compute openings by evaluating slices speculatively and refining the estimates.

    All slices run in parallel from estimated openings. Each trial also records how far an opening
    could vary without changing a verdict, so propagating stock through the trials improves the
    estimates and shows which trials remain valid. The others are retried. This usually converges
    in two or three passes, since a stockout or stock count removes the dependence on the opening.

    Speculation stops for a history once a retry resolves only its first slice. It then falls back
    to sequential processing from its first failed slice, whose opening is exact.
    """
    estimates = _build_initial_states(stock, busy, all_warehouses).withColumn(
        "opening", col("initial")
    )
    states = materialize(_propagate_openings(_try(materialize(estimates), busy, order)))
    retryable = failed = _collect_slices(states.where("NOT holds"))
    retries_left = _RETRIES_PER_SLICE * sum(map(len, retryable.values()))
    while (
        retryable
        and (retries_left := retries_left - sum(map(len, retryable.values()))) >= 0
    ):
        states = _retry_slices(states, retryable, busy, order)
        failed = _collect_slices(states.where("NOT holds"))
        retryable = {
            key: ids
            for key, ids in failed.items()
            if len(ids) < len(retryable.get(key, ())) - 1
        }
    if not failed:
        return _to_opening_stock_rows(states)

    all_slices = _collect_slices(states)
    pending = {
        key: [i for i in all_slices[key] if i >= ids[0]] for key, ids in failed.items()
    }
    slice_index = _build_slice_index(pending, busy)
    by_stock_row = states.join(slice_index, _SLICE_KEY).groupBy(*STOCK_ROW_KEY)
    initial = by_stock_row.agg(min_by("opening", SLICE).alias("opening")).where(
        isnotnull("opening")
    )
    fallback = _compute_openings_sequentially(
        initial.select(*STOCK_ROW_KEY, "opening.stock"), pending, busy, order
    )
    return _to_opening_stock_rows(
        states.join(slice_index, _SLICE_KEY, "left_anti")
    ).union(fallback)


def _union_and_sort(
    stock: DataFrame,
    movements: DataFrame,
    partition_keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Union opening stock with movements and sort each group; null timestamps put openings first."""
    opening_rows = stock.withColumnRenamed("stock", "quantity").withColumn(
        "kind", lit("OPENING")
    )
    rows = movements.unionByName(opening_rows, allowMissingColumns=True)
    return rows.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, *order
    )


def _collect_slices(rows: DataFrame) -> Slices:
    slices = defaultdict(list)
    for *history_key, slice_id in sorted(rows.select(*_SLICE_KEY).distinct().collect()):
        slices[tuple(history_key)].append(slice_id)
    return dict(slices)


def _build_slice_index(slices: Slices, busy: DataFrame) -> DataFrame:
    """Build a broadcast lookup of each slice's zero-based position (``turn``) in its history's list."""
    rows = [
        (*key, slice_id, turn)
        for key, ids in slices.items()
        for turn, slice_id in enumerate(ids)
    ]
    schema = busy.select(*_SLICE_KEY, lit(0).alias("turn")).schema
    return broadcast(create_small_df(busy.sparkSession, rows, schema))


def _retry_slices(
    states: DataFrame, slices: Slices, busy: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Rerun the given slices from their updated openings, then propagate through all trials again."""
    slice_index = _build_slice_index(slices, busy)
    trials = states.drop("holds")
    retried = _try(
        trials.join(slice_index, _SLICE_KEY, "left_semi").drop("trial"),
        busy.join(slice_index, _SLICE_KEY, "left_semi"),
        order,
    )
    return materialize(
        _propagate_openings(
            trials.join(slice_index, _SLICE_KEY, "left_anti").unionByName(retried)
        )
    )


def _compute_openings_sequentially(
    stock: DataFrame, slices: Slices, busy: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Compute the openings of consecutive slices sequentially, starting from ``stock``.

    Each iteration reads one slice per history and writes only its closing balances, to minimize
    the serial work.
    """
    spark = busy.sparkSession
    slice_index = _build_slice_index(slices, busy)
    base_path = new_scratch_path(spark, "balances")
    reader = spark.read.schema(stock.schema)
    stock.join(slice_index, HISTORY_KEY, "left_semi").write.parquet(
        f"{base_path}/turn=0"
    )
    with partitioned_copy(
        busy.join(slice_index, _SLICE_KEY).drop(SLICE), "turn"
    ) as partitioned:
        for turn in range(max(map(len, slices.values())) - 1):
            opening = reader.parquet(f"{base_path}/turn={turn}")
            closing = _close(opening, partitioned.where(col("turn") == turn), order)
            closing.write.parquet(f"{base_path}/turn={turn + 1}")
    return (
        reader.parquet(base_path)
        .join(slice_index, [*HISTORY_KEY, "turn"])
        .select(*_SLICE_STOCK_KEY, "stock")
    )


def _close(opening: DataFrame, movements: DataFrame, order: Sequence[str]) -> DataFrame:
    rows = _union_and_sort(opening, movements, HISTORY_KEY, order)
    return rows.select(
        *STOCK_ROW_KEY, "kind", "to_warehouse_id", "quantity"
    ).mapInArrow(
        partial(close_stock, schema=to_arrow_schema(opening.schema)), opening.schema
    )


def _build_initial_states(
    stock: DataFrame, busy: DataFrame, all_warehouses: bool
) -> DataFrame:
    """Return the stock rows required by each slice, with their ``initial`` state from ``stock``.

    A state is a struct with a single ``stock`` field, or null if the row does not exist yet.
    """
    required_keys = busy.select(*_SLICE_KEY, explode_affected_warehouses()).distinct()
    if all_warehouses:
        slices = required_keys.groupBy(*HISTORY_KEY).agg(
            collect_set(SLICE).alias("slices")
        )
        stock_keys = (
            required_keys.select(*STOCK_ROW_KEY)
            .union(stock.select(*STOCK_ROW_KEY))
            .distinct()
        )
        required_keys = stock_keys.join(slices, HISTORY_KEY).select(
            *STOCK_ROW_KEY, explode("slices").alias(SLICE)
        )
    initial = stock.select(*STOCK_ROW_KEY, struct("stock").alias("initial"))
    return required_keys.join(initial, STOCK_ROW_KEY, "left")


def _to_opening_stock_rows(states: DataFrame) -> DataFrame:
    return states.where(isnotnull("opening")).select(*_SLICE_STOCK_KEY, "opening.stock")


def _try(guesses: DataFrame, busy: DataFrame, order: Sequence[str]) -> DataFrame:
    """Evaluate slices from their estimated openings and add a ``trial`` summary per stock row.

    The verdicts remain valid for any opening at most ``spare`` lower or less than ``lacking`` higher.
    """
    is_debit = col("kind").isin(SALE, TRANSFER) & (col("leg") == 1)
    shortfall = col("quantity") - zeroifnull("stock_before")
    summaries = (
        explode_legs(judge(_to_opening_stock_rows(guesses), busy, order))
        .groupBy(*_SLICE_STOCK_KEY)
        .agg(
            max_by(
                struct(col("stock_after").alias("stock")),
                when(is_accepted(), struct(*order, "leg")),
            ).alias("closing"),
            bool_or(is_accepted() & (col("kind") == ADJUST)).alias("counted"),
            F.min(when(is_accepted() & is_debit, col("stock_after"))).alias("spare"),
            F.min(when(col("verdict") == SHORT, shortfall)).alias("lacking"),
        )
    )
    trial = struct("opening", "closing", "counted", "spare", "lacking")
    return guesses.join(summaries, _SLICE_STOCK_KEY, "left").select(
        *guesses.columns, when(isnotnull("counted"), trial).alias("trial")
    )


def _opening_delta(opening: Column, trial: Column) -> Column:
    return opening.stock - trial.opening.stock


def _is_trial_valid(opening: Column, trial: Column) -> Column:
    """Check whether a trial's verdicts for one stock row remain valid for ``opening``."""
    delta = _opening_delta(opening, trial)
    within_tolerance = (
        delta.isNotNull()
        & (trial.spare.isNull() | (delta >= -trial.spare))
        & (trial.lacking.isNull() | (delta < trial.lacking))
    )
    return trial.isNull() | opening.eqNullSafe(trial.opening) | within_tolerance


def _closing_delta(opening: Column, trial: Column) -> Column:
    """Return the part of the opening delta that carries through to the slice's closing stock.

    Exact if the trial is valid. Otherwise, assumes that changed verdicts absorb the remainder.
    """
    delta = _opening_delta(opening, trial)
    is_reset = trial.counted | delta.isNull() | (delta >= trial.lacking)
    return when(is_reset, 0).otherwise(greatest(delta, -trial.spare))


def _closing_state(opening: Column, trial: Column) -> Column:
    """Return the closing state of a slice that starts from ``opening``."""
    is_unchanged = trial.closing.isNull() | (
        trial.closing.stock.isNull() & opening.isNotNull()
    )
    stock = trial.closing.stock + _closing_delta(opening, trial)
    return when(is_unchanged, opening).otherwise(struct(stock.alias("stock")))


def _propagate_openings(trials: DataFrame) -> DataFrame:
    """Propagate each stock row through its slices, updating ``opening`` and the ``holds`` flag."""
    histories = trials.groupBy(*STOCK_ROW_KEY, "initial").agg(
        sort_array(collect_list(struct(SLICE, "trial"))).alias("steps")
    )
    openings = aggregate(
        "steps",
        array("initial"),
        lambda acc, step: array_append(
            acc, _closing_state(element_at(acc, -1), step.trial)
        ),
    )
    zipped = arrays_zip(col("steps").alias("step"), openings.alias("opening"))
    return (
        histories.select(*STOCK_ROW_KEY, "initial", inline(zipped))
        .where(isnotnull("step"))
        .select(*STOCK_ROW_KEY, "initial", "opening", "step.*")
        .withColumn("holds", _is_trial_valid(col("opening"), col("trial")))
    )
