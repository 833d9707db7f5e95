"""Anomaly scoring to prioritise logged stock updates for audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import is_blank
from tallyhouse.operators.keys import assign_keys
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize

_PRIOR_UPDATES = 10
_MIN_STDDEV = 0.1
_NO_REASON_PENALTY = 1.0


def score_stock_anomalies(updates: DataFrame) -> DataFrame:
    """Rank updates with non-null before and after quantities by descending anomaly ``score``.

    The log magnitude of each change is z-scored against other changes in the same direction, per
    product for ``product_z`` and per user for ``user_z``. Both use leave-one-out statistics,
    smoothed towards the chain-wide average, which dominates for small groups.
    The score is the mean of the two z-scores, plus a penalty if the update has no reason.
    """
    change = col("quantity_after").cast("double") - col("quantity_before")
    passthrough_cols = updates.drop("reason").columns
    changes = materialize(
        updates.dropna(subset=["quantity_before", "quantity_after"]).select(
            *passthrough_cols,
            (~is_blank("reason")).alias("has_reason"),
            (change < 0).alias("is_loss"),
            log1p(F.abs(change)).alias("size"),
        )
    )
    size = col("size")
    global_stats = changes.groupBy("is_loss").agg(
        avg(size).alias("usual"), avg(size * size).alias("usual_square")
    )
    # Safe to broadcast: at most two rows, one for losses and one for gains.
    scored = changes.join(broadcast(global_stats), "is_loss")
    for group_key, z_score_col in (
        ("product_id", "product_z"),
        ("user_name", "user_z"),
    ):
        group_stats = changes.groupBy(group_key, "is_loss").agg(
            count("*").alias("n"),
            F.sum(size).alias("sum"),
            F.sum(size * size).alias("squares"),
        )
        scored = (
            scored.join(
                prepare_for_skew_join(group_stats), [group_key, "is_loss"], "left"
            )
            .withColumn(z_score_col, F.round(_z_score(), 6))
            .drop("n", "sum", "squares")
        )
    penalty = when(col("has_reason"), 0).otherwise(_NO_REASON_PENALTY)
    score = (col("product_z") + col("user_z")) / 2 + penalty
    scores = materialize(
        scored.select(
            *passthrough_cols, "has_reason", "product_z", "user_z", score.alias("score")
        )
    )
    ranked = assign_keys(scores, "position", [-col("score"), "log_id"])
    return ranked.select("position", *scores.columns).orderBy("position")


def _z_score() -> Column:
    size = col("size")
    weight = zeroifnull(col("n") - 1) + _PRIOR_UPDATES
    mean = (zeroifnull(col("sum") - size) + col("usual") * _PRIOR_UPDATES) / weight
    sum_sq = (
        zeroifnull(col("squares") - size * size) + col("usual_square") * _PRIOR_UPDATES
    )
    variance = greatest(sum_sq / weight - mean * mean, lit(_MIN_STDDEV**2))
    return (size - mean) / sqrt(variance)
