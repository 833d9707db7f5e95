"""Predict the cancellation risk of sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    log,
    log2,
    struct,
    timestamp_diff,
    when,
    zeroifnull,
)

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.vocabulary import CANCELLED

# These features have at most a few dozen distinct values.
_LOW_CARDINALITY_FEATURES = ("size_band", "hour", "recorded_late")


def _feature_columns() -> dict[str, Column]:
    delay_hours = timestamp_diff("HOUR", "sold_at", "recorded_at")
    return {
        "size_band": when(col("total") > 0, floor(log2(col("total") + 1))),
        "hour": hour("sold_at"),
        "recorded_late": delay_hours >= 24,
        "employee": col("employee_id"),
        "customer": col("customer_id"),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def predict_cancellation_risk(
    headers: DataFrame, cutoff_date: date, prior_sales: int = 100
) -> DataFrame:
    """Predict cancellation ``risk`` for sales from ``cutoff_date`` on, training on earlier sales.

    The model is a scorecard. Each feature (sale size, hour, employee, customer, and whether the
    sale was recorded late) shifts the log odds by the amount observed in the training data.
    Each rate is smoothed towards the base rate with a pseudo-count of ``prior_sales``, so a rare
    employee or customer has little effect. Training is one aggregation per feature, not iterative.
    """
    # Wrap the features in structs to make the joins null-safe.
    features = {
        name: struct(value.alias("value")) for name, value in _feature_columns().items()
    }
    sales = headers.dropna(subset=["sold_at", "status"]).withColumns(
        {"cancelled": col("status") == CANCELLED, **features}
    )
    in_scoring_period = col("sold_at") >= timestamp_ntz_literal(cutoff_date)
    training_sales = sales.filter(~in_scoring_period)
    base_rate = training_sales.agg(
        (count_if("cancelled") + 0.5) / (count("*") + 1)
    ).first()[0]
    intercept = _log_odds(lit(base_rate))
    rate = (count_if("cancelled") + prior_sales * base_rate) / (
        count("*") + prior_sales
    )

    scored = sales.filter(in_scoring_period).withColumn("log_odds", intercept)
    for feature in features:
        shifts = training_sales.groupBy(feature).agg(
            (_log_odds(rate) - intercept).alias("shift")
        )
        shifts = (
            broadcast(shifts)
            if feature in _LOW_CARDINALITY_FEATURES
            else prepare_for_skew_join(shifts)
        )
        scored = (
            scored.join(shifts, feature, "left")
            .withColumn("log_odds", col("log_odds") + zeroifnull("shift"))
            .drop("shift")
        )
    risk = 1 / (1 + exp(-col("log_odds")))
    return scored.select("sale_id", "cancelled", risk.alias("risk"))
