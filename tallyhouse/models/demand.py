"""Demand forecasting and price elasticity. ``sold_lines`` comes from ``sales.get_sold_lines``."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    date_add,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    posexplode,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tallyhouse.functions.calendar import weeks_since
from tallyhouse.functions.money import total
from tallyhouse.sources.scratch import materialize

LOOKBACK_WEEKS = (1, 4, 13, 52)

# With no training data, forecast the mean of the last quarter (13 weeks).
PRIOR_WEIGHTS = (0.0, 0.0, 1.0, 0.0)


def forecast_demand(
    sold_lines: DataFrame, first_week: date, horizon: int = 4, shrinkage: float = 1.0
) -> DataFrame:
    """Return forecast and actual units per product for ``horizon`` weeks from ``first_week``.

    The forecast is a weighted sum of the product's mean log demand over each of ``LOOKBACK_WEEKS``.
    The weights are shared by all products and fitted on the last period before ``first_week``, so
    later sales cannot leak in. The fit is a ridge regression, regularised towards ``PRIOR_WEIGHTS``
    with strength ``shrinkage``, so it is defined for any number of products, including zero. The
    log scale keeps a mis-scanned quantity from dominating.
    """

    def mean_log_demand(start: int, end: int) -> Column:
        log_units = when(col("week").between(start, end - 1), log1p("units"))
        # Decimal sums do not depend on the order in which tasks finish.
        return total(log_units.cast("decimal(18, 12)")).cast("double") / (end - start)

    def build_features(cutoff: int) -> Column:
        return array(
            *(mean_log_demand(cutoff - lookback, cutoff) for lookback in LOOKBACK_WEEKS)
        )

    actuals = [
        total(when(col("week") == week, col("units"))) for week in range(horizon)
    ]
    histories = materialize(
        sold_lines.filter("product_id IS NOT NULL AND quantity > 0")
        .groupBy("product_id", weeks_since("sold_at", first_week).alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.min("week").alias("first_sold"),
            build_features(-horizon).alias("earlier_levels"),
            mean_log_demand(-horizon, 0).alias("label"),
            build_features(0).alias("levels"),
            array(*actuals).alias("actuals"),
        )
        .filter("first_sold < 0")
    )
    weights = _fit_weights(histories.filter(col("first_sold") < -horizon), shrinkage)
    log_forecast = sum(
        col("levels")[index] * weight for index, weight in enumerate(weights)
    )
    forecast = expm1(least(greatest(log_forecast, lit(0.0)), array_max("levels") + 1))
    return histories.select(
        "product_id", forecast.alias("forecast_units"), posexplode("actuals")
    ).select(
        "product_id",
        date_add(lit(first_week), col("pos") * 7).alias("week_start"),
        col("col").alias("actual_units"),
        "forecast_units",
    )


def _fit_weights(training_data: DataFrame, shrinkage: float) -> list[float]:
    """Solve the ridge normal equations, aggregating their sums in one pass over the products."""
    n_features = len(LOOKBACK_WEEKS)
    terms = [*(f"earlier_levels[{index}]" for index in range(n_features)), "label"]
    sums = training_data.selectExpr(
        *(
            f"zeroifnull(sum(CAST({a} * {b} AS decimal(28, 12))))"
            for a in terms[:-1]
            for b in terms
        )
    ).first()
    moments = np.array(sums, float).reshape(n_features, n_features + 1)
    rhs = moments[:, -1] + shrinkage * np.array(PRIOR_WEIGHTS)
    return (
        np.linalg.solve(moments[:, :-1] + shrinkage * np.eye(n_features), rhs)
        .round(6)
        .tolist()
    )


def estimate_price_elasticity(sold_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log quantity on log price per category, with product fixed effects.

    The slope has a closed form: the sum of per-product ``sxy`` divided by the sum of per-product
    ``sxx``. It is null if no product in the category was sold at more than one price.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    has_price_variation = F.min("unit_price") < F.max("unit_price")
    return (
        sold_lines.filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            when(has_price_variation, regr_sxy(log_quantity, log_price)).alias("sxy"),
            when(has_price_variation, regr_sxx(log_quantity, log_price)).alias("sxx"),
        )
        .join(products.filter(isnotnull("category_id")), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
