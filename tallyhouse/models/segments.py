"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.sales import get_valid_sales
from tallyhouse.sources.schemas import MONEY
from tallyhouse.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "sale_count", "spend")


def segment_customers(
    headers: DataFrame, as_of_date: date, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM features before ``as_of_date`` and their k-means ``segment``.

    Features are log-scaled and standardised. Segments are numbered by ascending centroid spend.
    """
    customers = materialize(
        get_valid_sales(headers)
        .filter(
            isnotnull("customer_id")
            & (F.col("sold_at") < timestamp_ntz_literal(as_of_date))
        )
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), to_date(F.max("sold_at"))).alias("recency_days"),
            count("*").alias("sale_count"),
            total("total").cast(MONEY).alias("spend"),
        )
    )
    log_features = [log1p(greatest(feature, lit(0))) for feature in _RFM_FEATURES]
    means, stds = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stds):
        return customers.withColumn("segment", lit(1))

    scaled = [
        (col - mean) / (std or 1)
        for col, mean, std in zip(log_features, means, stds, strict=True)
    ]
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.02).fit(features)
    centroid_spends = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")).cast("int")
    return model.transform(features).select(
        *customers.columns, segment.alias("segment")
    )
