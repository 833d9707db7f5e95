"""Identity resolution: find the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.text import normalise_identification
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.skew import prepare_for_skew_join


def group_identities(records: DataFrame) -> DataFrame:
    """Group customers that ever shared an identification number, directly or transitively.

    ``records`` has any number of (customer_id, identification) rows per customer. A group's id is
    its lowest customer id. Customers sharing a number are linked only to the lowest id among them,
    so there are never more edges than records.
    """
    normalised = records.select(
        "customer_id", normalise_identification("identification").alias("number")
    )
    min_ids = (
        normalised.dropna().groupBy("number").agg(F.min("customer_id").alias("low"))
    )
    edges = normalised.join(prepare_for_skew_join(min_ids), "number").select(
        col("customer_id").alias("high"), "low"
    )
    members = find_connected_components(edges.filter("high > low")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    return (
        records.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .join(prepare_for_skew_join(group_sizes), "group_id", "left")
        .select(
            "customer_id",
            "group_id",
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
