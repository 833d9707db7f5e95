"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, when

from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (high, low) edges to one per non-root node, pointing to its component's lowest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count grows logarithmically with the longest path.
    """

    def get_min_neighbours(graph: DataFrame, join_key: str) -> DataFrame:
        return prepare_for_skew_join(
            graph.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")
        )

    edges = materialize(edges.distinct())
    while True:
        large_star = edges.join(get_min_neighbours(edges, "low"), "low", "left").select(
            "high",
            coalesce("lowest", "low").alias("low"),
            isnotnull("lowest").alias("moved"),
        )
        needs_relink = col("low") != col("lowest")
        observation = Observation()
        edges = materialize(
            large_star.join(get_min_neighbours(large_star, "high"), "high")
            .groupBy(
                when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
                col("lowest").alias("low"),
            )
            .agg(bool_or(col("moved") | needs_relink).alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return edges
