"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest node of each linked node's component, as columns node and component.

    Every round each node takes the smallest label among its own, its neighbours'
    and its label's own label, so labels jump ahead and chains need few rounds.
    Rounds go on until no label changes. Lineage is cut by reliable checkpoints.
    NULL ends and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where(F.col(left) != F.col(right)).select(F.col(left).alias("node"), F.col(right).alias("other"))
    both = ends.unionByName(ends.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("component"))
    labels = labels.withColumn("component", F.least("node", "component")).checkpoint()
    while True:
        # A link to the node's present label makes the label's own label one of the offers.
        reach = both.unionByName(labels.select("node", F.col("component").alias("other")))
        offers = (
            reach.join(labels.select(F.col("node").alias("other"), F.col("component").alias("offer")), "other")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        following = (
            labels.join(offers, "node", "left")
            .select("node", F.least("component", "offer").alias("component"), (F.col("offer") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        labels = following.select("node", "component")
        if following.where("moved").isEmpty():
            return labels
