"""Connected components of a table of links, in few rounds however long the chains are.

Each round joins every node's larger neighbours to the smallest node it sees, then its
smaller ones (the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). Links turn into one star per component; the number of
rounds grows with the logarithm of the component, not with the length of its chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("lowest").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    met = links.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return met.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of (a, b) links that are not the smallest of their component.

    component is the smallest node that can be reached. Links may repeat, run both ways, or join a node
    to itself; links with a null end are left out.
    """
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if found == state:
            return stars.toDF("node", "component")
        state = found
        stars = _small_star(_large_star(stars)).checkpoint()
