"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    `edges` has two columns of node ids. Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node it knows, until the
    graph is a set of stars. Rounds are written under `work`, which keeps plans
    short and survives lost executors; nodes with many edges are only ever
    aggregated or joined.
    """
    spark = edges.sparkSession
    a, b = (F.col(name) for name in edges.columns)
    current = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    before = None
    for step in count():
        current.write.parquet(f"{work}/round-{step}")
        current = spark.read.parquet(f"{work}/round-{step}")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_003)).first())
        if state == before or not state[0]:
            return current.select("node", F.col("low").alias("component")).union(
                current.select("low", F.col("low")).distinct()
            )
        before = state
        both = current.union(current.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("low"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "low")
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        current = smaller.union(least.toDF("node", "low")).distinct()
