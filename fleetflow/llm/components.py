"""Connected components of a graph given as pairs, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.shared import keep


def connect(pairs: DataFrame) -> DataFrame:
    """Per node of ``pairs`` (a, b): node and cluster, the smallest node that it is linked with.

    Alternates two steps: every node hands its larger neighbours to the smallest
    node that it knows, then its smaller ones.  Each step keeps the components
    and flattens their trees, until all are stars.
    """
    edges = keep(pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("low", "high").toDF("high", "low"))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high")
        small = moved.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        after = keep(small.select("e.high", "e.low").where("high > low").distinct(), "links")
        before, edges = state, after
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            break
    own = edges.select(F.col("low").alias("node"), F.col("low").alias("cluster")).distinct()
    return keep(edges.toDF("node", "cluster").union(own), "clusters")
