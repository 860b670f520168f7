"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates two star operations until nothing changes: every node hands its larger, then
    its smaller neighbours to the smallest node it knows. The number of rounds grows with
    the logarithm of the longest path. Loops and repeated edges do no harm.
    """
    known = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        known = saved(small, "edges")
        now = tuple(known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
