"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (a, b): the smallest id it is connected with.

    Every round hangs each node and its neighbours on the smallest of them, first
    those above the node, then those below, until nothing moves. Rounds grow with
    the logarithm of the graph, and no node's neighbours are gathered in one place.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        least = rows.groupBy("a").agg(F.min("b").alias("m"))
        return rows.join(least.select(F.col("a").alias("of"), F.least("a", "m").alias("m")), F.col("a") == F.col("of"))

    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b").distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = smallest(large)
        now = written(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b").where(
            "a <> b").distinct(), "edges")
        # Sums of hashes tell whether the edges are still the same ones.
        after = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
