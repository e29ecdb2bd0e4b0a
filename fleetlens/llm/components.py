"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.workspace import stored


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, below the smallest it knows. Each step is a partial aggregate and a key join, so
    a hub with a third of all edges sends one minimum per task. The number of rounds is logarithmic
    in practice. Each round is written to the shared folder. Edges of a node to itself are ignored.
    """
    edges = stored(spark, _distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "components")
    fingerprint = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*fingerprint).first()
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _distinct(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(
            spark,
            _distinct(small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))),
            "components",
        )
        now = edges.agg(*fingerprint).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
