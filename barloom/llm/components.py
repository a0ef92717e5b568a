"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import skew_safe_join
from barloom.workspace import checkpoint, materialize_to_parquet


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``raw_edges`` has two integer columns. Each iteration points every node at its lowest neighbour's lowest neighbour
    and reattaches its other smaller neighbours to its lowest one, so paths shrink geometrically until only star graphs
    remain. Adjacency lists are never collected: high-degree nodes are handled by partial aggregation and a salted join.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        endpoints = edges.select("node", "lower").union(
            edges.select("lower", F.lit(None))
        )
        nodes = checkpoint(
            endpoints.groupBy("node")
            .agg(F.min("lower").alias("root"), F.count("*").alias("degree"))
            .dropna()
        )
        if nodes.where(F.col("degree") > 1).isEmpty():
            return nodes.select("node", "root")
        edges_to_rewire = (
            nodes.select("node", "root")
            .union(edges.select("lower", "node"))
            .toDF("fixed", "node")
        )
        edges_with_roots = skew_safe_join(
            edges_to_rewire, nodes.drop("degree"), ["node"]
        )
        edges = _canonicalize_edges(
            edges_with_roots.select("fixed", F.coalesce("root", "node"))
        )


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orienting each edge from its larger ``node`` to its ``lower`` one.

    The result is written to Parquet because a checkpoint would square Spark's size estimate on every iteration.
    """
    non_loop_edges = raw_edges.toDF("one", "other").where(
        F.col("one") != F.col("other")
    )
    edges = non_loop_edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("lower")
    )
    return materialize_to_parquet(edges.distinct(), "links")
