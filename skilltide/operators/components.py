"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) until every edge points from a node to the smallest node
of its component. Each round is an aggregate and a join keyed by node; a node with a huge
neighbourhood is split across tasks by adaptive skew handling, and no round ever pairs
neighbours with each other. Edges are checkpointed each round (to the session's reliable
checkpoint folder) so the lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.sources.layers import use_shared_checkpoints


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _symmetric(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("_m"))
    low = low.select("u", F.least(F.col("u"), F.col("_m")).alias("_m"))
    return sym.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("_m"))
    moved = directed.join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    own = low.select("u", F.col("_m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node that has a parent has one only, and no parent has a parent itself."""
    children = edges.groupBy("u").agg(F.count("*").alias("parents"))
    two_parents = children.where("parents > 1").select("u")
    pointing_at_child = edges.select(F.col("v").alias("u")).join(children, "u", "left_semi")
    return two_parents.unionByName(pointing_at_child).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    ``edges`` has comparable columns ``u`` and ``v``. Returns ``node, component``.
    """
    use_shared_checkpoints(edges.sparkSession)
    downward = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = downward.where(F.col("u") != F.col("v")).distinct().checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots)
