"""Connected components of records linked through shared keys.

The components are found with the alternating large-star / small-star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", 2014). Edges are kept as pairs ``(a, b)`` with ``a > b``. Both steps replace edges
by edges to the smallest node of a neighbourhood, so connectivity is preserved while every
component shrinks towards a star around its smallest node; the number of rounds grows with
the square of the logarithm of the component size at worst, and each round moves each edge
a constant number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed pairs ``(u, v)`` for every undirected edge, in both directions."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour larger than a node to the smallest node of that neighbourhood."""
    d = _both_ways(edges)
    smallest = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint()
    return d.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of those neighbours."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = smaller.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: no centre is also a leaf, and every
    leaf has exactly one edge. Then each star is a whole component around its smallest node."""
    leaves = edges.select(F.col("a").alias("n"))
    centres = edges.select(F.col("b").alias("n")).distinct()
    if leaves.join(centres, "n").limit(1).count() > 0:
        return False
    return edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count() == 0


def settled_stars(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Edges ``(a, b)`` from every node to the smallest node it is connected to, itself left out.

    ``edges`` holds distinct links ``(a, b)`` with ``a > b``. Large-star and small-star rounds
    alternate until the edges form one star per component. Every round's edges and every
    aggregated side of a join are checkpointed to the shared checkpoint folder. That bounds
    the lineage, lets the job resume when executors are lost, and leaves both inputs of each
    join as plain shuffles, which adaptive execution can split when one node has many links.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(pairs):
            return pairs
        pairs = small_star(large_star(pairs).checkpoint()).checkpoint()
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def components_via_keys(edges: DataFrame, node: str = "node", key: str = "key", max_rounds: int = 10_000) -> DataFrame:
    """Smallest node id reachable from each node, where nodes sharing a key are linked.

    ``edges`` holds ``(node, key)`` pairs: node ids (bigint) and the link keys they carry.
    Nodes that share a key are linked, and components are taken transitively. Returns one
    row per node that appears in ``edges``: ``node``, ``component``.

    Each key first becomes a star: all its nodes are linked to its smallest node (an
    aggregation combined map-side, so a key shared by a third of the nodes costs one row per
    task, and no pairs within a key are ever formed). ``settled_stars`` does the rest.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    centres = links.groupBy("key").agg(F.min("node").alias("centre")).checkpoint()
    pairs = (
        links.join(centres, "key")
        .where(F.col("node") != F.col("centre"))
        .select(F.col("node").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )
    pairs = settled_stars(pairs, max_rounds)
    nodes = links.select("node").distinct()
    leaf_of = pairs.select(F.col("a").alias("node"), F.col("b").alias("centre"))
    return nodes.join(leaf_of, "node", "left").select(
        F.col("node").alias(node), F.coalesce(F.col("centre"), F.col("node")).alias("component")
    )
