"""Connected components of an undirected graph held as a DataFrame of edges.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its least node in O(log^2 n) rounds. Each round is a few
aggregations and joins over the edges, never a per-node collection, so a
component holding a third of all nodes is still spread over many tasks: the
minimum per node is a partial aggregation, stored before it is joined, so that
adaptive execution can split the partition of a hub node. Each round is written as a table to the
shared checkpoint folder and read back, which cuts the lineage, survives a lost
executor and gives the next round exact sizes to plan with.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacfreq.storage import new_work_folder, stored


def _normalized(edges: DataFrame) -> DataFrame:
    """Edges as distinct (big, small) pairs without self-loops."""
    a, b = F.col("src"), F.col("dst")
    return (
        edges.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
        .where(F.col("big") != F.col("small"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's least
    neighbourhood member (itself included)."""
    directed = edges.select(F.col("big").alias("node"), F.col("small").alias("nbr")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("big").alias("nbr"))
    )
    least = directed.groupBy("node").agg(F.min("nbr").alias("m"))
    least = stored(least.select("node", F.least(F.col("node"), F.col("m")).alias("m")), "least-neighbours")
    larger = directed.where(F.col("nbr") > F.col("node"))
    return _normalized(
        larger.join(least, on="node").select(F.col("nbr").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    least = stored(edges.groupBy("big").agg(F.min("small").alias("m")), "least-neighbours")
    joined = edges.join(least, on="big")
    spokes = joined.select(F.col("small").alias("src"), F.col("m").alias("dst"))
    hubs = least.select(F.col("big").alias("src"), F.col("m").alias("dst"))
    return _normalized(spokes.unionByName(hubs))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its least node: each
    larger end has one edge and no node is both a larger and a smaller end."""
    ends = edges.select(F.col("big").alias("node"), F.lit(1).alias("as_big"), F.lit(0).alias("as_small"))
    ends = ends.unionByName(
        edges.select(F.col("small").alias("node"), F.lit(0).alias("as_big"), F.lit(1).alias("as_small"))
    )
    per_node = ends.groupBy("node").agg(F.sum("as_big").alias("b"), F.max("as_small").alias("s"))
    return per_node.where((F.col("b") > 1) | ((F.col("b") >= 1) & (F.col("s") == 1))).isEmpty()


def _kept(edges: DataFrame, folder: str, round_no: int) -> DataFrame:
    path = f"{folder}/round={round_no}"
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, work_folder: str | None = None) -> DataFrame:
    """Map every node of ``edges`` (columns ``src``, ``dst``) to the least node of its component: columns ``node``, ``component``.

    Rounds are kept under ``work_folder``, a fresh folder on shared storage
    (by default a new one under the session's checkpoint folder).
    """
    folder = work_folder or new_work_folder(edges.sparkSession, "components")
    current = _kept(_normalized(edges), folder, 0)
    rounds = count(1)
    while not _is_star_forest(current):
        current = _kept(_small_star(_large_star(current)), folder, next(rounds))
    members = current.select(F.col("big").alias("node"), F.col("small").alias("component"))
    roots = current.select(F.col("small").alias("node"), F.col("small").alias("component"))
    return members.unionByName(roots).distinct()
