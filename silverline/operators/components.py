"""Connected components of graphs held as DataFrames.

Components are found by local contraction: in every round each node is merged
into the neighbour (or itself) that comes first in a fresh random order, and
the links are rewritten between the merged nodes. A round removes a constant
share of the nodes on average whatever the shape of the graph, so rounds grow
with the logarithm of the number of nodes, also for one long chain. The first
round goes by value instead, which merges small groups around a least node at
once. Rounds are aggregates with map-side partial steps and equi-joins that
adaptive execution can split, so a key or node shared by a large part of all
rows is no hot spot.
Each round is checkpointed to cut the lineage and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _merge_targets(pairs: DataFrame, order: int) -> DataFrame:
    """For every node of ``pairs``, the first of it and its neighbours: by value in order 0, else in a random order."""
    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(order)) if order else F.lit(0), F.col(node).alias("node"))

    both = pairs.select("_a", "_b").unionAll(pairs.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
    first = both.groupBy("_a").agg(F.min(rank("_b")).alias("_best"))
    return first.select(F.col("_a").alias("_n"), F.least(rank("_a"), F.col("_best"))["node"].alias("_to"))


def linked_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Map every node of the links ``left``-``right`` to the least node of its component.

    Returns (node, component), one row per node. Links with a NULL end are
    ignored; a node linked only to itself is a component of one.
    """
    ends = pairs.select(F.col(left).alias("_a"), F.col(right).alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    links = ends.select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).distinct().checkpoint()
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        merged = _merge_targets(links, len(merges)).checkpoint()
        merges.append(merged)
        links = (
            links.join(merged.select(F.col("_n").alias("_a"), F.col("_to").alias("_ta")), ["_a"])
            .join(merged.select(F.col("_n").alias("_b"), F.col("_to").alias("_tb")), ["_b"])
            .where("_ta <> _tb")
            .select(F.least("_ta", "_tb").alias("_a"), F.greatest("_ta", "_tb").alias("_b"))
            .distinct()
            .checkpoint()
        )
    final = merges.pop()
    while merges:
        later = final.select(F.col("_n").alias("_to"), F.col("_to").alias("_last"))
        final = merges.pop().join(later, ["_to"], "left").select("_n", F.coalesce("_last", "_to").alias("_to"))
    least = final.groupBy("_to").agg(F.min("_n").alias("component"))
    return final.join(least, ["_to"]).select(F.col("_n").alias("node"), "component")


def connected_components(links: DataFrame, node: str, key: str) -> DataFrame:
    """Map every node that appears in ``links`` to the least node of its component.

    ``links`` holds (node, key) pairs; two nodes are connected when they share
    a key, and components follow links transitively. Nodes must be comparable.
    Returns (node, component). A key's nodes are linked to its least node, so
    the links are no more than the pairs given.
    """
    known = links.select(F.col(node).alias("_n"), F.col(key).alias("_k")).where("_n IS NOT NULL AND _k IS NOT NULL")
    least = known.groupBy("_k").agg(F.min("_n").alias("_least"))
    labels = linked_components(known.join(least, ["_k"]), "_n", "_least")
    return labels.select(F.col("node").alias(node), "component")
