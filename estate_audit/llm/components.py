"""Connected components of links between integer ids, in shuffles of linear size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_audit.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id as `component` for every `node` that has links.

    `links` has two columns of ids; direction, repeats, null ends and links to oneself don't
    matter. Neighbours are tied to the smallest id around, first above and then below each
    node, until nothing changes (large-star and small-star steps). Each step keeps at most
    one link per node and neighbour, and the number of steps grows with the logarithm of
    the nodes. A node's smallest neighbour is written out before it is joined, so that
    Spark can split the links of a node that has very many.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
    links = saved(links.where("node > component").distinct(), "links")
    state = None
    while state != (state := _fingerprint(links)):
        both = links.union(links.select("component", "node")).toDF("node", "other")
        links = _tied(both, "other > node")
        links = _tied(links.toDF("node", "other"), "true")
    members = links.select("node", "component")
    return members.union(members.select("component", "component")).distinct()


def _tied(links: DataFrame, which: str) -> DataFrame:
    """Each neighbour tied to the smallest id among a node and its neighbours."""
    smallest = saved(links.groupBy("node").agg(F.min("other").alias("least")), "smallest")
    smallest = smallest.select("node", F.least("node", "least").alias("component"))
    joined = links.join(smallest, "node")
    tied = joined.where(which).select(F.col("other").alias("node"), "component")
    if which == "true":
        tied = tied.union(smallest)
    return saved(tied.where("node > component").distinct(), "links")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first())
