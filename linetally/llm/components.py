"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.common import join_spread, saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of type long, one row per undirected link;
    links of a node to itself and rows with a null are ignored. Returns
    ``node, component`` for each node that has a link and is not itself the
    smallest of its component.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours. Each step is
    a minimum per node (combined before the shuffle) joined back to the links
    where these lie, so no task ever gathers the neighbours of a node that has
    many. The links are stored after each step.
    """
    left, right = (F.col(name) for name in links.columns)
    edges = saved(
        links.where(left != right)
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
    )
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links_up = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        large = saved(join_spread(links_up, least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = join_spread(large, least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """Number of links and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
