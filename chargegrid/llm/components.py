"""Connected components of a link table, keyed by each component's smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.staging import staged


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _smallest_neighbours(pairs: DataFrame, folder: str, name: str) -> DataFrame:
    return staged(pairs.groupBy("node").agg(F.min("low").alias("smallest")), folder, name)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links do
    not matter. Returns ``node`` and ``root`` for each id that has a link to
    another one; an empty table of links gives an empty result.

    Alternates two rewritings until nothing changes: larger neighbours of a node
    move to the smallest id near it, then smaller neighbours do. Every step is a
    minimum per node (pre-aggregated before the shuffle) joined back as a
    written table, so a node with very many links never gathers in one task.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
                   folder, "links_0")
    seen, step = _checksum(edges), 0
    while seen[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        near = _smallest_neighbours(both, folder, f"near_{step}").withColumn("smallest", F.least("node", "smallest"))
        # Larger neighbours (node) of low hang under the smallest id near low.
        edges = staged(edges.join(near.withColumnRenamed("node", "low"), "low")
                       .select("node", F.col("smallest").alias("low")).distinct(), folder, f"large_{step}")
        down = _smallest_neighbours(edges, folder, f"down_{step}")
        # Smaller neighbours of node, and node itself, hang under the smallest of them.
        edges = staged(edges.join(down, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("smallest").alias("low"))
                       .where("node <> low").distinct(), folder, f"links_{step}")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    return edges.select("node", F.col("low").alias("root"))
