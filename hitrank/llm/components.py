"""Distributed union-find: connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.staging import drop_staged, stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node that is not the smallest of its component.

    ``links`` has the integer columns ``a`` and ``b``; order, repeated links
    and links of a node to itself do not matter, and links with a null end are
    ignored.  Each round joins a node's other parents to its smallest one
    (union) and replaces a parent by that parent's own (path compression), so
    long chains halve.  Nothing is gathered in one task: parents are found by
    partial minima, and the joins have one row a node on one side.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = stage(links, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return links
        seen = state
        if not state[0]:
            return links
        lowest = stage(links.groupBy("node").agg(F.min("root").alias("lowest")), "lowest")
        joined = links.join(lowest, "node").select(
            F.explode(F.array(F.col("node"), F.when(F.col("root") > F.col("lowest"), F.col("root")))).alias("node"),
            F.col("lowest").alias("root"),
        )
        higher = lowest.select(F.col("node").alias("root"), F.col("lowest").alias("higher"))
        merged = (
            joined.where("node is not null")
            .distinct()
            .join(higher, "root", "left")
            .select("node", F.coalesce("higher", "root").alias("root"))
            .distinct()
        )
        previous, links = links, stage(merged, "links")
        drop_staged(previous)
        drop_staged(lowest)
