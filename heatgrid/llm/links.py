"""Classes of linked items: connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.session import run_folder


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns a, b).

    A component is named by its least node.  Each turn hangs a node's larger
    neighbours, then its smaller ones, on the least of them, until only stars
    are left; turns grow with the logarithm of the longest chain.  A node with
    many links is reduced by a map-side minimum, and its join can be split.
    Links with a null end are ignored.
    """
    folder, turn = run_folder(links.sparkSession, "links"), 0
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   f"{folder}/{turn}")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v")).distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _least(large)
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        turn += 1
        edges = staged(small.union(least.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/{turn}")
