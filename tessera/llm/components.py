"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm._text import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of each node on its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    hung = near.where("b > a" if larger else "true").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        hung = hung.unionByName(least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes with a link in ``a``, ``b``.

    Alternates two steps that hang neighbours on smaller nodes until every
    node hangs on the smallest of its component. All work is grouped sums and
    joins; the driver sees only a count and a checksum per pass.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = saved(_stars(_stars(links, larger=True), larger=False), "links")
