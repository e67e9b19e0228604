"""Connected components of a table of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.session import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``a`` sees ``b``) and what it sees now sees the
    smallest of them instead."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    seen = edges.join(least, "a").select(F.col("b").alias("node"), "root")
    return seen.union(least.select(F.col("a"), "root"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it is connected with) for
    every node of ``links`` (columns ``a`` and ``b``).

    Alternates between joining each node's larger and its smaller neighbours to
    the smallest one, until nothing changes. Each step is written to the shared
    checkpoint folder; a link's text never reaches the driver, only its hash sum."""
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    before = None
    while True:
        both = edges.select(F.col("node").alias("a"), F.col("root").alias("b")).union(edges.select("root", "node"))
        large = _stars(both).where("node > root").distinct()
        small = _stars(large.select(F.col("node").alias("a"), F.col("root").alias("b"))).where("node > root").distinct()
        edges = checkpointed(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
