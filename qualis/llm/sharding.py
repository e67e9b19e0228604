"""Shards that each hold the same mixture of sources.

Rows are shuffled within each source and ranked there. Sorted by their rank as
a fraction of the source's size, the sources interleave in proportion, so every
cut of that order has the mixture of the whole. Only ids and hashes are moved,
and ranks are counted in buckets of the shuffled order, so that no source has
to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are sorted together, about, and the most buckets that a source is cut into.
BUCKET_ROWS, MOST_BUCKETS = 500, 100_000


def ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with the 0-based rank ``name`` within ``groups`` (columns that
    aren't NULL) by ``order``; ``bucket`` must ascend in that order."""
    rows = rows.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = counts.select(*keys, (F.sum("_n").over(Window.partitionBy(*groups).orderBy("_bucket")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    placed = rows.withColumn("_within", within).join(before, keys)
    return placed.withColumn(name, F.col("_before") + F.col("_within")).drop("_bucket", "_before", "_within")


def interleaved(docs: DataFrame, shards: int, id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 within
    the shard, without gaps). Shards' row counts differ by one at most, and so,
    but for rounding, do each source's.

    All columns of ``docs`` are shuffled, so leave out long texts. The same seed
    and rows give the same shards. NULL sources are a source of their own.
    Repeated ids and rows are each placed; equal rows may swap places. Columns
    named ``shard`` or ``slot`` are replaced."""
    total = docs.count()
    buckets = min(1 + total // BUCKET_ROWS, MOST_BUCKETS)
    rows = docs.drop("shard", "slot").withColumns({
        "_source": F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string"))),
        "_random": F.xxhash64(F.lit(seed), F.col(id)),
    })
    rows = ranked(rows, ["_source"], F.floor((F.col("_random") / 2.0**64 + 0.5) * buckets), ["_random", id], "_rank")
    rows = rows.join(rows.groupBy("_source").agg(F.count("*").alias("_size")), "_source")
    rows = rows.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
    rows = ranked(rows, [], F.floor(F.col("_fraction") * buckets), ["_fraction", "_source"], "_place")
    rows = rows.withColumn("shard", F.expr(f"(_place * {shards}) div {max(total, 1)}").cast("int"))
    rows = rows.withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
    return rows.drop("_source", "_random", "_rank", "_size", "_fraction", "_place")
