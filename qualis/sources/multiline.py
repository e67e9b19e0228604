"""CSV files whose quoted fields may hold line breaks.

A line break ends a record only if the file has an even number of double quotes
before it. Files are read in splits like other text: each split counts its
quotes, the counts of a file's earlier splits tell whether a split begins inside
a quoted field, and lines are joined to records from there. So a file of any
size is read by many tasks, and a record may lie across splits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.functions.values import cell
from qualis.sources.landing import csv_fields


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its split, its number there and, over the lines of the
    split before it, whether their quotes are odd in number (``odd``)."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    before = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("quotes", quotes.cast("long"))
    return lines.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: whether it begins inside a quoted field (``inside``), the start
    of the record that is open there (``carried``), and the file's first line
    (``header``: ``at`` and ``line``)."""
    splits = lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("quotes"),
        F.min(F.struct("at", "line")).alias("first"),
        # The last record start, by whether the split begins inside a field.
        F.max(F.when(~F.col("odd"), F.col("at"))).alias("last_outside"),
        F.max(F.when(F.col("odd"), F.col("at"))).alias("last_inside"),
    )
    by_block = Window.partitionBy("path").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    last = F.when(F.col("inside"), F.col("last_inside")).otherwise(F.col("last_outside"))
    start = F.when(last.isNotNull(), F.struct("block", last.alias("at")))
    return splits.withColumn("start", start).select(
        "path", "block", "inside", F.last("start", ignorenulls=True).over(earlier).alias("carried"), F.first("first").over(by_block).alias("header")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ``.csv`` files below ``path``, without the headers:
    ``path``, ``fields`` (the file's header) and ``cells`` (text, exactly as in
    the file but for the quotes around it).

    Fields that hold a double quote must be quoted. Lines end with a line feed,
    with or without a carriage return before it. The header may not be broken."""
    lines = _lines(spark, path)
    known = lines.join(_splits(lines), ["path", "block"]).where("at != header.at")
    begins = F.col("odd") == F.col("inside")
    upto = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.max(F.when(begins, F.struct("block", "at"))).over(upto), "carried").alias("start")
    placed = known.select("path", F.col("header.line").alias("header"), "block", "at", "line", start, (begins & (F.col("quotes") % 2 == 0)).alias("whole"))
    # Only broken records are brought together; the others stay where they are.
    parts = placed.where("NOT whole").groupBy("path", "header", "start").agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("parts"))
    records = placed.where("whole").select("path", "header", "line").union(parts.select("path", "header", F.array_join("parts.line", "\n")))

    def fields(line: str):
        return csv_fields(F.regexp_replace(line, "\r\\z", ""))

    return records.select("path", fields("header").alias("fields"), fields("line").alias("cells"))


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """The ``columns`` (name to type) of every record, each found by its file's
    header. NULL for missing-value tokens, for columns that a file or record
    lacks and for texts that don't fit the type."""
    records = read_records(spark, path)
    at = {name: F.array_position("fields", F.lit(name)).cast("int") for name in columns}
    values = {name: cell(F.when(i > 0, F.try_element_at("cells", i))) for name, i in at.items()}
    return records.select(*[value.try_cast(columns[name]).alias(name) for name, value in values.items()])
