"""Columns that seem to refer to a column of another table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.values import col
from qualis.operators.tally import sql_str

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Columns per bit mask, and the longest text that is compared as it is.
BITS, LONGEST = 63, 64
LEAST_SHARE = 0.95


def reference_candidates(tables: Mapping[str, DataFrame], least_share: float = LEAST_SHARE) -> DataFrame:
    """Ordered pairs of columns from different tables where at least
    ``least_share`` of the first one's distinct values occur in the second.

    Whole numbers are compared with each other by value, whatever their width,
    and texts with each other exactly. Returns ``table_name``, ``column``,
    ``ref_table``, ``ref_column``, ``distinct_values`` (of the first column),
    ``found`` (those that occur in the second), ``share`` (found of the first's)
    and ``covered_share`` (found of the second's). NULL is no value, so empty
    columns give no row.

    All columns are counted in one shuffle: for each value, a bit per column
    tells where it occurs, and values that occur in the same columns are then
    counted together. Texts over 64 characters are shuffled as their SHA-256."""
    columns, entries = [], []
    for table, df in tables.items():
        values = []
        for f in df.schema.fields:
            if not isinstance(f.dataType, (*WHOLE_NUMBERS, T.StringType)):
                continue
            number, text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
            if isinstance(f.dataType, T.StringType):
                text = F.when(F.char_length(col(f.name)) > LONGEST, F.concat(F.lit("sha2:"), F.sha2(col(f.name), 256))).otherwise(col(f.name))
            else:
                number = col(f.name).cast("bigint")
            values.append(F.struct(F.lit(len(columns)).alias("i"), number.alias("number"), text.alias("text")))
            columns.append((table, f.name))
        if values:
            entries.append(df.select(F.inline(F.array(*values))))
    if not entries:
        raise ValueError("no table has a column of whole numbers or text")
    masks = [f"m{k}" for k in range(-(-len(columns) // BITS))]
    bits = [F.bit_or(F.when(F.floor(F.col("i") / BITS) == k, F.expr(f"shiftleft(1L, i % {BITS})")).otherwise(0)).alias(m) for k, m in enumerate(masks)]
    present = reduce(DataFrame.unionAll, entries).where("number IS NOT NULL OR text IS NOT NULL")
    together = present.groupBy("number", "text").agg(*bits).groupBy(*masks).agg(F.count("*").alias("n"))
    every = F.sequence(F.lit(0), F.lit(len(columns) - 1))
    at = F.filter(every, lambda i: F.getbit(F.get(F.array(*masks), F.floor(i / BITS).cast("int")), i % BITS) == 1)
    held = together.select("n", at.alias("at"))
    pairs = held.select("n", "at", F.explode("at").alias("a")).select("n", "a", F.explode("at").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("found"))
    sizes = pairs.where("a = b").select("a", F.col("found").alias("size"))
    names = F.expr("array(" + ", ".join(f"struct({sql_str(t)} AS t, {sql_str(c)} AS c)" for t, c in columns) + ")")
    first, second = F.get(names, F.col("a")), F.get(names, F.col("b"))
    both = pairs.join(sizes, "a").join(sizes.select(F.col("a").alias("b"), F.col("size").alias("ref_size")), "b")
    return both.select(
        first["t"].alias("table_name"), first["c"].alias("column"), second["t"].alias("ref_table"), second["c"].alias("ref_column"),
        F.col("size").alias("distinct_values"), "found", (F.col("found") / F.col("size")).alias("share"), (F.col("found") / F.col("ref_size")).alias("covered_share"),
    ).where((F.col("table_name") != F.col("ref_table")) & (F.col("share") >= least_share))
