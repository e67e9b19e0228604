"""Numbers far outside the usual range of their column.

The usual range comes from exact quartiles. To find them without sorting a
column in one task, equal values are counted first and dealt into ranges of
values; the ranges' sizes tell which of them hold the wanted ranks, and only
these are numbered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.functions.values import col
from qualis.operators.tally import sql_str
from qualis.session import checkpointed

QUARTILES = (1, 2, 3)
#: How many times the distance between the quartiles the fences lie outside them.
REACH = 3


def column_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """``table_name``, ``column`` and ``value`` (double) of every row; NULL and NaN are left out."""
    parts = []
    for table, names in columns.items():
        values = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column"), (col(c).cast("double") + 0.0).alias("value")) for c in names]
        parts.append(tables[table].select(F.inline(F.array(*values))))
    return reduce(DataFrame.unionAll, parts).where("value IS NOT NULL AND NOT isnan(value)")


def quartiles(counts: DataFrame) -> DataFrame:
    """Per column the exact ``q1``, ``median`` and ``q3`` of ``counts``
    (``table_name``, ``column``, ``value``, ``n``, and its range of values
    ``part``), with linear interpolation between the two nearest ranks."""
    key = ["table_name", "column"]
    parts = counts.groupBy(*key, "part").agg(F.sum("n").alias("size"))  # one row per column and range
    before = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*key, "part", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("below"), F.sum("size").over(Window.partitionBy(*key)).alias("total"))
    # Quartile k lies at k * (total - 1) / 4, counted from 0: between that rounded down and the next.
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.expr(f"{k} * (total - 1) div 4"), F.expr(f"least(total - 1, {k} * (total - 1) div 4 + 1)")) for k in QUARTILES])))
    wanted = parts.select("*", F.filter(ranks, lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("size"))).alias("ranks")).where("size(ranks) > 0")
    upto = Window.partitionBy(*key, "part").orderBy("value")
    numbered = counts.join(wanted, [*key, "part"]).withColumn("end", F.col("below") + F.sum("n").over(upto))
    found = numbered.select(*key, "total", "value", F.explode(F.filter("ranks", lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))).alias("rank"))
    by_rank = found.groupBy(*key, "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quartile(k: int) -> str:
        low = f"at[{k} * (total - 1) div 4]"
        high = f"at[least(total - 1, {k} * (total - 1) div 4 + 1)]"
        return f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * (({k} * (total - 1)) % 4 / 4D))"

    return by_rank.selectExpr(*[f"`{c}`" for c in key], *[f"{quartile(k)} AS {name}" for k, name in zip(QUARTILES, ("q1", "median", "q3"), strict=True)])


def numeric_outliers(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per column of ``columns`` (table name to column names): exact
    quartiles, fences three quartile distances outside them, and how many values
    lie below and above these. A value on a fence is no outlier. Columns without
    values have NULL quartiles and fences and counts of 0."""
    key = ["table_name", "column"]
    counts = column_values(tables, columns).groupBy(*key, "value").agg(F.count("*").alias("n"))
    counts = checkpointed(counts.repartitionByRange(*key, "value").withColumn("part", F.spark_partition_id()))
    low, high = (f"{a} {sign} {REACH} * (q3 - q1)" for a, sign in (("q1", "-"), ("q3", "+")))
    fences = quartiles(counts).selectExpr("*", f"{low} AS low_fence", f"{high} AS high_fence")
    fences = F.broadcast(fences)  # one row per column
    outside = counts.join(fences, key).groupBy(*key).agg(
        F.sum(F.when(F.col("value") < F.col("low_fence"), F.col("n")).otherwise(0)).alias("low_count"),
        F.sum(F.when(F.col("value") > F.col("high_fence"), F.col("n")).otherwise(0)).alias("high_count"),
    )
    names = ", ".join(f"struct({sql_str(t)} AS table_name, {sql_str(c)} AS column)" for t, cs in columns.items() for c in cs)
    every = counts.sparkSession.range(1).select(F.inline(F.expr(f"array({names})")))
    return every.join(fences, key, "left").join(outside, key, "left").select(
        *key, "q1", "median", "q3", "low_fence", "high_fence", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("low_count", "high_count")]
    )


def outlying_rows(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> DataFrame:
    """The rows of ``df`` with a value outside its column's fences, unchanged,
    once per such column, with the column's name in ``outlier_column``."""
    found = [F.when(~F.isnan(v := col(c).cast("double")) & ((v < low) | (v > high)), F.lit(c)) for c, (low, high) in fences.items()]
    return df.select("*", F.explode(F.array_compact(F.array(*found))).alias("outlier_column"))


# Expected-result SQL (DuckDB dialect) for the amount columns of contacts and claims.
NUMERIC_OUTLIERS_SQL = """
WITH amounts AS (
  SELECT 'contacts' AS table_name, 'balance' AS "column", balance AS v FROM contacts
  UNION ALL SELECT 'contacts', 'credit_limit', credit_limit::DOUBLE FROM contacts
  UNION ALL SELECT 'claims', 'amount_claimed', amount_claimed::DOUBLE FROM claims
  UNION ALL SELECT 'claims', 'amount_paid', amount_paid FROM claims
), present AS (
  SELECT table_name, "column", CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM amounts
), quartiles AS (
  SELECT table_name, "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM present GROUP BY ALL
), fences AS (SELECT *, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence FROM quartiles)
SELECT table_name, "column", q1, median, q3, low_fence, high_fence,
       count(*) FILTER (WHERE v < low_fence) AS low_count, count(*) FILTER (WHERE v > high_fence) AS high_count
FROM fences JOIN present USING (table_name, "column") GROUP BY ALL
"""
