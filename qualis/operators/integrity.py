"""Integrity checks across rows and tables.

* ``orphans`` - child rows whose key is NULL or has no parent row. NULL keys
  are split off before the anti-join (they can never match, and a flood of
  them would otherwise land in one join partition).
* ``key_conflicts`` - per column, the keys whose rows disagree (two or more
  different values, NULL counting as a value). One aggregate per key.
* ``repeated_rows`` - exact whole-row repeats: how many distinct rows occur
  more than once and how many extra copies they add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions.values import col, groupable
from qualis.operators.tally import sql_str


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Child rows with a NULL key (``no_parent_key``) or a key absent from the
    parent (``unknown_parent``)."""
    parent_key = parent_key or key
    keep = list(keep or [])
    cols = [*keep, key] if key not in keep else keep
    nulls = child.where(col(key).isNull()).select(*[col(c) for c in cols], F.lit("no_parent_key").alias("reason"))
    keys = parent.select(col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = (
        child.where(col(key).isNotNull())
        .join(keys, col(key) == F.col("_k"), "left_anti")
        .select(*[col(c) for c in cols], F.lit("unknown_parent").alias("reason"))
    )
    return nulls.unionByName(unmatched)


def key_conflicts(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Per column: keys whose rows hold two or more different values, and keys.

    A key's rows agree on a column if its least and greatest values are equal
    and it is NULL in none or all of them, so each row is shuffled at most
    once, not once per column."""
    columns = columns or [c for c in df.columns if c != key]
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    values = [groupable(col(c), types[c.lower()]).alias(f"v{i}") for i, c in enumerate(columns)]
    rows = df.where(col(key).isNotNull()).select(col(key).alias("k"), *values)
    bounds = [f"{f}(v{i}) AS {f}{i}" for i in range(len(columns)) for f in ("min", "max", "count")]
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), *map(F.expr, bounds))
    differ = [f"count_if(min{i} <> max{i} OR count{i} BETWEEN 1 AND n - 1)" for i in range(len(columns))]
    totals = per_key.agg(F.expr(f"array({', '.join(differ)})").alias("differ"), F.count(F.lit(1)).alias("keys"))
    names = F.expr(f"array({', '.join(map(sql_str, columns))})")
    each = totals.where("keys > 0").select("keys", F.posexplode(names).alias("at", "column"), "differ")
    return each.selectExpr("column", "differ[at] AS conflicting_keys", "keys")


def repeated_rows(df: DataFrame, source_name: str | None = None) -> DataFrame:
    """Rows, distinct rows, distinct rows seen more than once, and extra copies."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1).otherwise(0)), F.lit(0)).alias("extra_copies"),
    ).select(F.lit(source_name).cast("string").alias("source_name"), "*")


# Expected-result SQL (DuckDB dialect) for the orphan check of claims against contacts.
ORPHAN_CLAIMS_SQL = """
SELECT claim_id, contact_id, 'no_parent_key' AS reason FROM claims WHERE contact_id IS NULL
UNION ALL
SELECT claim_id, contact_id, 'unknown_parent' AS reason FROM claims c
WHERE contact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contacts k WHERE k.contact_id = c.contact_id)
"""


# Lag bands of arrival after the last update, in days: (label, lower bound inclusive).
LAG_BANDS = (("same day", 0), ("within a week", 1), ("within a month", 7), ("within a quarter", 30), ("later", 90))


def arrival_lag(df: DataFrame, updated: str, extracted: str) -> DataFrame:
    """Per extract month: rows, and rows by days between update and extract in
    bands; updates after the extract and missing update times are counted apart."""
    lag = F.datediff(F.to_date(col(extracted)), F.to_date(col(updated)))
    band = F.when(col(updated).isNull(), "no update time").when(lag < 0, "updated after extract")
    for label, low in reversed(LAG_BANDS):
        band = band.when(lag >= low, label)
    month = F.trunc(col(extracted), "month").cast("date")
    return df.groupBy(month.alias("month"), band.alias("lag")).agg(F.count(F.lit(1)).alias("rows"))
