"""Publishes each month's extract only if its quality hasn't dropped."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualis.functions.rules import UseCase
from qualis.functions.values import quote
from qualis.plans.jobs import Domain
from qualis.session import checkpointed, new_work_dir

#: A check may drop by one in so many.
ONE_IN = 20


def release_decisions(df: DataFrame, use_case: UseCase, month: str) -> DataFrame:
    """One row per month of ``df`` (``month``: SQL for its first day): its rows
    (``total_count``), how many checks dropped too far (``dropped_checks``), the
    greatest drop (``worst_drop``) and whether the month can be ``released``.

    Checks are the completeness of each configured column and the validity of
    each rule. A check's drop is its ratio over all earlier months' rows, those of
    held months included, less its ratio in the month; more than 0.05 is too far.
    The first month is always released. One scan counts everything per month."""
    rules = dict.fromkeys((r.column, r.expression) for r in use_case.rules)
    checks = [f"{quote(c)} IS NOT NULL" for c in use_case.columns] + [rule for _, rule in rules]
    if not checks:
        raise ValueError(f"use case {use_case.name!r} configures no column")
    passed = F.array(*[F.count_if(F.expr(c)).alias(f"c{i}") for i, c in enumerate(checks)])
    months = df.groupBy(F.expr(month).cast("date").alias("month")).agg(F.count("*").alias("n"), passed.alias("passed"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    before = [F.sum(F.get("passed", F.lit(i))).over(earlier) for i in range(len(checks))]
    months = months.select("*", F.sum("n").over(earlier).alias("n_before"), F.array(*before).alias("before"))
    # Both ratios over the same denominator, in whole numbers, so that a drop of exactly 0.05 is told apart.
    drops = F.zip_with("before", "passed", lambda a, b: a.cast("decimal(19,0)") * F.col("n") - b.cast("decimal(19,0)") * F.col("n_before"))
    whole = F.col("n").cast("decimal(19,0)") * F.col("n_before")
    months = months.withColumn("drops", drops).withColumn("whole", whole)
    dropped = F.size(F.filter("drops", lambda d: d.cast("decimal(36,0)") * ONE_IN > F.col("whole")))
    first = F.col("n_before").isNull()
    return months.select(
        "month",
        F.col("n").alias("total_count"),
        F.when(first, 0).otherwise(dropped).cast("long").alias("dropped_checks"),
        F.when(~first, F.array_max("drops").cast("double") / F.col("whole").cast("double")).alias("worst_drop"),
        (first | (dropped == 0)).alias("released"),
    )


def _written_months(spark: SparkSession, path: str) -> DataFrame | None:
    """Months that have been written below ``path`` before."""
    try:
        return spark.read.parquet(path).select(F.col("release_month").cast("date").alias("month")).distinct()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def release(df: DataFrame, use_case: UseCase, month: str, out: str) -> DataFrame:
    """Writes the rows of released months unchanged to ``<out>/released`` and
    those of held months to ``<out>/held``, one folder per month, and returns the
    decisions. Months written by an earlier run are left as they are, so a
    repeated run publishes no row twice."""
    spark = df.sparkSession
    decided = checkpointed(release_decisions(df, use_case, month))
    for name, released in (("released", True), ("held", False)):
        months = decided.where(F.col("released") == released).select("month")
        if (done := _written_months(spark, f"{out}/{name}")) is not None:
            months = months.join(done, "month", "left_anti")
        new = [r["month"] for r in months.collect()]  # one row per month
        if new:
            rows = df.withColumn("release_month", F.expr(month).cast("date")).where(F.col("release_month").isin(new))
            rows.write.mode("append").partitionBy("release_month").parquet(f"{out}/{name}")
    return decided


def extract_release(spark: SparkSession, root: str, use_case: str = "CONTACT", out: str | None = None) -> DataFrame:
    """Decides on every monthly extract of contacts and publishes those that pass."""
    d = Domain(spark, root)
    return release(d.table("contacts"), d.use_case(use_case), "trunc(extracted_at, 'month')", out or new_work_dir(spark, "release"))
