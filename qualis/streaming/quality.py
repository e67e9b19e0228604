"""Quality measurements kept current over a stream of records.

The same measurements as in the batch jobs run as Structured Streaming queries:

* ``scorecard_stream`` - the count of every value lives in the checkpointed
  state store. Each trigger changes the scorecard by the values that its batch
  brings, so unique and distinct counts cover every row received, late rows
  included, and a restart resumes from the last committed batch without
  counting a row twice.
* ``invalid_values_stream`` - counts per (rule, value) of the scoped rows that
  break a rule, kept in state; each trigger writes the counts that changed.
  ``invalid_list`` and ``top_invalid_list`` read the current lists.
* ``profile_stream`` - the column profile of everything received.

Each trigger rewrites its results or its own folder, so replaying a batch
after a failure writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qualis.functions.rules import UseCase
from qualis.functions.values import col
from qualis.operators import metrics, profile, violations
from qualis.streaming.running import arrival_tally, running_stats, start


def scorecard_stream(
    stream: DataFrame,
    use_case: UseCase,
    checkpoint: str,
    out: str,
    available_now: bool = True,
    state: str | None = None,
    every: str = "1 minute",
) -> StreamingQuery:
    """Keeps the quality scorecard of ``use_case`` over ``stream`` current in
    ``out``, and its statistics per batch in ``state`` (by default beside the checkpoint's own files)."""
    columns = use_case.columns
    t = arrival_tally(stream, [col(c) for c in columns], [F.expr(r.expression) for r in use_case.rules])

    def write(batch: DataFrame, batch_id: int) -> None:
        m = metrics.Measured(use_case, t, running_stats(t, batch, batch_id, state or f"{checkpoint}/statistics"), columns)
        metrics.quality_summary(m).select(*metrics.SUMMARY_COLUMNS).write.mode("overwrite").parquet(out)

    return start(t.df, write, checkpoint, available_now, every)


def invalid_values_stream(
    stream: DataFrame, use_case: UseCase, checkpoint: str, out: str, k: int = 50, available_now: bool = True
) -> StreamingQuery:
    """Keeps the invalid values of ``use_case`` current; the scope predicate
    applies to each arriving row. Each batch writes the counts it changed
    (``out``/full) and the ``k`` largest of them per rule (``out``/top)."""
    scoped = stream if use_case.scope is None else stream.where(F.expr(use_case.scope))
    counts = violations.invalid_counts(scoped, use_case.rules)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = f"{out}/full/batch={batch_id}"
        violations.label_counts(batch, use_case).write.mode("overwrite").parquet(changed)
        top = violations.top_values(batch.sparkSession.read.parquet(changed), k)
        top.write.mode("overwrite").parquet(f"{out}/top/batch={batch_id}")

    return start(counts, write, checkpoint, available_now)


def _latest(spark: SparkSession, changes: str) -> DataFrame:
    """The current count of every value: counts only rise, so it is the largest."""
    written = spark.read.parquet(changes).drop("batch")
    return written.groupBy(*[c for c in written.columns if c != "count"]).agg(F.max("count").alias("count"))


def invalid_list(spark: SparkSession, out: str) -> DataFrame:
    """Every invalid value that an ``invalid_values_stream`` has counted so far."""
    return _latest(spark, f"{out}/full").select(*violations.INVALID_COLUMNS)


def top_invalid_list(spark: SparkSession, out: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent invalid values per rule. As counts only rise, each
    was among the ``k`` largest of the batch that changed it last."""
    return violations.top_values(_latest(spark, f"{out}/top"), k).select(*violations.INVALID_COLUMNS)


def profile_stream(
    stream: DataFrame, schema: T.StructType, source_name: str, checkpoint: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the column profile of everything ``stream`` delivered current in ``out``."""
    t = arrival_tally(stream, profile.profile_values(stream), [])

    def write(batch: DataFrame, batch_id: int) -> None:
        stats = running_stats(t, batch, batch_id, f"{checkpoint}/statistics")
        rows = profile.profile_from_stats(stats, schema, source_name, [])
        rows.select(*profile.PROFILE_COLUMNS).write.mode("overwrite").parquet(out)

    return start(t.df, write, checkpoint, available_now)
