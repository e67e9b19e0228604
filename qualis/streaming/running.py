"""Value statistics kept current over a stream at the cost of each batch.

A streaming aggregation holds the count of every value in Spark's state store
and hands on only the values that a batch brought. These change the stored
statistics: a value whose first batch is this one is a new distinct value, and
one that had a single row before no longer occurs once. So a trigger never
goes through the values of earlier batches.

What a value counted before a batch ``k`` follows from its ``n`` rows, its
first batch and the sum of its rows' batch numbers: ``k * n - sum`` adds
``k - batch`` for each row, which is 0 for the rows of batch ``k`` and more
for earlier ones.

The statistics after batch ``k`` are derived from those after ``k - 1``. When a
batch is replayed after a restart, it rewrites its own version, so that
nothing counts twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qualis.operators.tally import BATCH_SUM, COUNT, FIRST_BATCH, OUTCOMES, OWN_BATCH, SLOT, Tally, number_sql, tally

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
#: Counting the stored rows takes one more lookup per value.
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

STATS = (
    f"{SLOT}: int, n_rows: bigint, n_present: bigint, n_missing: bigint, n_distinct: bigint, n_once: bigint, "
    "lo: double, hi: double, valid: array<bigint>, failed: array<bigint>"
)


@F.pandas_udf(T.LongType())
def _batch_number(rows: pd.Series) -> pd.Series:
    return pd.Series(int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), index=rows.index)


@contextmanager
def incremental_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and save its changes;
    the default store copies the whole state at every trigger."""
    wanted = {STATE_STORE: ROCKSDB, CHANGELOG: "true", COUNT_ROWS: "false"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(changes: DataFrame, on_batch: Callable, checkpoint: str, available_now: bool, every: str = "1 minute") -> StreamingQuery:
    """Starts an aggregation that hands ``on_batch`` the groups each batch changed."""
    writer = changes.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with incremental_state(changes.sparkSession):
        return writer.start()


def arrival_tally(stream: DataFrame, values: list[Column], rules: list[Column]) -> Tally:
    """The value tally of a stream; without rules, one that always holds counts the rows."""
    number = _batch_number(F.spark_partition_id())
    return tally(stream, values, by=[number], rules=rules or [F.lit(True)], arrivals=True)


def _changes(t: Tally, batch: DataFrame, k: int) -> DataFrame:
    """Per slot, what the values of batch ``k`` add to the statistics."""
    value = f"{OWN_BATCH} IS NULL"
    once_before = f"{FIRST_BATCH} < {k} AND {k} * {COUNT} - {BATCH_SUM} = {k} - {FIRST_BATCH}"
    valid = ", ".join(f"sum(IF({OUTCOMES}[{r}], {COUNT}, 0))" for r in range(t.n_rules))
    failed = ", ".join(f"sum(IF(NOT {OUTCOMES}[{r}], {COUNT}, 0))" for r in range(t.n_rules))
    number = number_sql(t)
    aggs = [
        f"sum(IF({value}, 0, {COUNT})) AS n_missing",
        f"count_if({value} AND {FIRST_BATCH} = {k}) AS n_distinct",
        f"count_if({value} AND {COUNT} = 1) - count_if({value} AND {once_before}) AS n_once",
        f"min({number}) AS lo",
        f"max({number}) AS hi",
        f"array({valid}) AS valid",
        f"array({failed}) AS failed",
    ]
    return batch.groupBy(SLOT).agg(*map(F.expr, aggs))


def _sum(a: dict, b: dict) -> dict:
    """The statistics of a slot after two parts."""
    out = {c: a[c] + b[c] for c in ("n_missing", "n_distinct", "n_once")}
    out |= {c: [(x or 0) + (y or 0) for x, y in zip(a[c], b[c])] for c in ("valid", "failed")}
    for c, pick in (("lo", min), ("hi", max)):
        out[c] = pick((x[c] for x in (a, b) if x[c] is not None), default=None)
    return {SLOT: a[SLOT]} | out


def _rows(spark: SparkSession, stats: list[dict]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(stats)), f"array<struct<{STATS}>>")))


def running_stats(t: Tally, batch: DataFrame, k: int, state: str) -> DataFrame:
    """Adds batch ``k`` to the statistics under ``state`` and returns them, as
    ``slot_stats`` gives them for all rows received. They are one small row per
    column. In the outcome slot, ``n_missing`` counts all rows."""
    spark = batch.sparkSession
    stats = {r[SLOT]: r.asDict() for r in _changes(t, batch, k).collect()}
    if k > 0:
        for r in spark.read.parquet(f"{state}/v={k - 1}").collect():
            stats[r[SLOT]] = _sum(r.asDict(), stats[r[SLOT]]) if r[SLOT] in stats else r.asDict()
    _rows(spark, list(stats.values())).write.mode("overwrite").parquet(f"{state}/v={k}")
    n_rows = stats[t.outcome_slot]["n_missing"] if stats else 0
    whole = _rows(spark, [s | {"n_rows": n_rows, "n_present": n_rows - s["n_missing"]} for s in stats.values()])
    return whole.agg(F.expr(f"map_from_entries(collect_list(struct({SLOT}, struct(*)))) AS m"))
