"""Streams over rows made up for these tests, with a restart between batches."""

import pytest

from qualis.functions.rules import RuleRow
from qualis.operators import metrics, violations
from qualis.streaming import incremental, quality, running
from tests.edge import edge_use_case

# Values new, repeated within a batch, repeated once and more often in later batches, and missing.
BATCHES = [
    [(1, "a", 1.0), (2, "b", None), (3, "b", float("nan")), (4, None, -0.0)],
    [(5, "a", 0.0), (6, "c", 7.5), (7, "b", None), (8, "d", 1.0)],
    [(9, "a", 2.0), (10, "c", 7.5), (11, "c", -3.0), (12, None, None), (13, "e", 2.0)],
]
SCHEMA = "id long, name string, amount double"
USE_CASE = edge_use_case(
    [RuleRow("1", "id", "1", "", ""), RuleRow("2", "name", "1", "name <> 'b'", ""), RuleRow("3", "amount", "1", "amount >= 0", "")]
)


@pytest.fixture()
def arriving(spark, scratch):
    """Runs a stream anew after each batch; returns all rows."""

    def run(start):
        for rows in BATCHES:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            start(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")).awaitTermination()
        return spark.read.parquet(f"{scratch}/in")

    return run


def same(got, expected):
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("stored", [False, True])
def test_running_scorecard_equals_one_over_all_rows(spark, scratch, arriving, stored):
    ck, state, out = (f"{scratch}/{name}" for name in ("ck", "state", "out"))

    def start(stream):
        if stored:
            return incremental.incremental_scorecard(stream, USE_CASE, ck, state, out)
        return quality.scorecard_stream(stream, USE_CASE, ck, out)

    whole = metrics.quality_summary(metrics.measure(arriving(start), USE_CASE)).select(*metrics.SUMMARY_COLUMNS)
    same(spark.read.parquet(out), whole)


def test_invalid_values_are_written_when_they_change(spark, scratch, arriving):
    out = f"{scratch}/out"
    rows = arriving(lambda stream: quality.invalid_values_stream(stream, USE_CASE, f"{scratch}/ck", out, k=1))
    expected = violations.invalid_values(rows, USE_CASE)
    same(quality.invalid_list(spark, out), expected.select(*violations.INVALID_COLUMNS))
    same(quality.top_invalid_list(spark, out, k=1), violations.top_values(expected, 1).select(*violations.INVALID_COLUMNS))
    assert [r["value"] for r in spark.read.parquet(f"{out}/full/batch=2").collect()] == ["-3.0"]


def test_trigger_gets_only_values_of_its_batch(scratch, arriving):
    names = []

    def start(stream):
        t = running.arrival_tally(stream, [stream["name"]], [])
        seen = lambda batch, k: names.append({r[t.fields[0]] for r in batch.collect()} - {None})
        return running.start(t.df, seen, f"{scratch}/ck", available_now=True)

    arriving(start)
    assert names == [{"a", "b"}, {"a", "b", "c", "d"}, {"a", "c", "e"}]
