"""References, outliers, drafted rules, releases and record intake on small made-up tables."""

import csv
import io
import os
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from qualis.functions.rules import RuleRow
from qualis.operators import drafting, outliers, references
from qualis.plans import explore, quality, release
from qualis.sources import config, multiline
from qualis.sources.catalog import bind_tables
from tests.edge import edge_use_case


def test_references_are_counted_by_value_over_many_columns(spark):
    long = "x" * 70
    a = spark.createDataFrame([(1, "k"), (2, long), (2, None), (None, "K")], "id int, word string")
    wide = spark.range(1, 41).select("id", *[(F.col("id") + i).alias(f"c{i}") for i in range(70)], F.lit(long).alias("text"), F.lit(None).cast("string").alias("empty"))
    found = {(r.table_name, r.column, r.ref_table, r.ref_column): tuple(r)[4:] for r in references.reference_candidates({"a": a, "wide": wide}).collect()}
    # The number 1 is missing from all columns but the first two.
    assert found == {("a", "id", "wide", "id"): (2, 2, 1.0, 0.05), ("a", "id", "wide", "c0"): (2, 2, 1.0, 0.05), ("wide", "text", "a", "word"): (1, 1, 1.0, 1 / 3)}
    halves = references.reference_candidates({"a": a, "wide": wide}, least_share=0.5).where("ref_column = 'c1'").collect()
    assert [(r.found, r.share) for r in halves] == [(1, 0.5)]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 500])
def test_quartiles_match_numpy(spark, n):
    rng = random.Random(n)
    values = [rng.choice([0.0, -0.0, 1.5, rng.uniform(-5, 5), 1e6 * rng.random() ** 20]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double").withColumn("none", F.lit(None).cast("int")).repartition(3)
    found = {r["column"]: tuple(r)[2:] for r in outliers.numeric_outliers({"t": df}, {"t": ["v", "none"]}).collect()}
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
    assert found["v"] == pytest.approx((q1, median, q3, low, high, sum(v < low for v in values), sum(v > high for v in values)))
    assert found["none"] == (None, None, None, None, None, 0, 0)


def test_outlying_rows_are_kept_unchanged(spark):
    df = spark.createDataFrame([(1, 5.0, 9), (2, 50.0, 99), (3, float("nan"), None), (4, 10.0, -1)], "id int, a double, b int")
    rows = outliers.outlying_rows(df, {"a": (0.0, 10.0), "b": (0.0, 10.0)}).collect()
    assert sorted(tuple(r) for r in rows) == [(2, 50.0, 99, "a"), (2, 50.0, 99, "b"), (4, 10.0, -1, "b")]


DRAFTED = [(i, i % 3 - 0.5 if i else float("nan"), i % 7, ["it's", "a\\b\nc"][i % 2] if i > 2 else None, None) for i in range(40)]


def test_drafted_rules_hold_and_the_quality_job_accepts_them(spark, scratch):
    df = spark.createDataFrame(DRAFTED, "id int, `odd name` double, low int, word string, empty string")
    df.write.parquet(f"{scratch}/things.parquet")
    found = explore.draft_rules(spark, scratch, tables=["things"], base=f"{scratch}/drafts", database="drafted").collect()
    assert [(r.columnName, r.kind, r.checkUniqueness) for r in found] == [
        ("id", "complete", "1"), ("id", "not_negative", "1"), ("odd name", "complete", "0"), ("low", "complete", "0"), ("low", "not_negative", "0"), ("word", "one_of", "0"), ("empty", None, "0"),
    ]
    rules = {(r.columnName, r.kind): r.validityRule for r in found if r.kind}
    assert all(df.where(f"NOT coalesce({rule}, false)").isEmpty() for rule in rules.values())
    worse = spark.createDataFrame([(-1, None, None, "other", None)], df.schema)
    assert worse.where(f"{rules['id', 'not_negative']} OR {rules['odd name', 'complete']} OR {rules['word', 'one_of']}").isEmpty()
    bind_tables(spark, "drafted", {"things": f"{scratch}/things.parquet"})
    folder = f"{scratch}/drafts/things/Config"
    case = config.load_use_case(config.read_sources_csv(spark, f"{folder}/sources.csv", "things"), config.read_rules_csv(spark, f"{folder}/fields_rules.csv", "things"), "things")
    summary = quality.quality_run(spark, case, f"{scratch}/runs").summary.collect()
    assert len(summary) == 7 and all(r.failed_count == 0 for r in summary if r.validityRule)


def test_columns_of_an_empty_table_have_no_rule(spark):
    assert [(d.column, d.kind, d.unique) for d in drafting.draft_rules(spark.createDataFrame([], "a int, b string"))] == [("a", None, False), ("b", None, False)]


def test_months_are_released_unless_a_check_drops_by_over_five_points(spark, scratch):
    def month(number, filled, of):
        return [(date(2024, number, 1 + i % 28), "x" if i < filled else None) for i in range(of)]

    rows = month(1, 20, 20) + month(2, 19, 20) + month(4, 36, 40) + month(5, 50, 50)
    df = spark.createDataFrame(rows, "day date, word string").repartition(3)
    case = edge_use_case([RuleRow("1", "word", "0", "", "")])
    found = release.release(df, case, "trunc(day, 'month')", f"{scratch}/out").orderBy("month").collect()
    # February drops by exactly 0.05; April from 39/40 to 0.9, and is held.
    assert [(r.month.month, r.total_count, r.dropped_checks, r.released) for r in found] == [(1, 20, 0, True), (2, 20, 0, True), (4, 40, 1, False), (5, 50, 0, True)]
    assert [r.worst_drop for r in found] == [None, pytest.approx(0.05), pytest.approx(0.075), pytest.approx(75 / 80 - 1)]
    release.release(df, case, "trunc(day, 'month')", f"{scratch}/out")
    written = {name: spark.read.parquet(f"{scratch}/out/{name}").drop("release_month").collect() for name in ("released", "held")}
    assert sorted(map(repr, map(tuple, written["released"] + written["held"]))) == sorted(map(repr, rows))
    assert len(written["held"]) == 40


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


@pytest.mark.parametrize("split", ["64", "100000"])  # many records lie across splits, or none
def test_records_with_line_breaks_stay_whole(spark, scratch, split):
    rng = random.Random(3)
    texts = ["", "a", "two\nlines", ' edge ', 'a "quoted"\r\nword,', "\n\n\n", "é" * 30 + "\n" + "z" * 90, "\r", '"']
    rows = [(str(i), rng.choice(texts), rng.choice(texts)) for i in range(300)]
    for name, end, part in (("a", "\n", rows[:200]), ("b", "\r\n", rows[200:])):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=end)
        writer.writerows([("id", "first", "second"), *part])
        write(f"{scratch}/in/{name}.csv", out.getvalue())
    write(f"{scratch}/in/c.csv", "second,id\nNA,7\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = multiline.read_table(spark, f"{scratch}/in", {"id": "bigint", "first": "string", "second": "string"}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(int(i), a or None, b or None) for i, a, b in rows] + [(7, None, None)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
