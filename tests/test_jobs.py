"""Named jobs against brute-force recomputation with separate simple plans."""

import os

import pytest
from pyspark.sql import functions as F

from qualis.functions.values import col
from qualis.plans import jobs
from tests.conftest import tables


@pytest.mark.parametrize("use_case", ["CONTACT", "CLAIMS_ALL"])
def test_scorecard_brute_force(spark, use_case):
    root = tables("odd")
    d = jobs.Domain(spark, root)
    m = d.dataset(use_case)
    n = m.count()
    got = jobs.quality_summary(spark, root, use_case).collect()
    assert got
    for r in got:
        c = col(r["column"])
        values = m.select(c.alias("v")).where("v IS NOT NULL")
        nn = values.count()
        assert r["total_count"] == n
        assert r["missing"] == n - nn
        assert r["distinct"] == values.distinct().count(), r["column"]
        if r["unique"] is not None:
            assert r["unique"] == values.groupBy("v").count().where("count = 1").count()
        if r["validityRule"] is not None:
            rule = F.expr(r["validityRule"])
            assert r["valid_count"] == m.where(rule).count()
            assert r["failed_count"] == m.where(~rule).count()
            assert r["invalid"] == nn - r["valid_count"]


def test_row_counts(spark):
    root = tables("odd")
    got = {r["use_case"]: r["total_count"] for r in jobs.row_count(spark, root).collect()}
    contacts = spark.read.parquet(f"{root}/contacts.parquet").count()
    claims = spark.read.parquet(f"{root}/claims.parquet")
    assert got["CONTACT"] == contacts
    assert got["CLAIMS"] == claims.where("claim_type <> 'LIFE'").count()


def test_single_metric_jobs_agree_with_scorecard(spark):
    root = tables()
    card = {(r["column"], r["validityRule"]): r for r in jobs.quality_summary(spark, root).collect()}
    comp = {r["column"]: r for r in jobs.completeness(spark, root).where("use_case = 'CONTACT'").collect()}
    dist = {r["column"]: r for r in jobs.distinctness(spark, root).where("use_case = 'CONTACT'").collect()}
    uniq = {r["column"]: r for r in jobs.uniqueness(spark, root).where("use_case = 'CONTACT'").collect()}
    val = {(r["column"], r["validityRule"]): r for r in jobs.validity(spark, root).where("use_case = 'CONTACT'").collect()}
    for (c, rule), r in card.items():
        assert comp[c]["non_null"] == r["total_count"] - r["missing"]
        assert dist[c]["distinct_count"] == r["distinct"]
        if r["unique"] is not None:
            assert uniq[c]["unique_count"] == r["unique"]
        if rule is not None:
            assert (val[(c, rule)]["valid_count"], val[(c, rule)]["failed_count"]) == (r["valid_count"], r["failed_count"])


def test_duplicates_complement_uniques(spark):
    root = tables()
    dist = {r["column"]: r["distinct_count"] for r in jobs.distinctness(spark, root).where("use_case = 'CONTACT'").collect()}
    uniq = {r["column"]: r["unique_count"] for r in jobs.uniqueness(spark, root).where("use_case = 'CONTACT'").collect()}
    dup = jobs.duplicate_values(spark, root).where("use_case = 'CONTACT'").groupBy("column").count().collect()
    for r in dup:
        assert uniq[r["column"]] + r["count"] == dist[r["column"]]


def test_quality_run_writes_three_reports(spark, scratch):
    root = tables("sf0.001")
    summary = jobs.quality_run(spark, root, base=scratch, stamp="20240101_000000000").collect()
    folder = f"{scratch}/CONTACT/Executions/20240101_000000000"
    for name in ("summary", "invalid_records", "invalid_records_top"):
        back = spark.read.option("header", "true").csv(f"{folder}/{name}")
        assert back.count() > 0
    assert spark.read.option("header", "true").csv(f"{folder}/summary").count() == len(summary)


def test_rejected_use_case_writes_nothing(spark, scratch):
    import os

    from qualis.operators.validation import ConfigError

    with pytest.raises(ConfigError):
        jobs.quality_run(spark, tables("sf0.001"), base=scratch, use_case="CONTACT_DRAFT")
    assert not os.path.exists(f"{scratch}/CONTACT_DRAFT")





def test_scorecard_by_source_brute_force(spark):
    root = tables("odd")
    m = jobs.Domain(spark, root).dataset("CONTACT")
    got = jobs.quality_summary_by_source(spark, root).collect()
    systems = [r[0] for r in m.select("source_system").distinct().collect()]
    assert {r["source_system"] for r in got} == set(systems)
    for r in got:
        if r["column"] not in ("email", "balance", "contact_id"):
            continue
        part = m.where(F.col("source_system") == r["source_system"])
        values = part.select(col(r["column"]).alias("v")).where("v IS NOT NULL")
        assert r["total_count"] == part.count()
        assert r["missing"] == r["total_count"] - values.count()
        assert r["distinct"] == values.distinct().count()
        if r["unique"] is not None:
            assert r["unique"] == values.groupBy("v").count().where("count = 1").count()
        if r["validityRule"] is not None:
            assert r["failed_count"] == part.where(~F.expr(r["validityRule"])).count()


def test_batch_run_statuses_and_folders(spark, scratch):
    root = tables("sf0.001")
    rows = {r["use_case"]: r for r in jobs.use_case_batch_run(spark, root, base=scratch, stamp="20240103_000000000").collect()}
    d = jobs.Domain(spark, root)
    for name, r in rows.items():
        folder = f"{scratch}/{name}/Executions/20240103_000000000"
        if d.problems(name):
            assert r["status"] == "rejected" and r["summary_rows"] is None
            assert not os.path.exists(f"{scratch}/{name}")
        else:
            assert r["status"] == "written"
            assert all(os.path.isdir(f"{folder}/{n}") for n in ("summary", "invalid_records", "invalid_records_top"))
            assert r["summary_rows"] == jobs.quality_summary(spark, root, name).count()
    assert rows["CONTACT_DRAFT"]["status"] == "rejected"


def test_quarantine_outcomes_cover_the_scope(spark, scratch):
    root = tables("odd")
    got = {r["outcome"]: r["rows"] for r in jobs.quarantine_split(spark, root, out=scratch).collect()}
    assert got["clean"] + got["quarantined"] == jobs.scoped_rows(spark, root).count()
    assert got["quarantined"] == jobs.violating_records(spark, root).count()


def test_stacked_lists_are_the_per_use_case_lists(spark):
    root = tables("odd")
    stacked = jobs.stack_violations(spark, root)
    for name in ("CONTACT", "CONTACT_WEB", "CLAIMS"):
        part = sorted(map(tuple, stacked.where(F.col("use_case") == name).drop("use_case").collect()), key=repr)
        alone = sorted(map(tuple, jobs.invalid_values(spark, root, name).collect()), key=repr)
        assert part == alone
