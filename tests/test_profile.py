from qualis.plans import jobs
from tests.conftest import tables


def test_approx_within_tolerance(spark):
    exact = {(r["source_name"], r["column"]): r for r in jobs.column_profile(spark, tables()).collect()}
    for r in jobs.approx_distinct_profile(spark, tables()).collect():
        e = exact[(r["source_name"], r["column"])]
        assert r["null_count"] == e["null_count"]
        d = e["distinct_count"]
        assert abs(r["approx_distinct"] - d) <= (2 if d < 20 else 0.1 * d), r["column"]


def test_profile_by_group_sums(spark):
    total = {r["column"]: r["null_count"] for r in jobs.column_profile(spark, tables(), tables=("contacts",)).collect()}
    by = jobs.column_profile_by_group(spark, tables()).collect()
    for c, n in total.items():
        assert sum(r["null_count"] for r in by if r["column"] == c) == n
