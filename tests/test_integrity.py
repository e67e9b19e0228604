from pyspark.sql import functions as F

from qualis.operators import integrity
from tests.conftest import tables


def test_key_conflicts_brute_force(spark):
    df = spark.read.parquet(f"{tables()}/contacts.parquet")
    got = {r["column"]: (r["conflicting_keys"], r["keys"]) for r in integrity.key_conflicts(df, "contact_id").collect()}
    keys = df.select("contact_id").distinct().count()
    for c in ["email", "segment", "balance", "tags"]:
        variants = df.groupBy("contact_id").agg(F.count_distinct(F.col(c)).alias("d"), F.count_if(F.col(c).isNull()).alias("z"))
        expected = variants.where((F.col("d") + F.when(F.col("z") > 0, 1).otherwise(0)) > 1).count()
        assert got[c] == (expected, keys), c


def test_repeated_rows(spark):
    # Made-up rows for the test: one row three times, one twice, one once.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "k int, v string")
    r = integrity.repeated_rows(df, "t").collect()[0]
    assert (r["rows"], r["distinct_rows"], r["repeated_groups"], r["extra_copies"]) == (6, 3, 2, 3)


def test_orphans_split_null_keys(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 3), (13, 2)], "cid long, id long")
    got = {(r["cid"], r["reason"]) for r in integrity.orphans(child, parent, "id", keep=["cid"]).collect()}
    assert got == {(11, "no_parent_key"), (12, "unknown_parent")}


def test_arrival_lag_bands(spark):
    import datetime as dt

    rows = [
        (dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 2)),
        (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5, 2)),
        (dt.datetime(2023, 6, 1), dt.datetime(2024, 1, 6, 2)),
        (None, dt.datetime(2024, 2, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "updated_at timestamp_ntz, extracted_at timestamp_ntz")
    got = {(r["month"].isoformat(), r["lag"]): r["rows"] for r in integrity.arrival_lag(df, "updated_at", "extracted_at").collect()}
    assert got == {
        ("2024-01-01", "same day"): 1,
        ("2024-01-01", "within a week"): 1,
        ("2024-01-01", "later"): 1,
        ("2024-02-01", "no update time"): 1,
    }


def test_rule_failure_trend_sums_to_validity(spark):
    from qualis.plans import jobs

    root = tables()
    trend = jobs.rule_failure_trend(spark, root).groupBy("column", "validityRule").agg(
        F.sum("valid_count").alias("v"), F.sum("failed_count").alias("f")
    )
    whole = {(r["column"], r["validityRule"]): (r["valid_count"], r["failed_count"]) for r in jobs.validity(spark, root).where("use_case = 'CONTACT'").collect()}
    assert {(r["column"], r["validityRule"]): (r["v"], r["f"]) for r in trend.collect()} == whole
