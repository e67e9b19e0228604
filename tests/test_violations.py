from pyspark.sql import functions as F

from qualis.functions.rules import RuleRow
from qualis.functions.values import value_text
from qualis.operators import violations
from tests.edge import EDGE_ROWS, EDGE_SCHEMA, edge_use_case


def test_edge_invalid_values(spark):
    edge = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    rows = violations.invalid_values(edge, edge_use_case()).collect()
    got = {(r["column"], r["value"], r["count"]) for r in rows}
    assert got == {
        ("email", "bad", 2), ("email", "", 1),
        ("age", "-1", 2), ("age", "200", 1),
        ("country", "XX", 2), ("country", "fr", 1),
    }


def test_scope_limits_the_list(spark):
    edge = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    scoped = edge.where("id <= 4")
    rows = violations.invalid_values(scoped, edge_use_case()).collect()
    assert {(r["column"], r["value"]) for r in rows} == {("email", "bad"), ("age", "-1"), ("country", "fr")}


def test_top_values_tie_break(spark):
    data = [(v,) for v in ["b", "a", "c", "c", None, None, "d"]]
    df = spark.createDataFrame(data, "x string")
    uc = edge_use_case((RuleRow("1", "x", "0", "coalesce(x, '') = 'zzz'", "never"),))
    inv = violations.invalid_values(df, uc)
    top = violations.top_values(inv, 3).collect()
    assert [(r["value"], r["count"]) for r in sorted(top, key=lambda r: (-r["count"], r["value"] is None, r["value"] or ""))] == [
        ("c", 2), (None, 2), ("a", 1)
    ]


def test_invalid_counts_match_brute_force(spark):
    from tests.conftest import tables

    contacts = spark.read.parquet(f"{tables()}/contacts.parquet")
    uc = edge_use_case(
        (
            RuleRow("1", "email", "0", "email LIKE '%_@_%._%'", "at"),
            RuleRow("2", "balance", "0", "balance >= 0", "bal"),
            RuleRow("3", "tags", "0", "size(tags) <= 2", "tags"),
        )
    )
    got = {(r["column"], r["value"], r["count"]) for r in violations.invalid_values(contacts, uc).collect()}
    expected = set()
    for r in uc.rules:
        text = value_text(F.col(r.column), contacts.schema[r.column].dataType)
        for b in contacts.where(~F.expr(r.expression)).groupBy(text.alias("v")).count().collect():
            expected.add((r.column, b["v"], b["count"]))
    assert got == expected
    failed = {r.column: contacts.where(~F.expr(r.expression)).count() for r in uc.rules}
    for column, n in failed.items():
        assert sum(c for col, _, c in got if col == column) == n


def test_violating_records_and_quarantine(spark):
    edge = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    uc = edge_use_case()
    recs = violations.violating_records(edge, uc, ["id"]).collect()
    assert {r["id"]: r["broken_rules"] for r in recs}[6] == [
        "country IS NULL OR country IN ('UK', 'FR')", "email LIKE '%_@_%'"
    ]
    clean, bad = violations.quarantine_split(edge, uc)
    assert clean.count() + bad.count() == edge.count()
    assert sorted(r["id"] for r in bad.collect()) == sorted(r["id"] for r in recs)
