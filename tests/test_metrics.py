import pytest
from pyspark.sql import functions as F

from qualis.functions.rules import RuleRow
from qualis.operators import metrics, violations
from tests.edge import EDGE_ROWS, EDGE_RULES, EDGE_SCHEMA, edge_use_case


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def summary(edge, uc):
    rows = metrics.quality_summary(metrics.measure(edge, uc)).collect()
    return {(r["column"], r["validityRule"]): r for r in rows}


def test_edge_scorecard_counts(edge):
    s = summary(edge, edge_use_case())
    expected = {
        "id": (8, 0, 8, 8, None, None, None),
        "email": (8, 2, 2, 4, 3, 3, 3),
        "age": (8, 1, None, 5, 4, 3, 3),
        "country": (8, 2, None, 4, 5, 1, 3),
        "note": (8, 8, 0, 0, None, None, None),
    }
    assert len(s) == 5
    for (column, _), r in s.items():
        got = (r["total_count"], r["missing"], r["unique"], r["distinct"], r["valid_count"], r["invalid"], r["failed_count"])
        assert got == expected[column], column


def test_edge_ratios_and_nulls(edge):
    s = summary(edge, edge_use_case())
    note = s[("note", None)]
    assert note["unique_pct"] is None and note["distinct_pct"] is None
    assert note["complete_pct"] == 0.0 and note["missing_pct"] == 1.0
    email = s[("email", "email LIKE '%_@_%'")]
    assert email["valid_pct"] == pytest.approx(3 / 8)
    assert email["unique_pct"] == pytest.approx(2 / 6)
    assert email["validityRuleDescription"] == "Has an at sign"


def test_two_rules_on_one_column_give_two_rows(edge):
    rows = EDGE_RULES + (RuleRow("6", "age", "0", "age >= 30", "Thirty or more"),)
    s = summary(edge, edge_use_case(rows))
    ages = {k: v for k, v in s.items() if k[0] == "age"}
    assert len(ages) == 2
    assert ages[("age", "age >= 30")]["validityRuleDescription"] == "Thirty or more"


def test_repeated_config_rows_are_one_rule(edge):
    rows = EDGE_RULES + (EDGE_RULES[1],)
    assert len(summary(edge, edge_use_case(rows))) == 5


def test_rule_rejecting_null(edge, spark):
    rows = (RuleRow("1", "email", "0", "email IS NOT NULL", "Present"),)
    s = summary(edge, edge_use_case(rows))
    assert s[("email", "email IS NOT NULL")]["invalid"] == 0
    inv = violations.invalid_values(edge, edge_use_case(rows)).collect()
    assert [(r["value"], r["count"]) for r in inv] == [(None, 2)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    s = summary(empty, edge_use_case())
    assert len(s) == 5
    for r in s.values():
        assert r["total_count"] == 0 and r["missing"] == 0 and r["distinct"] == 0
        assert r["complete_pct"] is None and r["valid_pct"] is None


def test_special_doubles(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (1e7,)], "x double")
    uc = edge_use_case((RuleRow("1", "x", "1", "", ""),))
    r = summary(df, uc)[("x", None)]
    assert (r["missing"], r["distinct"]) == (1, 3)


def test_awkward_names(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "`a b` int, `a.b` int, `select` int")
    rows = tuple(RuleRow(str(i), c, "1", "", "") for i, c in enumerate(["a b", "a.b", "select"]))
    s = summary(df, edge_use_case(rows))
    assert s[("a b", None)]["distinct"] == 1
    assert s[("a.b", None)]["missing"] == 1


def test_wide_batches_match_single_pass(spark):
    cols = [f"c{i}" for i in range(70)]
    df = spark.range(50).select(*[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(cols)])
    uc = edge_use_case(tuple(RuleRow(str(i), c, "1", "", "") for i, c in enumerate(cols)))
    typed = sorted(map(tuple, metrics.quality_summary(metrics.measure(df, uc)).collect()))
    narrow = metrics.quality_summary(metrics.measure(df, uc, batch=8, layout="sets")).collect()
    assert sorted(map(tuple, narrow)) == typed
    for r in narrow:
        i = int(r["column"][1:])
        assert r["distinct"] == min(50, i + 2)
        assert r["unique"] == sum(1 for v in range(i + 2) if sum(1 for x in range(50) if x % (i + 2) == v) == 1)


def test_counts_laws_by_group(edge):
    uc = edge_use_case()
    by = metrics.quality_summary(metrics.measure(edge, uc, by=[F.col("country")])).collect()
    whole = summary(edge, uc)
    for (column, rule), r in whole.items():
        parts = [x for x in by if x["column"] == column and x["validityRule"] == rule]
        assert sum(x["total_count"] for x in parts) == r["total_count"]
        assert sum(x["missing"] for x in parts) == r["missing"]
