"""Property tests: counting laws and agreement with a pure-Python recount on
random small tables (made-up rows), NULLs and repeats included."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from qualis.functions.rules import RuleRow
from qualis.operators import metrics, violations
from tests.edge import edge_use_case

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "", " a", "A"]))),
    min_size=0,
    max_size=25,
)
RULES = (
    RuleRow("1", "x", "1", "x >= 0", "non-negative"),
    RuleRow("2", "s", "1", "s <> ''", "not empty"),
    RuleRow("3", "s", "1", "s IS NULL OR x > 1", "other column"),
)


def recount(rows, column, rule):
    i = 0 if column == "x" else 1
    values = [r[i] for r in rows]
    present = [v for v in values if v is not None]
    freq = Counter(present)

    def truth(r):
        x, s = r
        if rule == "x >= 0":
            return None if x is None else x >= 0
        if rule == "s <> ''":
            return None if s is None else s != ""
        left = s is None
        right = None if x is None else x > 1
        if left or right:
            return True
        return None if right is None else False

    t = [truth(r) for r in rows]
    return {
        "total_count": len(rows),
        "missing": len(rows) - len(present),
        "distinct": len(freq),
        "unique": sum(1 for c in freq.values() if c == 1),
        "valid_count": sum(1 for v in t if v is True),
        "failed_count": sum(1 for v in t if v is False),
    }


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 4))
def test_scorecard_matches_recount(spark, rows, parts):
    df = spark.createDataFrame(rows, "x int, s string").repartition(parts)
    uc = edge_use_case(RULES)
    for r in metrics.quality_summary(metrics.measure(df, uc)).collect():
        expected = recount(rows, r["column"], r["validityRule"])
        for k, v in expected.items():
            assert r[k] == v, (k, r["column"], r["validityRule"])
        assert r["unique"] <= r["distinct"] <= r["total_count"] - r["missing"] <= r["total_count"]
        assert r["valid_count"] + r["failed_count"] <= r["total_count"]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_invalid_lists_sum_and_top_is_subset(spark, rows):
    df = spark.createDataFrame(rows, "x int, s string")
    uc = edge_use_case(RULES)
    full = violations.invalid_values(df, uc)
    top = violations.top_values(full, 2)
    full_rows = {(r["rule"], r["value"], r["count"]) for r in full.collect()}
    assert {(r["rule"], r["value"], r["count"]) for r in top.collect()} <= full_rows
    for rule in uc.rules:
        expected = recount(rows, rule.column, rule.expression)["failed_count"]
        assert sum(c for i, _, c in full_rows if i == rule.index) == expected


def test_no_rules_gives_empty_lists_with_schema(spark):
    df = spark.createDataFrame([(1, "a")], "x int, s string")
    uc = edge_use_case((RuleRow("1", "x", "1", "", ""), RuleRow("2", "s", "0", "  ", "")))
    full = violations.invalid_values(df, uc)
    assert full.count() == 0
    assert full.columns[:5] == ["table", "column", "validityRule", "value", "count"]
    assert violations.top_values(full).count() == 0
