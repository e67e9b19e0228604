"""Plan shape: scans do not multiply with rules, and no Python runs per row."""

import re

from qualis.functions.rules import RuleRow
from qualis.operators import integrity, metrics, violations
from tests.conftest import tables
from tests.edge import edge_use_case

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> int:
    return len(re.findall(r"FileScan parquet", plan_of(df)))


def rules(n):
    base = [
        ("email", "email LIKE '%@%'"),
        ("balance", "balance >= 0"),
        ("country", "country IN ('GB', 'IE')"),
        ("segment", "segment = upper(segment)"),
        ("tags", "size(tags) <= 2"),
    ]
    return tuple(RuleRow(str(i), c, "1", r, "d") for i, (c, r) in enumerate((base * 3)[:n]))


def test_one_scan_whatever_the_number_of_rules(spark):
    df = spark.read.parquet(f"{tables()}/contacts.parquet")
    for n in (1, 5, 12):
        uc = edge_use_case(rules(n))
        assert scans(metrics.quality_summary(metrics.measure(df, uc))) == 1
        assert scans(violations.invalid_values(df, uc)) == 1
        assert scans(violations.top_values(violations.invalid_values(df, uc))) == 1


def test_scan_reads_only_needed_columns(spark):
    df = spark.read.parquet(f"{tables()}/contacts.parquet")
    uc = edge_use_case(rules(2))
    plan = plan_of(metrics.quality_summary(metrics.measure(df, uc)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"email", "balance"}


def test_top_values_limit_before_shuffle(spark):
    df = spark.read.parquet(f"{tables()}/contacts.parquet")
    plan = plan_of(violations.top_values(violations.invalid_values(df, edge_use_case(rules(3)))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scope_predicate_reaches_the_scan(spark):
    from qualis.plans import jobs

    d = jobs.Domain(spark, tables())
    inv = violations.invalid_values(d.scoped("CONTACT"), d.use_case("CONTACT"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan_of(inv)).group(1)
    assert "GreaterThanOrEqual(extracted_at" in pushed


def test_key_conflicts_shuffle_rows_not_single_values(spark):
    df = spark.read.parquet(f"{tables()}/contacts.parquet")
    before_shuffle = plan_of(integrity.key_conflicts(df, "contact_id")).split("Exchange")[-1]
    assert "Generate" not in before_shuffle and "Expand" not in before_shuffle
