import duckdb
import pytest

from qualis.operators.validation import validate
from qualis.plans import explore, jobs
from qualis.plans.sql import oracle_queries
from qualis.sources import config
from tests.conftest import tables

TABLES = ("source_configs", "field_rules", "landed_files", "contacts", "claims")


def duck(sf: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(sf)}/{t}.parquet')")
    return con


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_match_duckdb_sql(spark, name, sf):
    job = {
        "source_config": jobs.source_config,
        "rule_config": jobs.rule_config,
        "checked_columns": jobs.checked_columns,
        "uniqueness_columns": jobs.uniqueness_columns,
        "active_rules": jobs.active_rules,
        "header_groups": jobs.header_groups,
        "null_count": jobs.null_count,
        "numeric_range": jobs.numeric_range,
        "orphan_claims": jobs.orphan_claims,
        "completeness_by_month": jobs.completeness_by_month,
        "numeric_outliers": explore.numeric_outliers,
    }[name]
    got = rows_of(job(spark, tables(sf)))
    expected = sorted((tuple(r) for r in duck(sf).execute(oracle_queries()[name]).fetchall()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == pytest.approx(e) if any(isinstance(x, float) for x in g) else g == e


def test_rules_csv_keeps_text(spark, scratch):
    path = f"{scratch}/fields_rules.csv"
    with open(path, "w") as h:
        # Made-up config rows for the test.
        h.write('id;columnName;checkUniqueness;validityRule;validityRuleDescription\n')
        h.write('1;email;1 ;"email LIKE \'%@%\'";"Has ""at"" sign"\n')
        h.write('2;age;0;age > 0;Positive\n')
    rules = config.read_rules_csv(spark, path, "X")
    rows = {r["id"]: r for r in config.rule_config(rules).collect()}
    assert rows["1"]["checkUniqueness"] == "1 "
    assert rows["1"]["validityRuleDescription"] == 'Has "at" sign'
    assert [r["columnName"] for r in config.uniqueness_columns(rules).collect()] == ["email"]


def test_sources_csv_first_row_and_blank_scope(spark, scratch):
    path = f"{scratch}/sources.csv"
    with open(path, "w") as h:
        h.write("sql_statement,table_name,database_name,where_clause\n")
        h.write('"SELECT * FROM crm.contacts WHERE a = 1, b",contacts,crm,"  "\n')
        h.write("SELECT 2,other,crm,x > 1\n")
    src = config.source_config(config.read_sources_csv(spark, path, "X")).collect()
    assert len(src) == 1
    assert src[0]["table_name"] == "contacts" and src[0]["where_clause"] is None


def test_config_validation_reasons(spark):
    d = jobs.Domain(spark, tables())
    problems = d.problems("CONTACT_DRAFT")
    reasons = {(p.column_name, p.reason) for p in problems}
    assert ("e_mail", "unknown_column") in reasons
    assert ("e_mail", "bad_rule") in reasons
    assert (None, "no_column") in reasons
    assert ("email", "bad_rule") in reasons
    assert not any(p.column_name == "Segment" for p in problems)
    assert not d.problems("CONTACT")
    scope = {(p.column_name, p.reason) for p in d.problems("CLAIMS_ALL")}
    assert scope == {("contact_country", "bad_scope")}


def test_validation_flags_non_boolean_and_aggregate(spark):
    from tests.edge import EDGE_ROWS, EDGE_SCHEMA, edge_use_case
    from qualis.functions.rules import RuleRow

    edge = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    uc = edge_use_case((RuleRow("1", "age", "0", "age + 1", "n"), RuleRow("2", "age", "0", "count(*) > 0", "agg")))
    assert [p.reason for p in validate(spark, uc, edge, edge)] == ["bad_rule", "bad_rule"]


def test_first_sources_row_in_file_order(spark, scratch):
    rows = [("X", f"SELECT {i}", f"t{i}", "crm", None) for i in range(12)]
    spark.createDataFrame(rows, config.SOURCE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/sources")
    spark.createDataFrame([("X", "1", "a", "1", None, None)], config.RULE_SCHEMA).write.parquet(f"{scratch}/rules")
    src = config.read_source_configs(spark, f"{scratch}/sources")
    cases = config.load_use_cases(src, config.read_rule_configs(spark, f"{scratch}/rules"))
    assert cases["X"].table_name == "t0"
    assert config.source_config(src).collect()[0]["table_name"] == "t0"
