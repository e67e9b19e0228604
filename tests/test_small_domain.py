"""Jobs over a folder of small tables, against values worked out by hand."""

import pytest

from qualis.plans import jobs
from tests.edge import EDGE_ROWS, EDGE_RULES, EDGE_SCHEMA

EMAIL, AGE, COUNTRY = "email LIKE '%_@_%'", "age BETWEEN 0 AND 120", "country IS NULL OR country IN ('UK', 'FR')"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up tables: eight contacts, one claim, and the rules for the contacts."""
    root = str(tmp_path_factory.mktemp("domain"))
    rules = [("CONTACT", r.id, r.column_name, r.check_uniqueness, r.validity_rule, r.description) for r in EDGE_RULES]
    frames = {
        "contacts": (EDGE_ROWS, EDGE_SCHEMA),
        "claims": ([(1, 1)], "claim_id long, contact_id int"),
        "source_configs": ([("CONTACT", "SELECT * FROM crm.contacts", "contacts", "crm", "id < 8")], "use_case string, sql_statement string, table_name string, database_name string, where_clause string"),
        "field_rules": (rules, "use_case string, id string, columnName string, checkUniqueness string, validityRule string, validityRuleDescription string"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df):
    return {tuple(r) for r in df.collect()}


def test_counts_of_the_scorecard(spark, root):
    # column, rule, total, missing, distinct, unique, valid, failed, invalid
    assert found(jobs.derived_counts(spark, root)) == {
        ("id", None, 8, 0, 8, 8, None, None, None),
        ("email", EMAIL, 8, 2, 4, 2, 3, 3, 3),
        ("age", AGE, 8, 1, 5, None, 4, 3, 3),
        ("country", COUNTRY, 8, 2, 4, None, 5, 3, 1),
        ("note", None, 8, 8, 0, 0, None, None, None),
    }


def test_ratios_side_by_side(spark, root):
    rows = {r["column"]: tuple(r)[2:] for r in jobs.merge_metrics(spark, root).collect()}
    assert rows["id"] == (1.0, 1.0, 1.0, None)
    assert rows["email"] == pytest.approx((6 / 8, 2 / 6, 4 / 6, 3 / 8))
    assert rows["note"] == (0.0, None, None, None)
    assert rows["age"][1] is None and rows["age"][3] == 0.5


def test_validity_carries_descriptions(spark, root):
    assert found(jobs.validity_described(spark, root)) == {
        ("email", EMAIL, "Has an at sign", 0.375),
        ("age", AGE, "Plausible age", 0.5),
        ("country", COUNTRY, "Known or absent", 0.625),
    }


def test_invalid_values_carry_config_labels(spark, root):
    # Of the contacts under the scope (ids 1 to 7).
    rows = {(r["columnName"], r["value"]): (r["use_case"], r["table"], r["count"], r["validityRuleDescription"]) for r in jobs.invalid_values_described(spark, root).collect()}
    assert rows == {
        ("email", "bad"): ("CONTACT", "contacts", 2, "Has an at sign"),
        ("email", ""): ("CONTACT", "contacts", 1, "Has an at sign"),
        ("age", "-1"): ("CONTACT", "contacts", 2, "Plausible age"),
        ("age", "200"): ("CONTACT", "contacts", 1, "Plausible age"),
        ("country", "fr"): ("CONTACT", "contacts", 1, "Known or absent"),
        ("country", "XX"): ("CONTACT", "contacts", 2, "Known or absent"),
    }


def test_violating_rows_are_those_where_the_rule_is_false(spark, root):
    rows = found(jobs.violating_rows(spark, root, rule=AGE))
    assert rows == {EDGE_ROWS[1], EDGE_ROWS[4], EDGE_ROWS[6]}


def test_reports_are_written_with_a_header(spark, root, scratch):
    assert found(jobs.run_report_sink(spark, root, base=scratch, stamp="run")) == {("summary", 5), ("invalid_records", 6), ("invalid_records_top", 6)}
    written = spark.read.option("header", "true").option("escape", '"').csv(f"{scratch}/CONTACT/Executions/run/invalid_records")
    assert {(r["columnName"], r["count"]) for r in written.collect()} == {("email", "2"), ("email", "1"), ("age", "2"), ("age", "1"), ("country", "1"), ("country", "2")}


def test_profiles_of_all_tables(spark, root):
    counts = {("contacts", "id"): 8, ("contacts", "email"): 4, ("contacts", "age"): 5, ("contacts", "country"): 4, ("contacts", "note"): 0, ("claims", "claim_id"): 1, ("claims", "contact_id"): 1}
    assert found(jobs.distinct_count(spark, root)) == {(*key, n) for key, n in counts.items()}
    whole = {(r["source_name"], r["column"]): (r["null_count"], r["min"], r["max"]) for r in jobs.catalog_profile(spark, root, tables=("contacts", "claims")).collect()}
    assert whole["contacts", "age"] == (1, -1.0, 200.0) and whole["contacts", "email"] == (2, None, None) and len(whole) == 7
