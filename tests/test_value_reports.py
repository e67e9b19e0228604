"""Value lists, formats and configs in cases that the tables don't hold (made-up rows)."""

import dataclasses

import pytest

from qualis.operators import metrics
from qualis.operators.patterns import value_patterns
from qualis.operators.validation import ConfigError
from qualis.plans import quality
from tests.edge import EDGE_ROWS, EDGE_SCHEMA, edge_use_case


def test_formats_of_values(spark):
    rows = [(" Ab12 3CD", 1), (" Xy9 77Z", 2), ("", 3), (None, 4), ("\u00c9t\u00e9 \u0663", 5)]
    df = spark.createDataFrame(rows, "code string, n int")
    got = {tuple(r) for r in value_patterns(df, ["code", "n"]).collect()}
    assert got == {("code", " Aa9 9A", 2, 8, 9), ("code", "", 1, 0, 0), ("code", "Aa 9", 1, 5, 5)}
    assert value_patterns(df, ["n"]).count() == 0


def test_lists_that_read_the_same_are_one_value(spark):
    df = spark.createDataFrame([(["a, b"],), (["a", "b"],), (None,)], "tags array<string>")
    got = {(r["value"], r["count"]) for r in metrics.value_frequencies(df, ["tags"]).collect()}
    assert got == {("[a, b]", 2), (None, 1)}


def test_broken_statement_rejects_its_own_use_case(spark, scratch):
    spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA).createOrReplaceTempView("edge")
    broken = dataclasses.replace(edge_use_case(), sql_statement="SELECT * FROM no_such_table")
    reasons = {p.reason for p in quality.config_problems(spark, broken)}
    assert reasons == {"unknown_column", "bad_rule"}
    with pytest.raises(ConfigError):
        quality.quality_run(spark, broken, scratch)
