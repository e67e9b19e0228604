"""Values and records that break validity rules.

A row breaks a rule when the rule is FALSE on it; a NULL result is not a
violation. All rules are checked in one scan of the scoped table: each row
emits one ``(rule, value)`` struct per rule it breaks, and one ``groupBy``
counts them. The scan is first filtered on "some rule is FALSE", which
Catalyst pushes towards the Parquet reader, and map-side aggregation absorbs
hot values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.functions.rules import Rule, UseCase
from qualis.functions.values import quote, value_text_sql
from qualis.operators.tally import sql_case, sql_str

INVALID_COLUMNS = ("table", "column", "validityRule", "value", "count")
RULE = "rule"


def _broken_sql(rule: Rule) -> str:
    """TRUE where the rule is FALSE; NULL results stay NULL (not broken).
    The line break ends a comment that the rule may end with."""
    return f"(NOT ({rule.expression}\n))"


def any_broken_sql(rules: list[Rule]) -> str:
    """SQL: TRUE where at least one rule is FALSE."""
    return " OR ".join(_broken_sql(r) for r in rules) if rules else "false"


def violation_hits(scoped: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row ``(rule, value)`` per scoped row and rule it breaks; ``value`` is
    the rule's column as text, NULL kept."""
    fields = {f.name.lower(): f.dataType for f in scoped.schema.fields}
    hits = []
    for r in rules:
        dtype = fields.get(r.column.lower())
        text = value_text_sql(quote(r.column), dtype) if dtype is not None else f"CAST({quote(r.column)} AS STRING)"
        hits.append(f"IF({_broken_sql(r)}, named_struct('{RULE}', {r.index}, 'value', {text}), NULL)")
    return scoped.where(F.expr(any_broken_sql(rules))).select(F.expr(f"inline(array_compact(array({', '.join(hits)})))"))


def invalid_counts(scoped: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows per (rule index, value) among scoped rows that break the rule."""
    return violation_hits(scoped, rules).groupBy(RULE, "value").agg(F.count(F.lit(1)).alias("count"))


def invalid_values(scoped: DataFrame, use_case: UseCase) -> DataFrame:
    """Per rule, every distinct value of its column among scoped rows that break
    it, with its frequency; carries the internal ``rule`` index."""
    rules = use_case.rules
    if not rules:
        return scoped.sparkSession.createDataFrame(
            [], "table string, column string, validityRule string, value string, count bigint, rule int"
        )
    return label_counts(invalid_counts(scoped, rules), use_case)


def label_counts(counts: DataFrame, use_case: UseCase) -> DataFrame:
    """Adds the table, column and rule text to (rule index, value, count) rows."""
    rules = use_case.rules
    return counts.selectExpr(
        f"{sql_str(use_case.table_name)} AS table",
        f"{sql_case(RULE, {r.index: sql_str(r.column) for r in rules})} AS column",
        f"{sql_case(RULE, {r.index: sql_str(r.expression) for r in rules})} AS validityRule",
        "value",
        "count",
        RULE,
    )


def top_values(invalid: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent values per rule; ties by value ascending, NULL last.

    The rank filter is planned as a window group limit, so each task keeps at
    most ``k`` rows per rule before the shuffle.
    """
    w = Window.partitionBy(RULE).orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return invalid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def described(invalid: DataFrame, use_case: UseCase) -> DataFrame:
    """Invalid values with the config labels: use case, column, rule, description."""
    rules = use_case.rules
    desc = sql_case(RULE, {r.index: sql_str(r.description) for r in rules}, "CAST(NULL AS STRING)")
    return invalid.selectExpr(
        f"{sql_str(use_case.name)} AS use_case",
        "table",
        "value",
        "count",
        "column AS columnName",
        "validityRule",
        f"CAST({desc} AS STRING) AS validityRuleDescription",
    )


def violating_rows(scoped: DataFrame, rule: str) -> DataFrame:
    """Scoped rows where ``rule`` is FALSE, all columns unchanged."""
    return scoped.where(F.expr(f"NOT ({rule}\n)"))


def broken_rules_sql(rules: list[Rule]) -> str:
    """SQL: the distinct texts of the rules that are FALSE on a row, sorted."""
    if not rules:
        return "CAST(array() AS ARRAY<STRING>)"
    texts = ", ".join(f"IF({_broken_sql(r)}, {sql_str(r.expression)}, NULL)" for r in rules)
    return f"array_sort(array_distinct(array_compact(array({texts}))))"


def violating_records(scoped: DataFrame, use_case: UseCase, keep: list[str]) -> DataFrame:
    """Scoped records that break at least one rule, with the rules they break."""
    rules = use_case.rules
    return scoped.where(F.expr(any_broken_sql(rules))).selectExpr(
        *[quote(c) for c in keep], f"{broken_rules_sql(rules)} AS broken_rules"
    )


def quarantine_split(scoped: DataFrame, use_case: UseCase) -> tuple[DataFrame, DataFrame]:
    """Splits scoped rows into clean rows (unchanged) and quarantined rows (with
    ``broken_rules``). NULL rule results do not quarantine a row."""
    rules = use_case.rules
    flagged = any_broken_sql(rules)
    clean = scoped.where(F.expr(f"NOT coalesce({flagged}, false)"))
    quarantined = scoped.where(F.expr(flagged)).withColumn("broken_rules", F.expr(broken_rules_sql(rules)))
    return clean, quarantined
