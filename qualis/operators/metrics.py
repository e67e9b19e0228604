"""Quality metrics of a measured dataset against the rules of a use case.

Terms for one column: ``N`` rows, ``nn`` non-null rows (empty text and NaN
are values), ``d`` distinct non-null values, ``u`` values held by exactly one
row, and per rule ``v`` / ``f`` rows where it is TRUE / FALSE (NULL counts in
neither). The scorecard's ratios are completeness ``nn/N``, uniqueness
``u/nn``, distinctness ``d/nn`` and validity ``v/N``; counts are counted
directly as 64-bit integers, never rebuilt from ratios.

Two plans carry everything:

* ``row_stats`` - one global aggregate (``N``, ``nn`` per column, ``v`` and
  ``f`` per rule). No value is shuffled, only one partial row per task.
* ``measure`` - one ``tally`` pass, which adds ``d`` and ``u`` and still
  reads the dataset once, whatever the number of columns and rules.

Output rows are driven by a small literal spec (one entry per configured
column or rule) joined to the single statistics row, so the plan has one
generic expression per output field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.rules import Rule, UseCase
from qualis.functions.values import col, quote, value_text
from qualis.operators.tally import SLOT, Tally, slot_stats, slot_text_sql, sql_case, sql_str, tally, with_spec

SUMMARY_COLUMNS = (
    "column",
    "validityRule",
    "validityRuleDescription",
    "complete_pct",
    "unique_pct",
    "distinct_pct",
    "valid_pct",
    "total_count",
    "unique",
    "missing",
    "valid_count",
    "invalid",
    "failed_count",
    "distinct",
    "missing_pct",
    "table_name",
    "database_name",
)

NULL_LONG = "CAST(NULL AS BIGINT)"


def ratio(num: str, den: str) -> str:
    """SQL for num / den as a double, NULL when a part is NULL or den is 0."""
    return f"try_divide(CAST({num} AS DOUBLE), CAST({den} AS DOUBLE))"


def slot_count(slot: str, name: str) -> str:
    """SQL for a count statistic of a slot (0 when the slot saw no rows)."""
    return f"coalesce(try_element_at(m, {slot}).{name}, CAST(0 AS BIGINT))"


def rule_count(outcome_slot: int | None, rule: str, name: str) -> str:
    """SQL for rows where the 1-based ``rule`` is TRUE (valid) or FALSE (failed)."""
    if outcome_slot is None:
        return NULL_LONG
    return (
        f"IF({rule} IS NULL, {NULL_LONG}, "
        f"coalesce(try_element_at(try_element_at(m, {outcome_slot}).{name}, {rule}), CAST(0 AS BIGINT)))"
    )


@dataclass
class Measured:
    """The tally of a use case's measured dataset and its folded statistics."""

    use_case: UseCase
    tally: Tally
    stats: DataFrame
    columns: list[str]

    def slot(self, column: str) -> int:
        return self.columns.index(column)

    @property
    def by(self) -> list[str]:
        return self.tally.by


def measure(dataset: DataFrame, use_case: UseCase, by=None, batch: int = 32, layout: str = "typed") -> Measured:
    """Tallies every configured column and rule of ``use_case`` in one scan."""
    columns = use_case.columns
    rules = use_case.rules
    t = tally(
        dataset, [col(c) for c in columns], by=by, rules=[F.expr(r.expression) for r in rules], batch=batch, layout=layout
    )
    return Measured(use_case, t, slot_stats(t, range_slots=[]), columns)


SUMMARY_SPEC = "column:string,validityRule:string,validityRuleDescription:string,slot:int,rule:int,flagged:boolean"


def summary_counts(m: Measured) -> DataFrame:
    """Per scorecard row: N, nn, d, u (flagged columns), v and f (rules)."""
    spec = [
        {
            "column": r.column,
            "validityRule": r.rule.expression if r.rule else None,
            "validityRuleDescription": r.description,
            "slot": m.slot(r.column),
            "rule": r.rule.index + 1 if r.rule else None,
            "flagged": r.flagged,
        }
        for r in m.use_case.summary_rows
    ]
    if not spec:
        raise ValueError(f"use case {m.use_case.name!r} configures no column")
    o = m.tally.outcome_slot
    return with_spec(m.stats, spec, SUMMARY_SPEC, keep=[*m.by, "m"]).selectExpr(
        *m.by,
        "column",
        "validityRule",
        "validityRuleDescription",
        f"{slot_count(str(m.tally.count_slot), 'n_rows')} AS N",
        f"{slot_count(SLOT, 'n_present')} AS nn",
        f"{slot_count(SLOT, 'n_distinct')} AS d",
        f"IF(flagged, {slot_count(SLOT, 'n_once')}, {NULL_LONG}) AS u",
        f"{rule_count(o, 'rule', 'valid')} AS v",
        f"{rule_count(o, 'rule', 'failed')} AS f",
    )


def quality_summary(m: Measured) -> DataFrame:
    """The fifteen-field scorecard (plus ``failed_count``): one row per
    configured column without a rule, else one per rule."""
    uc = m.use_case
    return summary_counts(m).selectExpr(
        *m.by,
        "column",
        "validityRule",
        "validityRuleDescription",
        f"{ratio('nn', 'N')} AS complete_pct",
        f"{ratio('u', 'nn')} AS unique_pct",
        f"{ratio('d', 'nn')} AS distinct_pct",
        f"{ratio('v', 'N')} AS valid_pct",
        "N AS total_count",
        "u AS unique",
        "N - nn AS missing",
        "v AS valid_count",
        "nn - v AS invalid",
        "f AS failed_count",
        "d AS distinct",
        f"1.0D - {ratio('nn', 'N')} AS missing_pct",
        f"{sql_str(uc.table_name)} AS table_name",
        f"{sql_str(uc.database_name)} AS database_name",
    )


def derived_counts(m: Measured) -> DataFrame:
    """The scorecard's integer counts, including ``failed_count``."""
    return quality_summary(m).select(
        "column", "validityRule", "total_count", "missing", "distinct", "unique", "valid_count", "failed_count", "invalid"
    )


def merge_metrics(m: Measured) -> DataFrame:
    """The four ratios side by side; an unrequested or undefined metric is NULL."""
    return quality_summary(m).selectExpr(
        "column",
        "validityRule",
        "complete_pct AS Completeness",
        "unique_pct AS Uniqueness",
        "distinct_pct AS Distinctness",
        "valid_pct AS Validity",
    )


# --- Single-metric plans: each reads the dataset once and shuffles only what it needs.


def row_stats(dataset: DataFrame, columns: list[str], rules: list[Rule]) -> DataFrame:
    """One row: ``N``, array ``nn`` (per column) and arrays ``v`` / ``f`` (per rule)."""
    aggs = [F.count(F.lit(1)).alias("N")]
    nn = ", ".join(f"count({quote(c)})" for c in columns)
    aggs.append(F.expr(f"array({nn})").alias("nn") if columns else F.expr("array()").cast("array<bigint>").alias("nn"))
    if rules:
        aggs.append(F.expr("array(" + ", ".join(f"count_if({r.expression}\n)" for r in rules) + ")").alias("v"))
        aggs.append(F.expr("array(" + ", ".join(f"count_if(NOT ({r.expression}\n))" for r in rules) + ")").alias("f"))
    return dataset.agg(*aggs)


def completeness(dataset: DataFrame, use_case: UseCase) -> DataFrame:
    """Per configured column: non-null rows, all rows and their share."""
    cols = use_case.columns
    spec = [{"column": c, "i": i} for i, c in enumerate(cols)]
    return with_spec(row_stats(dataset, cols, []), spec, "column:string,i:int", keep=["N", "nn"]).selectExpr(
        "column", "nn[i] AS non_null", "N AS total_count", f"{ratio('nn[i]', 'N')} AS complete_pct"
    )


def validity(dataset: DataFrame, use_case: UseCase) -> DataFrame:
    """Per rule: rows where it is TRUE, rows where it is FALSE, all rows, with
    the rule's description."""
    rules = use_case.rules
    if not rules:
        return dataset.sparkSession.createDataFrame(
            [],
            "column string, validityRule string, validityRuleDescription string, valid_count bigint, "
            "failed_count bigint, total_count bigint, valid_pct double",
        )
    spec = [
        {"column": r.column, "validityRule": r.expression, "validityRuleDescription": r.description, "i": j}
        for j, r in enumerate(rules)
    ]
    schema = "column:string,validityRule:string,validityRuleDescription:string,i:int"
    return with_spec(row_stats(dataset, [], rules), spec, schema, keep=["N", "v", "f"]).selectExpr(
        "column",
        "validityRule",
        "validityRuleDescription",
        "v[i] AS valid_count",
        "f[i] AS failed_count",
        "N AS total_count",
        f"{ratio('v[i]', 'N')} AS valid_pct",
    )


def _column_stats(dataset: DataFrame, columns: list[str], batch: int = 32) -> DataFrame:
    return slot_stats(tally(dataset, [col(c) for c in columns], batch=batch), range_slots=[])


def uniqueness(dataset: DataFrame, use_case: UseCase) -> DataFrame:
    """Per flagged column: values held by exactly one row, non-null rows, share."""
    cols = use_case.unique_columns
    if not cols:
        return dataset.sparkSession.createDataFrame(
            [], "column string, unique_count bigint, non_null bigint, unique_pct double"
        )
    spec = [{"column": c, "slot": i} for i, c in enumerate(cols)]
    return with_spec(_column_stats(dataset, cols), spec, "column:string,slot:int").selectExpr(
        "column",
        f"{slot_count(SLOT, 'n_once')} AS unique_count",
        f"{slot_count(SLOT, 'n_present')} AS non_null",
        f"{ratio(slot_count(SLOT, 'n_once'), slot_count(SLOT, 'n_present'))} AS unique_pct",
    )


def distinctness(dataset: DataFrame, use_case: UseCase) -> DataFrame:
    """Per configured column: distinct non-null values, non-null rows, share."""
    cols = use_case.columns
    spec = [{"column": c, "slot": i} for i, c in enumerate(cols)]
    return with_spec(_column_stats(dataset, cols), spec, "column:string,slot:int").selectExpr(
        "column",
        f"{slot_count(SLOT, 'n_distinct')} AS distinct_count",
        f"{slot_count(SLOT, 'n_present')} AS non_null",
        f"{ratio(slot_count(SLOT, 'n_distinct'), slot_count(SLOT, 'n_present'))} AS distinct_pct",
    )


def value_frequencies(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per value of each column, one NULL row where NULL occurs. Values that
    read the same as text (such as some lists) are counted together."""
    types = {f.name.lower(): f.dataType for f in dataset.schema.fields}
    return _value_counts(dataset, {c: value_text(col(c), types[c.lower()]) for c in columns})


def _value_counts(dataset: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Rows per value of each named expression; values are shown as text."""
    t = tally(dataset, list(values.values()))
    return t.df.selectExpr(
        f"{sql_case(SLOT, {i: sql_str(c) for i, c in enumerate(values)})} AS column",
        f"{slot_text_sql(t)} AS value",
        "n AS count",
    )


def duplicate_values(dataset: DataFrame, use_case: UseCase) -> DataFrame:
    """Values of each flagged column held by two or more rows, with counts."""
    cols = use_case.unique_columns
    if not cols:
        return dataset.sparkSession.createDataFrame([], "column string, value string, count bigint")
    return _value_counts(dataset, {c: col(c) for c in cols}).where("value IS NOT NULL AND count >= 2")


def completeness_by_period(dataset: DataFrame, columns: list[str], period) -> DataFrame:
    """Completeness of each column per period (e.g. extract month)."""
    nn = ", ".join(f"count({quote(c)})" for c in columns)
    stats = dataset.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("N"), F.expr(f"array({nn})").alias("nn"))
    spec = [{"column": c, "i": i} for i, c in enumerate(columns)]
    return with_spec(stats, spec, "column:string,i:int", keep=["period", "N", "nn"]).selectExpr(
        "period", "column", "N AS total_count", "N - nn[i] AS missing", f"{ratio('nn[i]', 'N')} AS complete_pct"
    )


def validity_by_period(dataset: DataFrame, use_case: UseCase, period) -> DataFrame:
    """Per period and rule: rows, rows where the rule is TRUE and FALSE, share."""
    rules = use_case.rules
    if not rules:
        return dataset.sparkSession.createDataFrame(
            [], "period date, column string, validityRule string, total_count bigint, valid_count bigint, failed_count bigint, valid_pct double"
        )
    v = "array(" + ", ".join(f"count_if({r.expression}\n)" for r in rules) + ")"
    f = "array(" + ", ".join(f"count_if(NOT ({r.expression}\n))" for r in rules) + ")"
    stats = dataset.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("N"), F.expr(v).alias("v"), F.expr(f).alias("f")
    )
    spec = [{"column": r.column, "validityRule": r.expression, "i": j} for j, r in enumerate(rules)]
    return with_spec(stats, spec, "column:string,validityRule:string,i:int", keep=["period", "N", "v", "f"]).selectExpr(
        "period", "column", "validityRule", "N AS total_count", "v[i] AS valid_count", "f[i] AS failed_count",
        f"{ratio('v[i]', 'N')} AS valid_pct",
    )
