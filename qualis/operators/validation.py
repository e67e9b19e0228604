"""Config validation: names every rule-config row that cannot be measured.

Checks run against the analysed plans of the measured dataset and the scoped
table, so they cost no Spark job and no data is read. Reasons:

* ``no_column``      - the column name is NULL or blank;
* ``unknown_column`` - no column of the dataset has that name, ignoring case;
* ``bad_rule``       - a non-blank rule does not analyse on the dataset as a
  row-level boolean (unknown name, syntax error, non-boolean, aggregate);
* ``bad_scope``      - the rule analyses on the dataset but not on the scoped
  table, or its column is absent from that table.
"""

from __future__ import annotations

import contextlib
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.rules import UseCase

PROBLEM_SCHEMA = "use_case string, id string, columnName string, validityRule string, reason string"
METRIC_REASONS = ("unknown_column", "bad_rule")


@dataclass(frozen=True)
class Problem:
    use_case: str
    id: str | None
    column_name: str | None
    validity_rule: str | None
    reason: str


class ConfigError(ValueError):
    """Raised when a use case's config has rows that cannot be measured."""

    def __init__(self, problems: list[Problem]):
        self.problems = problems
        lines = [f"{p.use_case} id={p.id} column={p.column_name!r} rule={p.validity_rule!r}: {p.reason}" for p in problems] or ["no column is configured"]
        super().__init__("config rows cannot be measured:\n" + "\n".join(lines))


# PySpark logs every analysis error it raises; validation expects them.
_QUIET_LOGGERS = ("SQLQueryContextLogger", "DataFrameQueryContextLogger")


_quiet_lock = threading.Lock()
_quiet_state = {"depth": 0, "levels": []}


@contextlib.contextmanager
def _expected_errors():
    """Silences the two loggers while checks run; safe across driver threads
    (the first to enter silences them, the last to leave restores them)."""
    loggers = [PySparkLogger.getLogger(n) for n in _QUIET_LOGGERS]
    with _quiet_lock:
        if _quiet_state["depth"] == 0:
            _quiet_state["levels"] = [lg.level for lg in loggers]
            for lg in loggers:
                lg.setLevel(logging.CRITICAL + 1)
        _quiet_state["depth"] += 1
    try:
        yield
    finally:
        with _quiet_lock:
            _quiet_state["depth"] -= 1
            if _quiet_state["depth"] == 0:
                for lg, level in zip(loggers, _quiet_state["levels"]):
                    lg.setLevel(level)


def evaluates_as_predicate(df: DataFrame, expression: str) -> bool:
    """TRUE if ``expression`` analyses on ``df`` as a row-level boolean."""
    with _expected_errors():
        try:
            e = F.expr(expression)
            kind = df.select(e).schema.fields[0].dataType
            if not isinstance(kind, T.BooleanType):
                return False
            df.where(e).schema
            return True
        except PySparkException:
            return False


def all_predicates(df: DataFrame, expressions: list[str]) -> bool:
    """TRUE if every expression analyses on ``df`` as a row-level boolean,
    checked with one select and one filter over all of them."""
    if not expressions:
        return True
    with _expected_errors():
        try:
            kinds = df.select(*[F.expr(e) for e in expressions]).schema.fields
            if not all(isinstance(k.dataType, T.BooleanType) for k in kinds):
                return False
            df.where(F.expr(" AND ".join(f"coalesce(({e}\n), true)" for e in expressions))).schema
            return True
        except PySparkException:
            return False


class _Checker:
    """Answers "does this rule analyse on this frame?", one combined check first."""

    def __init__(self, df: DataFrame | None, expressions: list[str]):
        self.df = df
        self.all_ok = df is not None and all_predicates(df, expressions)
        self.cache: dict[str, bool] = {}

    def __call__(self, expression: str) -> bool:
        if self.df is None:
            return False
        if self.all_ok:
            return True
        if expression not in self.cache:
            self.cache[expression] = evaluates_as_predicate(self.df, expression)
        return self.cache[expression]


def analysed(build: Callable[[], DataFrame]) -> DataFrame | None:
    """The DataFrame that ``build`` returns, or None if its query doesn't analyse."""
    with _expected_errors():
        try:
            df = build()
            df.schema
            return df
        except PySparkException:
            return None


def validate(spark: SparkSession, use_case: UseCase, dataset: DataFrame | None, table: DataFrame | None) -> list[Problem]:
    """All problems of the use case's rule rows; identical rows are reported once.

    ``dataset`` is the measured dataset; ``None`` means that its statement is
    broken, so that no column or rule can be resolved. ``table`` is the scoped table; ``None`` means it cannot be built (for example
    a broken scope predicate), which makes every rule a ``bad_scope``.
    """
    m_cols = {c.lower() for c in dataset.columns} if dataset is not None else set()
    s_cols = {c.lower() for c in table.columns} if table is not None else set()
    texts = list(dict.fromkeys(r.validity_rule for r in use_case.rows if r.has_rule))
    on_dataset = _Checker(dataset, texts)
    on_table = _Checker(table, texts)
    seen: set[tuple] = set()
    problems: list[Problem] = []
    for r in use_case.rows:
        key = (r.id, r.column_name, r.validity_rule)
        if key in seen:
            continue
        seen.add(key)

        def add(reason: str) -> None:
            problems.append(Problem(use_case.name, r.id, r.column_name, r.validity_rule, reason))

        named = r.column_name is not None and r.column_name.strip(" ") != ""
        if not named:
            add("no_column")
        elif r.column_name.lower() not in m_cols:
            add("unknown_column")
        if r.has_rule:
            if not on_dataset(r.validity_rule):
                add("bad_rule")
            elif not on_table(r.validity_rule) or (named and r.column_name.lower() not in s_cols):
                add("bad_scope")
    return problems


def problems_frame(spark: SparkSession, problems: list[Problem]) -> DataFrame:
    return spark.createDataFrame(
        [(p.use_case, p.id, p.column_name, p.validity_rule, p.reason) for p in problems], PROBLEM_SCHEMA
    )


def measurable(problems: list[Problem]) -> bool:
    """TRUE if the metrics can be computed: every named column and rule resolves."""
    return not any(p.reason in METRIC_REASONS for p in problems)
