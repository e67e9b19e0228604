"""The quality job: config in, a scorecard and invalid-value reports out.

Metrics are measured on the use case's SQL statement (the measured dataset);
invalid values come from its catalog table under the scope predicate (the
scoped table). The two populations may differ by design, as the config
states them separately.

A run validates the config first and writes nothing if any row cannot be
measured. The full invalid-value list is computed once and checkpointed to
the shared folder, so the full and the top-k report read it without scanning
the table again, and a lost executor does not force a recomputation.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from qualis.functions.rules import UseCase
from qualis.operators import metrics, violations
from qualis.operators.validation import ConfigError, Problem, analysed, validate
from qualis.session import checkpointed, shared_dir
from qualis.sinks.reports import write_csv
from qualis.sources.catalog import scoped_table, sql_source

REPORTS = ("summary", "invalid_records", "invalid_records_top")


def run_stamp(now: datetime.datetime | None = None) -> str:
    """A run folder name: local time as yyyyMMdd_HHmmssSSS."""
    now = now or datetime.datetime.now()
    return now.strftime("%Y%m%d_%H%M%S") + f"{now.microsecond // 1000:03d}"


def config_problems(spark: SparkSession, use_case: UseCase) -> list[Problem]:
    """Validates the use case against its measured dataset and scoped table."""
    dataset, table = (analysed(lambda: build(spark, use_case)) for build in (sql_source, scoped_table))
    return validate(spark, use_case, dataset, table)


@dataclass
class QualityReports:
    summary: DataFrame
    invalid: DataFrame
    top: DataFrame


def quality_reports(spark: SparkSession, use_case: UseCase, k: int = 50) -> QualityReports:
    """The three lazy reports of a use case (no validation, nothing written)."""
    measured = metrics.measure(sql_source(spark, use_case), use_case)
    summary = metrics.quality_summary(measured).select(*metrics.SUMMARY_COLUMNS)
    invalid = violations.invalid_values(scoped_table(spark, use_case), use_case)
    return QualityReports(summary, invalid, violations.top_values(invalid, k))


def run_folder(base: str, use_case: str, stamp: str) -> str:
    return f"{base.rstrip('/')}/{use_case}/Executions/{stamp}"


@dataclass
class RunResult:
    folder: str
    summary: DataFrame
    invalid: DataFrame
    top: DataFrame

    def row_counts(self) -> dict[str, int]:
        return {
            "summary": self.summary.count(),
            "invalid_records": self.invalid.count(),
            "invalid_records_top": self.top.count(),
        }


def quality_run(
    spark: SparkSession, use_case: UseCase, base: str, stamp: str | None = None, k: int = 50
) -> RunResult:
    """Validates, measures and writes ``summary``, ``invalid_records`` and
    ``invalid_records_top`` under ``<base>/<use case>/Executions/<stamp>``.

    Raises ``ConfigError`` naming the bad rows, before anything is written.
    """
    problems = config_problems(spark, use_case)
    if problems or not use_case.columns:
        raise ConfigError(problems)
    stamp = stamp or run_stamp()
    shared_dir(spark)
    folder = run_folder(base, use_case.name, stamp)
    reports = quality_reports(spark, use_case, k)
    summary = checkpointed(reports.summary)
    counted = checkpointed(reports.invalid)
    full = violations.described(counted, use_case)
    top = violations.described(violations.top_values(counted, k), use_case)
    write_csv(summary, f"{folder}/summary", single_file=True)
    write_csv(full, f"{folder}/invalid_records")
    write_csv(top, f"{folder}/invalid_records_top", single_file=True)
    return RunResult(folder, summary, full, top)
