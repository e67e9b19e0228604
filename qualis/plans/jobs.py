"""Named jobs over a folder of the domain's Parquet tables.

Each job takes the session and a folder holding ``<table>.parquet`` files:
the data tables (``contacts``, ``claims``, ...) and the two config tables
(``source_configs``, ``field_rules``). The data tables are bound into the
catalog under the database the configs use (``crm``), so the configured SQL
statements, scopes and rules run unchanged. Every job returns a lazy
DataFrame; only config rows and schemas reach the Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import UseCase
from qualis.operators import checks, integrity, metrics, patterns, profile, violations
from qualis.operators.validation import ConfigError, measurable, problems_frame
from qualis.plans import quality
from qualis.session import new_work_dir
from qualis.sources import config, landing
from qualis.sources.catalog import bind_tables, scoped_table, sql_source

DATABASE = "crm"
DATA_TABLES = ("contacts", "claims")
CONFIG_TABLES = ("source_configs", "field_rules")
DOMAIN_TABLES = ("contacts", "claims", "landed_files", "source_configs", "field_rules")


class Domain:
    """The tables of one folder, with the data tables bound into the catalog.

    The config is collected once per instance; validation results are kept
    per use case, so a job that touches several use cases plans each once.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = DATABASE, tables=DATA_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        bind_tables(spark, database, {t: self.path(t) for t in tables})
        self._cases: dict[str, UseCase] | None = None
        self._problems: dict[str, list] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sources(self) -> DataFrame:
        return config.read_source_configs(self.spark, self.path("source_configs"))

    def rules(self) -> DataFrame:
        return config.read_rule_configs(self.spark, self.path("field_rules"))

    def _all(self) -> dict[str, UseCase]:
        if self._cases is None:
            self._cases = config.load_use_cases(self.sources(), self.rules())
        return self._cases

    def use_case(self, name: str) -> UseCase:
        cases = self._all()
        if name not in cases:
            raise ValueError(f"use case {name!r} is not in the sources config")
        return cases[name]

    def use_cases(self) -> list[str]:
        return list(self._all())

    def dataset(self, name: str) -> DataFrame:
        return sql_source(self.spark, self.use_case(name))

    def scoped(self, name: str) -> DataFrame:
        return scoped_table(self.spark, self.use_case(name))

    def problems(self, name: str) -> list:
        if name not in self._problems:
            self._problems[name] = quality.config_problems(self.spark, self.use_case(name))
        return self._problems[name]

    def measurable_cases(self, names=None) -> list[str]:
        """Use cases (all of the config by default) whose columns and rules all
        resolve on their measured dataset. Use cases are analysed from parallel
        driver threads; analysis starts no Spark job."""
        names = list(names or self.use_cases())
        todo = [n for n in names if n not in self._problems]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=min(4, len(todo))) as pool:
                found = list(pool.map(lambda n: quality.config_problems(self.spark, self.use_case(n)), todo))
            self._problems.update(zip(todo, found))
        return [n for n in names if measurable(self.problems(n)) and self.use_case(n).columns]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_case(names, build) -> DataFrame:
    return _union([build(n).select(F.lit(n).alias("use_case"), "*") for n in names])


# --- Config and sources


def source_config(spark: SparkSession, root: str) -> DataFrame:
    """The sources config: statement, table, database and scope per use case."""
    return config.source_config(Domain(spark, root, tables=()).sources())


def rule_config(spark: SparkSession, root: str) -> DataFrame:
    """The rules config with every field as text."""
    return config.rule_config(Domain(spark, root, tables=()).rules())


def checked_columns(spark: SparkSession, root: str) -> DataFrame:
    return config.checked_columns(Domain(spark, root, tables=()).rules())


def uniqueness_columns(spark: SparkSession, root: str) -> DataFrame:
    return config.uniqueness_columns(Domain(spark, root, tables=()).rules())


def active_rules(spark: SparkSession, root: str) -> DataFrame:
    return config.active_rules(Domain(spark, root, tables=()).rules())


def sql_source_rows(spark: SparkSession, root: str, use_case: str = "CLAIMS") -> DataFrame:
    """The measured dataset of a use case."""
    return Domain(spark, root).dataset(use_case)


def scoped_rows(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    """The scoped table of a use case."""
    return Domain(spark, root).scoped(use_case)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the measured dataset of every use case."""
    d = Domain(spark, root)
    return _union(
        [d.dataset(n).agg(F.count(F.lit(1)).alias("total_count")).select(F.lit(n).alias("use_case"), "total_count") for n in d.use_cases()]
    )


# --- Metrics of one use case


def quality_summary(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    """The fifteen-field scorecard of one use case (plus ``failed_count``)."""
    d = Domain(spark, root)
    m = metrics.measure(d.dataset(use_case), d.use_case(use_case))
    return metrics.quality_summary(m).select(*metrics.SUMMARY_COLUMNS)


def derived_counts(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    d = Domain(spark, root)
    return metrics.derived_counts(metrics.measure(d.dataset(use_case), d.use_case(use_case)))


def merge_metrics(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    d = Domain(spark, root)
    return metrics.merge_metrics(metrics.measure(d.dataset(use_case), d.use_case(use_case)))


def validity_described(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    """Each rule's validity ratio with its description."""
    d = Domain(spark, root)
    stats = metrics.validity(d.dataset(use_case), d.use_case(use_case))
    return stats.select("column", "validityRule", "validityRuleDescription", "valid_pct")


def value_frequencies(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    d = Domain(spark, root)
    return metrics.value_frequencies(d.dataset(use_case), d.use_case(use_case).columns)


def value_patterns(spark: SparkSession, root: str, use_cases=("CONTACT", "CLAIMS")) -> DataFrame:
    """Formats that the values of each configured text column take."""
    d = Domain(spark, root)
    return _per_case(use_cases, lambda n: patterns.value_patterns(d.dataset(n), d.use_case(n).columns))


def quality_summary_by_source(spark: SparkSession, root: str, use_case: str = "CONTACT", by: str = "source_system") -> DataFrame:
    """Scorecard counts computed separately for each value of ``by``."""
    d = Domain(spark, root)
    m = metrics.measure(d.dataset(use_case), d.use_case(use_case), by=[F.col(by)])
    return (
        metrics.quality_summary(m)
        .withColumnRenamed(m.by[0], by)
        .select(by, "column", "validityRule", "total_count", "missing", "distinct", "unique", "valid_count", "failed_count")
    )


# Expected-result SQL (DuckDB dialect) for completeness_by_month over all of contacts:
# every column as text, unpivoted with NULLs kept, restricted to the columns
# the CONTACT rules configure.
COMPLETENESS_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS "month", COLUMNS(*)::VARCHAR FROM contacts
), cells AS (
  SELECT * FROM m UNPIVOT INCLUDE NULLS (val FOR "column" IN (COLUMNS(* EXCLUDE ("month"))))
), configured AS (
  SELECT DISTINCT "columnName" AS "column" FROM field_rules WHERE use_case = 'CONTACT' AND "columnName" IS NOT NULL
)
SELECT "month", "column", count(*) AS total_count, count(*) FILTER (WHERE val IS NULL) AS missing,
       (count(*) - count(*) FILTER (WHERE val IS NULL)) / count(*) AS complete_pct
FROM cells JOIN configured USING ("column")
GROUP BY "month", "column"
"""


def completeness_by_month(spark: SparkSession, root: str, use_case: str = "CONTACT", at: str = "extracted_at") -> DataFrame:
    d = Domain(spark, root)
    month = F.trunc(F.col(at), "month").cast("date")
    out = metrics.completeness_by_period(d.dataset(use_case), d.use_case(use_case).columns, month)
    return out.select(F.col("period").alias("month"), "column", "total_count", "missing", "complete_pct")


def rule_failure_trend(spark: SparkSession, root: str, use_case: str = "CONTACT", at: str = "extracted_at") -> DataFrame:
    """Per extract month and rule of the use case: rows, valid and failed counts, share."""
    d = Domain(spark, root)
    month = F.trunc(F.col(at), "month").cast("date")
    out = metrics.validity_by_period(d.dataset(use_case), d.use_case(use_case), month)
    return out.withColumnRenamed("period", "month")


def arrival_lag(spark: SparkSession, root: str, table: str = "contacts") -> DataFrame:
    """Per extract month: how long after their last update contact rows arrive."""
    return integrity.arrival_lag(Domain(spark, root, tables=()).table(table), "updated_at", "extracted_at")


# --- Metrics over every measurable use case


def completeness(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(d.measurable_cases(), lambda n: metrics.completeness(d.dataset(n), d.use_case(n)))


def uniqueness(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(d.measurable_cases(), lambda n: metrics.uniqueness(d.dataset(n), d.use_case(n)))


def distinctness(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(d.measurable_cases(), lambda n: metrics.distinctness(d.dataset(n), d.use_case(n)))


def validity(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(
        d.measurable_cases(), lambda n: metrics.validity(d.dataset(n), d.use_case(n)).drop("validityRuleDescription")
    )


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(d.measurable_cases(), lambda n: metrics.duplicate_values(d.dataset(n), d.use_case(n)))


def check_verdicts(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    return _union(
        [checks.check_verdicts(metrics.measure(d.dataset(n), d.use_case(n))) for n in d.measurable_cases()]
    )


def check_rollup(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_rollup(check_verdicts(spark, root))


# --- Violations


def invalid_values(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    d = Domain(spark, root)
    return violations.invalid_values(d.scoped(use_case), d.use_case(use_case)).select(*violations.INVALID_COLUMNS)


def top_invalid_values(spark: SparkSession, root: str, use_case: str = "CONTACT", k: int = 50) -> DataFrame:
    d = Domain(spark, root)
    inv = violations.invalid_values(d.scoped(use_case), d.use_case(use_case))
    return violations.top_values(inv, k).select(*violations.INVALID_COLUMNS)


def invalid_values_described(spark: SparkSession, root: str, use_case: str = "CONTACT") -> DataFrame:
    d = Domain(spark, root)
    uc = d.use_case(use_case)
    return violations.described(violations.invalid_values(d.scoped(use_case), uc), uc)


def stack_violations(spark: SparkSession, root: str, use_cases=("CONTACT", "CONTACT_WEB", "CLAIMS")) -> DataFrame:
    d = Domain(spark, root)
    return _per_case(
        list(use_cases),
        lambda n: violations.invalid_values(d.scoped(n), d.use_case(n)).select(*violations.INVALID_COLUMNS),
    )


def violating_rows(spark: SparkSession, root: str, use_case: str = "CONTACT", rule: str = "balance >= 0") -> DataFrame:
    d = Domain(spark, root)
    return violations.violating_rows(d.scoped(use_case), rule)


def violating_records(
    spark: SparkSession, root: str, use_case: str = "CONTACT", keep=("contact_id", "extracted_at", "updated_at", "email")
) -> DataFrame:
    d = Domain(spark, root)
    return violations.violating_records(d.scoped(use_case), d.use_case(use_case), list(keep))


def quarantine_split(spark: SparkSession, root: str, use_case: str = "CONTACT", out: str | None = None) -> DataFrame:
    """Writes clean and quarantined rows to ``out`` and returns rows written per outcome."""
    d = Domain(spark, root)
    out = out or new_work_dir(spark, "quarantine")
    clean, bad = violations.quarantine_split(d.scoped(use_case), d.use_case(use_case))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantined")
    return _union(
        [
            spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("outcome"), "rows")
            for name in ("clean", "quarantined")
        ]
    )


# --- Validation and runs


def config_validation(spark: SparkSession, root: str) -> DataFrame:
    d = Domain(spark, root)
    problems = [p for n in d.use_cases() for p in d.problems(n)]
    return problems_frame(spark, problems)


def quality_run(
    spark: SparkSession, root: str, base: str | None = None, use_case: str = "CONTACT", stamp: str | None = None
) -> DataFrame:
    """Runs the whole quality job and returns the scorecard it wrote."""
    d = Domain(spark, root)
    base = base or new_work_dir(spark, "runs")
    return quality.quality_run(spark, d.use_case(use_case), base, stamp).summary


def run_report_sink(
    spark: SparkSession, root: str, base: str | None = None, use_case: str = "CONTACT", stamp: str = "20240101_000000000"
) -> DataFrame:
    """Writes the three reports into a stamped folder; returns records written per report."""
    d = Domain(spark, root)
    base = base or new_work_dir(spark, "runs")
    counts = quality.quality_run(spark, d.use_case(use_case), base, stamp).row_counts()
    return spark.createDataFrame([(name, counts[name]) for name in quality.REPORTS], "report string, rows bigint")


def use_case_batch_run(
    spark: SparkSession, root: str, base: str | None = None, stamp: str | None = None, parallel: int = 4
) -> DataFrame:
    """Runs the quality job for every use case; a rejected one does not stop the
    others. Independent runs are submitted from ``parallel`` driver threads, so
    their Spark jobs share the cluster instead of queueing one after another."""
    d = Domain(spark, root)
    base = base or new_work_dir(spark, "runs")
    stamp = stamp or quality.run_stamp()
    names = d.use_cases()
    cases = {n: d.use_case(n) for n in names}

    def run(name: str):
        try:
            res = quality.quality_run(spark, cases[name], base, stamp)
        except ConfigError:
            return (name, "rejected", None, None, None)
        c = res.row_counts()
        return (name, "written", c["summary"], c["invalid_records"], c["invalid_records_top"])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run, names))
    return spark.createDataFrame(
        rows, "use_case string, status string, summary_rows bigint, invalid_rows bigint, top_rows bigint"
    )


# --- Profiles of tables


def _profile_union(d: Domain, tables, build) -> DataFrame:
    return _union([build(d.table(t), t) for t in tables])


def column_profile(spark: SparkSession, root: str, tables=DATA_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.column_profile)


def null_count(spark: SparkSession, root: str, tables=DATA_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.null_counts)


def distinct_count(spark: SparkSession, root: str, tables=DATA_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.distinct_counts)


def numeric_range(spark: SparkSession, root: str, tables=DATA_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.numeric_ranges)


def approx_distinct_profile(spark: SparkSession, root: str, tables=DATA_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.approx_distinct)


def catalog_profile(spark: SparkSession, root: str, tables=DOMAIN_TABLES) -> DataFrame:
    d = Domain(spark, root, tables=())
    return _profile_union(d, tables, profile.column_profile)


def column_profile_by_group(spark: SparkSession, root: str, table: str = "contacts", by: str = "source_system") -> DataFrame:
    d = Domain(spark, root, tables=())
    p = profile.column_profile(d.table(table), by=[F.col(by)])
    return p.select(
        F.col("b0").alias(by), "column", "null_count", "distinct_count", "data_type", "min", "max"
    )


# --- Landed CSV files


def landed_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Header of every landed file, column by column (from the landed-lines table)."""
    return landing.landed_schemas(Domain(spark, root, tables=()).table("landed_files"))


def header_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct headers of the landed files with their file and record counts."""
    return landing.header_groups(Domain(spark, root, tables=()).table("landed_files"))


# --- Integrity


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose contact is missing (NULL key) or unknown to contacts."""
    d = Domain(spark, root, tables=())
    return integrity.orphans(d.table("claims"), d.table("contacts"), "contact_id", keep=["claim_id"])


def key_conflicts(spark: SparkSession, root: str, table: str = "contacts", key: str = "contact_id") -> DataFrame:
    """Per column of contacts: contact ids whose versions disagree."""
    return integrity.key_conflicts(Domain(spark, root, tables=()).table(table), key)


def repeated_rows(spark: SparkSession, root: str, tables=DOMAIN_TABLES) -> DataFrame:
    """Exact whole-row repeats in every table of the domain."""
    d = Domain(spark, root, tables=())
    return _union([integrity.repeated_rows(d.table(t), t) for t in tables])
