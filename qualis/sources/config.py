"""Readers for the two config inputs of a quality run.

The sources config names, per use case, the SQL statement that yields the
measured dataset and the catalog table (with a scope predicate) scanned for
invalid values. The rules config lists the columns to measure and the rules
they must satisfy. Both are read with every field as text: a flag such as
``'1 '`` keeps its padding and an id is never turned into a number.

Config tables may be Parquet tables holding several use cases (a ``use_case``
column) or the per-use-case CSV files of the classic layout (comma-separated
sources, semicolon-separated rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import RuleRow, UseCase

SOURCE_FIELDS = ("sql_statement", "table_name", "database_name", "where_clause")
RULE_FIELDS = ("id", "columnName", "checkUniqueness", "validityRule", "validityRuleDescription")
ORDER = "_config_order"


def _order(path, block, position):
    """File order of a config row: file, split start, position in the split."""
    return F.struct(
        path.cast("string").alias("path"), block.cast("long").alias("block"), position.cast("long").alias("pos")
    )


SOURCE_SCHEMA = "use_case string, " + ", ".join(f"{f} string" for f in SOURCE_FIELDS)
RULE_SCHEMA = "use_case string, " + ", ".join(f"{f} string" for f in RULE_FIELDS)


def read_source_configs(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet sources config with a ``use_case`` column, in file order."""
    df = spark.read.schema(SOURCE_SCHEMA).parquet(path)
    order = _order(F.col("_metadata.file_path"), F.lit(0), F.col("_metadata.row_index"))
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in ("use_case", *SOURCE_FIELDS)], order.alias(ORDER)
    )


def read_rule_configs(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet rules config with a ``use_case`` column, every field as text."""
    df = spark.read.schema(RULE_SCHEMA).parquet(path)
    order = _order(F.col("_metadata.file_path"), F.lit(0), F.col("_metadata.row_index"))
    return df.select(*[F.col(c).cast("string").alias(c) for c in ("use_case", *RULE_FIELDS)], order.alias(ORDER))


def _read_csv(spark: SparkSession, path: str, sep: str, use_case: str, fields) -> DataFrame:
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    header = {c.lower() for c in df.columns}
    if missing := [f for f in fields if f.lower() not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    order = _order(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return df.select(
        F.lit(use_case).alias("use_case"),
        *[F.col(f).cast("string").alias(f) for f in fields],
        order.alias(ORDER),
    )


def read_sources_csv(spark: SparkSession, path: str, use_case: str) -> DataFrame:
    """A comma-separated sources file with a header, labelled with its use case."""
    return _read_csv(spark, path, ",", use_case, SOURCE_FIELDS)


def read_rules_csv(spark: SparkSession, path: str, use_case: str) -> DataFrame:
    """A semicolon-separated rules file with a header, labelled with its use case."""
    return _read_csv(spark, path, ";", use_case, RULE_FIELDS)


def _ordered(df: DataFrame) -> DataFrame:
    if ORDER in df.columns:
        return df
    return df.withColumn(ORDER, _order(F.lit(""), F.lit(0), F.monotonically_increasing_id()))


def source_config(sources: DataFrame) -> DataFrame:
    """One row per use case: its first config row in file order.

    A NULL or blank (spaces only) ``where_clause`` becomes NULL, meaning all
    rows. An empty config is an error, not an empty result.
    """
    if sources.isEmpty():
        raise ValueError("the sources config has no rows")
    first = (
        _ordered(sources)
        .groupBy("use_case")
        .agg(F.min_by(F.struct(*SOURCE_FIELDS), F.col(ORDER)).alias("c"))
        .select("use_case", "c.*")
    )
    where = F.when(F.trim(F.col("where_clause")) != "", F.col("where_clause"))
    return first.select("use_case", "sql_statement", "table_name", "database_name", where.alias("where_clause"))


def rule_config(rules: DataFrame) -> DataFrame:
    """Every rules-config row with its six fields as stored text."""
    return rules.select(*[F.col(c).cast("string").alias(c) for c in ("use_case", *RULE_FIELDS)])


def checked_columns(rules: DataFrame) -> DataFrame:
    """Columns each use case measures for completeness and distinctness."""
    return rules.where(F.col("columnName").isNotNull()).select("use_case", "columnName").distinct()


def uniqueness_columns(rules: DataFrame) -> DataFrame:
    """Columns each use case measures for uniqueness: flag ``1`` after trimming spaces."""
    return checked_columns(rules.where(F.trim(F.col("checkUniqueness")) == "1"))


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules-config rows whose rule is neither NULL nor blank; repeats are kept."""
    return rule_config(rules.where(F.trim(F.col("validityRule")) != ""))


def load_use_cases(sources: DataFrame, rules: DataFrame) -> dict[str, UseCase]:
    """Collects the whole config once (it is small by nature) and resolves
    every use case: its first sources row in file order and its rule rows."""
    slots = [f"f{i}" for i in range(len(RULE_FIELDS))]

    def tagged(df, kind, fields):
        values = [F.col(f) for f in fields] + [F.lit(None).cast("string")] * (len(slots) - len(fields))
        return _ordered(df).select(
            F.lit(kind).alias("_kind"), "use_case", *[v.alias(n) for v, n in zip(values, slots)], F.col(ORDER).alias("_order")
        )

    both = tagged(sources, "source", SOURCE_FIELDS).unionByName(tagged(rules, "rule", RULE_FIELDS))
    collected = both.collect()
    src = [r for r in collected if r["_kind"] == "source"]
    if not src:
        raise ValueError("the sources config has no rows")
    first: dict[str, dict] = {}
    for row in sorted(src, key=lambda r: tuple(r["_order"])):
        first.setdefault(row["use_case"], dict(zip(SOURCE_FIELDS, [row[n] for n in slots])))
    by_case: dict[str, list[RuleRow]] = {}
    for row in sorted((r for r in collected if r["_kind"] == "rule"), key=lambda r: tuple(r["_order"])):
        by_case.setdefault(row["use_case"], []).append(RuleRow(*[row[n] for n in slots]))
    out = {}
    for name, s in first.items():
        where = s["where_clause"]
        out[name] = UseCase(
            name=name,
            sql_statement=s["sql_statement"],
            table_name=s["table_name"],
            database_name=s["database_name"],
            where_clause=None if where is None or where.strip(" ") == "" else where,
            rows=tuple(by_case.get(name, [])),
        )
    return out


def load_use_case(sources: DataFrame, rules: DataFrame, name: str) -> UseCase:
    """The resolved config of one use case."""
    cases = load_use_cases(sources, rules)
    if name not in cases:
        raise ValueError(f"use case {name!r} is not in the sources config")
    return cases[name]


# Expected-result SQL (DuckDB dialect) for the config readers, used as a test of them.
SOURCE_CONFIG_SQL = """
SELECT use_case, sql_statement, table_name, database_name,
       CASE WHEN trim(where_clause, ' ') = '' THEN NULL ELSE where_clause END AS where_clause
FROM source_configs
"""

RULE_CONFIG_SQL = """
SELECT use_case, id, "columnName", "checkUniqueness", "validityRule", "validityRuleDescription"
FROM field_rules
"""

CHECKED_COLUMNS_SQL = """
SELECT DISTINCT use_case, "columnName" FROM field_rules WHERE "columnName" IS NOT NULL
"""

UNIQUENESS_COLUMNS_SQL = """
SELECT DISTINCT use_case, "columnName" FROM field_rules
WHERE "columnName" IS NOT NULL AND trim("checkUniqueness", ' ') = '1'
"""

ACTIVE_RULES_SQL = """
SELECT use_case, id, "columnName", "checkUniqueness", "validityRule", "validityRuleDescription"
FROM field_rules WHERE trim("validityRule", ' ') <> ''
"""
