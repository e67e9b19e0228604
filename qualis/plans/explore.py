"""Jobs that learn about tables nobody has described yet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.operators import drafting, outliers, references
from qualis.plans.jobs import DATABASE, Domain
from qualis.session import checkpointed, new_work_dir
from qualis.sinks.reports import write_csv
from qualis.sources.config import RULE_FIELDS, SOURCE_FIELDS

KEYED_TABLES = ("contacts", "claims", "customer", "supplier", "part", "orders", "lineitem", "events", "nation", "region")
DRAFTED_TABLES = KEYED_TABLES[:8]
AMOUNTS = {"contacts": ("balance", "credit_limit"), "claims": ("amount_claimed", "amount_paid")}


def foreign_key_candidates(spark: SparkSession, root: str, tables: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """Pairs of columns that look like a reference to another table, and how many values break it."""
    d = Domain(spark, root, tables=())
    return references.reference_candidates({t: d.table(t) for t in tables})


def numeric_outliers(spark: SparkSession, root: str, columns: Mapping[str, Sequence[str]] = AMOUNTS, out: str | None = None) -> DataFrame:
    """Usual range of each amount column and how many values lie far outside it.
    The rows with such values are written, per table, below ``out``."""
    d, out = Domain(spark, root, tables=()), out or new_work_dir(spark, "outliers")
    frames = {t: d.table(t) for t in columns}
    found = checkpointed(outliers.numeric_outliers(frames, columns))
    fences = {(r["table_name"], r["column"]): (r["low_fence"], r["high_fence"]) for r in found.collect()}  # one row per column
    for table, names in columns.items():
        usual = {c: fences[table, c] for c in names if fences[table, c][0] is not None}
        if usual:
            outliers.outlying_rows(frames[table], usual).write.parquet(f"{out}/{table}")
    return found


def draft_rules(spark: SparkSession, root: str, tables: Sequence[str] = DRAFTED_TABLES, base: str | None = None, database: str = DATABASE) -> DataFrame:
    """Drafts a config for each table from its data and writes it where the
    quality job looks for it: ``<base>/<table>/Config/sources.csv`` and
    ``fields_rules.csv``. Returns the drafted rules."""
    d, base = Domain(spark, root, tables=()), base or new_work_dir(spark, "drafts")
    with ThreadPoolExecutor(max_workers=4) as pool:  # the tables' jobs share the cluster
        drafted = list(pool.map(lambda table: drafting.draft_rules(d.table(table)), tables))
    rows = []
    for table, drafts in zip(tables, drafted, strict=True):
        rows += [(table, r.column, r.kind, str(int(r.unique)), r.rule) for r in drafts]
        config = [(r.id, r.column_name, r.check_uniqueness, r.validity_rule, r.description) for r in drafting.rule_rows(drafts)]
        fields = spark.createDataFrame(config, ", ".join(f"{f} string" for f in RULE_FIELDS))
        write_csv(fields, f"{base}/{table}/Config/fields_rules.csv", single_file=True, sep=";")
        source = [(f"SELECT * FROM {database}.{table}", table, database, "")]
        write_csv(spark.createDataFrame(source, ", ".join(f"{f} string" for f in SOURCE_FIELDS)), f"{base}/{table}/Config/sources.csv", single_file=True)
    return spark.createDataFrame(rows, drafting.DRAFT_SCHEMA)
