"""Command line: ``python -m qualis <command> ...`` (run with spark-submit on a cluster).

Commands:

* ``quality-run BASE USE_CASE`` - reads ``BASE/USE_CASE/Config/sources.csv``
  (comma-separated) and ``BASE/USE_CASE/Config/fields_rules.csv``
  (semicolon-separated), validates them, measures the use case and writes
  ``summary``, ``invalid_records`` and ``invalid_records_top`` under
  ``BASE/USE_CASE/Executions/<yyyyMMdd_HHmmssSSS>``. ``--table NAME=PATH``
  (repeatable, with ``--database``) binds Parquet tables the statements name.
* ``profile-landing PATH`` - profiles every CSV file of a folder or glob on
  its own; ``--out`` writes one partition per source, ``--jdbc-url`` /
  ``--jdbc-table`` append the rows to a database table.
* ``profile SOURCE_TYPE SOURCE TARGET_TYPE TARGET`` - profiles a folder of CSV
  files (``csv``), a folder of workbooks (``excel``) or a database table
  (``sql``: a JDBC URL and ``--table``), and writes a report section per source
  (``excel``: a folder) or appends rows to a database table (``sql``: a JDBC URL
  and ``--target-table``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from qualis.plans import any_source, landing, quality
from qualis.sources import config
from qualis.sources.catalog import bind_tables


def _quality_run(spark: SparkSession, args) -> None:
    folder = f"{args.base.rstrip('/')}/{args.use_case}/Config"
    sources = config.read_sources_csv(spark, f"{folder}/sources.csv", args.use_case)
    rules = config.read_rules_csv(spark, f"{folder}/fields_rules.csv", args.use_case)
    tables = dict(t.split("=", 1) for t in args.table)
    if tables:
        bind_tables(spark, args.database, tables)
    use_case = config.load_use_case(sources, rules, args.use_case)
    result = quality.quality_run(spark, use_case, args.base, args.stamp)
    print(f"quality reports written under {result.folder}")


def _profile_landing(spark: SparkSession, args) -> None:
    props = {"driver": args.jdbc_driver} if args.jdbc_driver else None
    prof = landing.profile_landing(spark, args.path, out=args.out, jdbc_url=args.jdbc_url, jdbc_table=args.jdbc_table, jdbc_properties=props)
    print(f"profiled {prof.select('source_name').distinct().count()} sources")


def _profile(spark: SparkSession, args) -> None:
    props = {"driver": args.driver} if args.driver else None
    prof = any_source.profile_source(
        spark, args.source_type, args.source, args.target_type, args.target, table=args.table, target_table=args.target_table,
        properties=props, target_properties=props, partition_column=args.partition_column,
    )
    print(f"profiled {prof.select('source_name').distinct().count()} sources")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="qualis")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("quality-run", help="validate, measure and write the three quality reports")
    run.add_argument("base")
    run.add_argument("use_case")
    run.add_argument("--stamp", default=None)
    run.add_argument("--database", default="crm")
    run.add_argument("--table", action="append", default=[], help="NAME=PATH of a Parquet table to bind")
    prof = sub.add_parser("profile-landing", help="profile every CSV file of a folder or glob")
    prof.add_argument("path")
    prof.add_argument("--out", default=None)
    prof.add_argument("--jdbc-url", default=None)
    prof.add_argument("--jdbc-table", default=None)
    prof.add_argument("--jdbc-driver", default=None)
    some = sub.add_parser("profile", help="profile CSV files, workbooks or a database table")
    some.add_argument("source_type", choices=any_source.SOURCE_TYPES)
    some.add_argument("source", help="folder of files, or JDBC URL")
    some.add_argument("target_type", choices=any_source.TARGET_TYPES)
    some.add_argument("target", help="folder of the report, or JDBC URL")
    some.add_argument("--table", default=None)
    some.add_argument("--partition-column", default=None)
    some.add_argument("--target-table", default="PROFILES")
    some.add_argument("--driver", default=None, help="JDBC driver class")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"qualis {args.command}").getOrCreate()
    {"quality-run": _quality_run, "profile-landing": _profile_landing, "profile": _profile}[args.command](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
