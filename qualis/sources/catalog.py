"""Catalog binding and the two datasets of a use case.

Rule statements refer to tables by catalog name (``crm.contacts``). Binding
registers Parquet tables as external tables of a database in the session
catalog, so the statements run unchanged and Catalyst still prunes columns and
pushes filters into the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import UseCase


_bound: dict[tuple, tuple[str, str]] = {}


def bind_tables(spark: SparkSession, database: str, tables: Mapping[str, str], fmt: str = "parquet") -> None:
    """Registers each ``name -> path`` as the external table ``database.name``.

    An existing external table of that name is replaced, or refreshed if it has
    the same path, so that files added since are read. Its files are never
    touched. A managed table or view of that name raises an error.
    """
    if not tables:
        return
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in tables.items():
        key = (spark.sparkContext.applicationId, database, name)
        if spark.catalog.tableExists(f"{database}.{name}"):
            if (kind := spark.catalog.getTable(f"{database}.{name}").tableType) != "EXTERNAL":
                raise ValueError(f"{database}.{name} exists and is no external table but {kind}")
            if _bound.get(key) == (path, fmt):
                spark.catalog.refreshTable(f"{database}.{name}")
                continue
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)
        _bound[key] = (path, fmt)


def sql_source(spark: SparkSession, use_case: UseCase) -> DataFrame:
    """The measured dataset: the rows of the use case's SQL statement."""
    return spark.sql(use_case.sql_statement)


def scoped_table(spark: SparkSession, use_case: UseCase) -> DataFrame:
    """The configured table under the use case's scope predicate.

    Rows where the predicate is NULL or FALSE are dropped; no predicate keeps
    all rows. The predicate is a filter, so it reaches the Parquet scan.
    """
    df = spark.table(use_case.table)
    if use_case.scope is None:
        return df
    return df.where(F.expr(use_case.scope))
