"""qualis: data-quality checks and column profiling as Spark DataFrame jobs.

The library measures how complete, unique, distinct and valid the columns of a
dataset are against a small table of rules, lists the values that break each
rule, and profiles tables and landed CSV files. Every operator takes and
returns DataFrames, so Catalyst plans the work and it scales with the cluster.

Packages:

* ``qualis.sources``   - config tables, catalog binding, landed CSV files,
  JDBC and workbook readers.
* ``qualis.functions`` - column expressions shared by the operators.
* ``qualis.operators`` - tallies, metrics, violations, profiles and checks.
* ``qualis.plans``     - end-to-end jobs: the quality run, profiling runs.
* ``qualis.sinks``     - report and profile writers.
* ``qualis.streaming`` - the same measurements kept current over streams.
"""

__version__ = "0.1.0"
