"""Inputs: config tables, catalog tables, landed CSV files, JDBC tables and workbooks."""
