"""Whole jobs: functions of (spark, data_dir) that read the tables and return a result DataFrame.

Each job module also carries the SQL that states the same result over the raw
tables (as views named after them); the test suite runs it in DuckDB and compares.
"""
