"""Runnable jobs over a folder of the project's Parquet tables.

Each job function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame.  Jobs that also have a plain SQL
statement of their result carry it as a module-level ``*_SQL`` constant,
written for DuckDB over the same tables registered as views under their
names; the test suite compares the two.
"""
