"""Batch reports and jobs, one module per subject area.

A report is called as ``report(spark, source, ...)`` and is read-only. A job is called as
``job(spark, source, target, ...)``: it commits its changes to ``target`` and never modifies ``source``.
Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the corresponding Spark module.
"""
