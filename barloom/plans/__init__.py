"""Predefined queries: functions of ``(spark, data_dir)`` that run a job or operator with the project defaults.

``data_dir`` holds the landed tables. Where a result can be expressed in SQL, the matching ``*_sql`` module provides
a straightforward DuckDB reference implementation, and the tests compare the two.
"""
