"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of tables.

Queries that can be expressed in SQL are paired with an equivalent DuckDB reference query.
The tests compare their results.
"""
