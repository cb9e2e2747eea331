"""Queries over a directory of job posting tables, each a function of ``(spark, data_dir)``.

Each ``*_sql`` module holds the DuckDB reference SQL for its sibling module. The tests compare the
results of the two.
"""
