"""Batch jobs and analyses.

Each module defines DataFrame transformations, followed by jobs that take ``(spark, data_dir)``
and apply them to the input tables in that directory. The matching ``*_sql`` module provides a
reference implementation in plain DuckDB SQL, which the tests compare the jobs against.
"""
