"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is the source data directory. Intermediate tables
are written to a scratch directory that exists for the lifetime of the application; call the underlying
job directly to retain them.

Each ``*_sql`` module provides DuckDB SQL reference implementations of its companion module's queries for the tests.
"""
