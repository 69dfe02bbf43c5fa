"""Predefined reports over a directory of market tables.

Each report is a function of ``(spark, data_dir)`` that covers the whole market with default
settings. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the function
holds the equivalent DuckDB query. It serves as a readable specification, and the tests verify the
report against it.
"""
