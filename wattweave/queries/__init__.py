"""Predefined queries over a directory of Parquet tables, each a function of `(spark, data_dir)`.

Queries that can be expressed in SQL have an equivalent DuckDB statement next to the function, and the tests
compare the two results. Queries that write data use a temporary warehouse.
"""
