"""Predefined jobs and reports for the voucher warehouse.

Each takes a Spark session and the directory containing the input tables. Jobs write their output to a new directory
under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with equivalent DuckDB queries.
"""
