"""Batch jobs. Each takes a SparkSession and the input table directory and returns its result.

Each module has a companion ``<module>_sql`` with the equivalent plain SQL (DuckDB dialect).
"""
