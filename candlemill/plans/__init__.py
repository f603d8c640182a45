"""Predefined queries over a data directory.

Each query takes a SparkSession and a directory of input tables named ``<name>.parquet``, and returns a DataFrame. The
directory is never modified. Queries that write use a new scratch store under ``spark.checkpoint.dir``, so they act as
a dry run of a job and leave the real store unchanged.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL. The tests compare their results.
"""
