"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its tables to a new folder under ``spark.checkpoint.dir`` and read the
result back; call the job directly to choose the output path. Each module has a matching ``_sql``
module with equivalent DuckDB SQL, which the tests use as a reference.
"""
