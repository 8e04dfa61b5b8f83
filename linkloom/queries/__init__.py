"""Predefined queries over a data folder that contains the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files accept an
optional ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module's ``_sql`` companion defines equivalent DuckDB SQL that the tests use as a reference.
"""
