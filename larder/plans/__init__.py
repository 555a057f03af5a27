"""Named queries over a directory of Parquet tables. Each takes ``(spark, tables)``.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``; to choose
the output path, call the underlying job directly. The ``*_sql`` modules provide DuckDB SQL
reference implementations of the exact queries, and the tests compare the results.
"""
