"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

The data directory holds the service's tables as ``<name>.parquet``. Queries never write to it; those that run a job
write its output to a new directory under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
