"""Predefined jobs that run on a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take
``output``, which defaults to a new folder under ``spark.checkpoint.dir``. The settings a job lists
are keyword arguments of the plan or operator it runs. See ``inputs`` for the arguments ``store``,
``objects``, ``fetch``, ``run_folders``, ``tracking`` and ``model``.

A ``<NAME>_SQL`` constant next to a job holds the equivalent DuckDB query; the tests compare their
results.
"""
