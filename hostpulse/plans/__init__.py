"""Built-in jobs that run on a directory of tables.

Each takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a job can be expressed in
SQL, the matching ``*_sql`` module provides an independent DuckDB reference query that the tests compare against.
"""
