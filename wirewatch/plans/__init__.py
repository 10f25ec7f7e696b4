"""Predefined jobs that run against a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs process
all available data and stop, and resume when rerun with the same ``output``.

Jobs with an exactly defined result have a DuckDB reference query in an adjacent ``.sql`` file named
after the job. The tests compare the job's output against that query.
"""
