"""Job entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables, either as ``NAME.parquet`` or as published by other jobs
(see ``sources.tables``). Jobs that write data take an ``output`` directory, which defaults to a new
one under the shared checkpoint directory. Incremental jobs start from the tables in ``data_dir`` on
the first run and resume from ``output`` on later runs.

The files in ``sql/`` are DuckDB reference queries for most jobs, which the tests compare against.
"""
