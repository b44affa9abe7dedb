"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per table (``features.parquet``,
``dataset_log.parquet``, ...).  Each module also keeps, beside its jobs, plain
SQL constants that state what a job returns over the same tables; the tests
run them in DuckDB and compare rows.
"""
