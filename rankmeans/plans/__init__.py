"""Built-in jobs over the workforce tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and returns a
DataFrame. Jobs that write files also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching module's job results.
"""
