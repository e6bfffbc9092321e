"""Named queries that run each job and report against a folder of Parquet tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a new folder under
``spark.checkpoint.dir`` and return their output; the input folder is never modified. Where the result can be expressed
in SQL, a ``*_SQL`` constant next to the query holds the reference DuckDB SQL, and the tests compare the two.
"""
