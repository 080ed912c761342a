"""Batch jobs for the deeds data.

Each job takes a SparkSession and the data directory, and returns its result as a DataFrame. Jobs that write output or
reports also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent check.
"""
