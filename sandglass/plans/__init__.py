"""Runnable jobs. Each reads tables from an input directory, processes them and returns its main result.

Every job is called as ``job(spark, input_dir, ...)``. Jobs that publish tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job module has a
matching ``*_sql`` module with a reference implementation in DuckDB SQL, and the tests compare the two.
"""
