"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``.
To write the output elsewhere, call the job in ``farelake.jobs`` with your own output directory.
"""
