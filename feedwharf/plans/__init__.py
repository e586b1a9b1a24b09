"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory on shared storage.

The ``.sql`` file next to a job is a DuckDB reference implementation that uses none of the
library's code. The tests compare the two results.
"""
