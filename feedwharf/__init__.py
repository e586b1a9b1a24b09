"""Ingest, validate, transform and publish data file feeds with PySpark.

``sources`` has the readers, ``sinks`` the writers and ``functions`` the column expressions.
``operators`` and ``models`` transform DataFrames, ``streaming`` handles stream processing, and
``plans`` composes them into jobs.
"""

__version__ = "0.1.0"
