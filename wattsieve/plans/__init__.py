"""Batch jobs that load tables from a data directory, apply operators and persist any outputs.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables or reports also
take ``output_dir``; if omitted, they write to scratch storage scoped to the Spark application.
Jobs that use validation or the detectors take ``settings``; their docstrings describe the defaults.
"""
