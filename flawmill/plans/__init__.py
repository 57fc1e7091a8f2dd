"""Batch jobs that load advisories from the source tree into the warehouse, and their data quality audits.

A job that takes ``(spark, data_dir)`` reads the input tables in that directory and returns its result.
Jobs that write output also take a ``Workspace``, which defaults to a new scratch workspace.
"""
