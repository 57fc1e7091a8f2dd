"""Operators shared by the batch jobs, reports and streaming jobs."""
