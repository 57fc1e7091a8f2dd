"""Scalar functions for advisory data. Each takes columns and returns a column, using only Spark built-ins."""
