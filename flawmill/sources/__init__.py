"""Readers and writers: input tables, the source tree, the lake, CSV and warehouse tables."""
