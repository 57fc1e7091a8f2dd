"""Risk reports over the typed table (``records``), the raw documents (``files``) and the change feed.

Each report is a DataFrame transformation. The jobs at the end of each module run the reports on a data directory.
"""
