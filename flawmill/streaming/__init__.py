"""Structured Streaming jobs over the change feed and the lake.

Revisions can arrive weeks late or be duplicated, and none may be dropped, so the jobs use no
watermarks: state is kept per id and results are corrected when late data arrives. Each job processes
all available data and stops; rerunning it with the same workspace resumes from its checkpoint.
The ``stream_*`` functions run a job over a replay of an input table.
"""
