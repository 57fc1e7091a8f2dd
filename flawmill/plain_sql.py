"""DuckDB reference queries for the relational jobs, not optimised for scale.

Each query is named after its job, is stored in the adjacent ``sql`` directory, and reads the input tables as
views. ``${name}`` is a placeholder for another query. Tests compare the Spark jobs' output against these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def render_sql(name: str) -> str:
    """Return a job's SQL with references to other queries expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"\n{render_sql(match[1])}",
        SQL_FILES[name].read_text(),
    )
