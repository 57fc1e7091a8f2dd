"""Flawmill: from raw security advisories to typed tables and risk reports, on Spark."""

from flawmill.session import build_session, configure

__all__ = ["build_session", "configure"]
