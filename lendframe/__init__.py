"""Integrity checks, lending rules and circulation analytics for library records, on Spark."""

from lendframe.policy import DayCount, Policy
from lendframe.session import build_session
from lendframe.sources.store import open_store

__all__ = ["DayCount", "Policy", "build_session", "open_store"]
