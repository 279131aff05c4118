"""Reference SQL for the marketplace jobs.

Each ``<job>.sql`` file states in plain SQL what the job of the same name
returns, over the landing tables ``raw_hosts``, ``raw_listings`` and
``raw_bookings``; ``_models.sql`` holds the silver and gold models they
share.  The test suite runs these statements on an independent SQL engine
and compares the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in _HERE.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
