"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a plain SQL definition of one job's result
over the feeds registered as views under their own names.  They are
independent restatements for testing, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Map of job name to its SQL statement."""
    folder = resources.files("tripstream.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
