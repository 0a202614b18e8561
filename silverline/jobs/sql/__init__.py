"""DuckDB SQL that states what some jobs return, used to test them.

Each ``NAME.sql`` file beside this module computes the result of the job
``NAME`` over views named like the raw tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every stated query, by job name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
