"""DuckDB SQL stating what some jobs return, over the same tables registered as views.

These are the tests' independent statement of a job's result; the jobs
themselves never run them.  Each ``sql/<name>.sql`` computes job ``name``.
"""

from __future__ import annotations

import os

_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_FOLDER) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text of job ``name``."""
    with open(os.path.join(_FOLDER, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()
