"""Reference SQL for checking the jobs with an independent engine.

Each ``sql/<name>.sql`` file states in DuckDB SQL what a job computes, over
the raw feeds registered as views under their names. A file that opens with
a comma or a bare SELECT continues ``star_rows_prefix.sql``, which derives the
valid incidents (``valid``), keyed hospitals (``hosp``) and star rows
(``star``). A line ``-- continues: <name>`` makes a file continue another one.
"""

from __future__ import annotations

import re
from importlib import resources

_PREFIX = "star_rows_prefix"


def _read(name: str) -> str:
    return resources.files("ambulytics.plans").joinpath("sql", f"{name}.sql").read_text()


def _opening(text: str) -> str:
    for line in text.splitlines():
        stripped = line.strip()
        if stripped and not stripped.startswith("--"):
            return stripped.upper()
    return ""


def reference_sql(name: str) -> str:
    """The complete DuckDB query of ``sql/<name>.sql``."""
    text = _read(name)
    base = re.search(r"^-- continues: (\w+)\s*$", text, re.M)
    if base:
        return reference_sql(base.group(1)) + "\n" + text
    if _opening(text).startswith("WITH"):
        return text
    return _read(_PREFIX) + "\n" + text
