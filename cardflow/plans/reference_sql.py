"""Reference SQL for DuckDB stating what each query returns.

Each ``sql/NAME.sql`` file holds one query over the raw tables, registered as
views under their table names. The cleaned tables are restated once, in
``sql/_cleaned.sql``, independently of the Spark code, and prefixed to every
query as common table expressions. The test suite compares every Spark query
with its reference SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """Full DuckDB statement for query ``name``."""
    common = _strip_comments(_read("_cleaned.sql")).strip()
    body = _read(f"{name}.sql").strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {common}\n{body}"
    return f"WITH {common},\n{body}"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


QUERIES = {name: statement(name) for name in names()}
