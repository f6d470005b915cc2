"""Reference SQL queries for validating job output with DuckDB.

The queries live in `sql/` folders next to the jobs and favour readability over performance.
A `{{name}}` placeholder expands to the query in `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether `name` has a SQL spec. Estimation, forecasting and clustering jobs do not."""
    return name in _files()


def render_spec_sql(name: str) -> str:
    """Expand includes recursively into a self-contained query over the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_spec_sql(match[1])})", template
    )
