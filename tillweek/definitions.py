"""Reference SQL definitions for the reports.

Most reports have a ``.sql`` file of the same name next to their code. It defines the expected
result in unoptimized DuckDB SQL, and the tests validate the Spark implementation against it.

A ``{{name}}`` placeholder includes another file as a subquery. ``{{name with other = text}}``
also overrides the definition of ``other`` with ``text`` within that subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(
    r"\{\{(?P<name>\w+)(?: with (?P<other>\w+) = (?P<text>[^{}]+))?\}\}"
)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _find_sql_files()


def load_sql_definition(name: str, /, **overrides: str) -> str:
    """Return the expanded SQL for ``name``, referencing input tables by their standard names."""
    text = overrides.get(name) or _find_sql_files()[name].read_text(encoding="utf-8")
    return expand_sql(text, **overrides)


def expand_sql(text: str, /, **overrides: str) -> str:
    """Replace each placeholder in ``text`` with its definition as a parenthesized subquery."""

    def render_subquery(match: re.Match[str]) -> str:
        inline_overrides = {match["other"]: match["text"]} if match["other"] else {}
        return (
            f"(\n{load_sql_definition(match['name'], **overrides | inline_overrides)})"
        )

    return _SUBQUERY_PATTERN.sub(render_subquery, text)
