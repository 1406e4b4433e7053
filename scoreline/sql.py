"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each is stored in a ``.sql`` file next to the Spark code. They favor readability over performance,
and the tests compare the Spark results against them. ``${name}`` inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named statement and expand its references so it runs directly against the archive tables."""
    return expand_references(FILES[name].read_text(encoding="utf-8"))
