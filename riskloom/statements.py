"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each statement is in the ``sql`` directory next to its job. They favor readability over scalability, and the tests
compare job output against them. A ``{{name}}`` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders. The query expects views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
