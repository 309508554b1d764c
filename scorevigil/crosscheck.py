"""Reference DuckDB queries that define the expected output of each report.

They live in the ``sql`` directories next to the Spark code and use none of its optimizations, so they serve
as an independent check. ``$name`` in a statement includes ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$([a-z][a-z0-9_]*)")


def load_statement(name: str) -> str:
    """Load ``name.sql`` with its includes expanded. The query reads from views named after the source tables."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"no statement computes {name}")


def expand_includes(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
