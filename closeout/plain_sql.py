"""Load the reference SQL used to validate Spark queries against DuckDB.

Each file is named after its query, lives in the `sql` directory next to the query's module, and reads
tables through views of the same name. `{{name}}` includes another SQL file from the same directory,
falling back to the reports' `sql` directory.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "reports" / "sql"


def get_query_sql(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        sibling_path = path.with_stem(match[1])
        return "\n" + _expand_includes(
            sibling_path
            if sibling_path.exists()
            else _SHARED_SQL_DIR / sibling_path.name
        )

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, path.read_text(encoding="utf-8"))
