"""Reference SQL for validating query results with DuckDB.

A query's reference SQL lives in `sql/<function name>.sql` next to its module. It can refer to the
input tables by name and to the shared CTEs in this package's `sql` directory, such as `lines`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def build_expected_sql(query: Callable) -> str | None:
    """Build self-contained reference SQL for a query function, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_definitions(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_definitions(
    statement: str, resolved_ctes: dict[str, str]
) -> dict[str, str]:
    """Recursively add the shared CTEs that the statement references to `resolved_ctes`, in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        path = _SQL_DIR / f"{name}.sql"
        if name not in resolved_ctes and path.exists():
            body = path.read_text(encoding="utf-8")
            _resolve_definitions(body, resolved_ctes)[name] = body
    return resolved_ctes
