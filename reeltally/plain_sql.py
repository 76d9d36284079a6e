"""Reference SQL for the expected query results.

The statements are stored in `.sql` files next to the queries, in DuckDB's dialect and written for clarity rather
than scale. Tests compare each query with its reference SQL. `{{name}}` inlines another file as a subquery.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


def list_sql_names() -> Collection[str]:
    """Return the names of all reference SQL statements."""
    return _files().keys()


def load_sql(name: str) -> str:
    """Load a statement, recursively expanding its placeholders so that it depends only on the input tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
