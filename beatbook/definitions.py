"""Reference SQL queries for validating job output on small datasets.

Each ``.sql`` file sits next to the code it validates. The queries target DuckDB and read views
named after the tables in a data directory. ``${name}`` includes another SQL file, and
``${name:table}`` includes it with ``${source}`` replaced by the given table.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::(\w+))?\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a reference query exists for ``name``. Estimates and models have none."""
    return name in _find_sql_files()


def load_definition(name: str, source: str | None = None) -> str:
    """Load a reference query with all includes expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return expand_includes(sql.replace("${source}", source) if source else sql)


def expand_includes(sql: str) -> str:
    """Recursively replace include placeholders with the contents of the referenced SQL files."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_definition(*match.groups())}", sql
    )
