"""DuckDB reference SQL for the named queries, used to cross-check the Spark results.

Each statement is stored in the ``sql`` folder next to its query, expects the tables as views, and assumes
the query's default arguments. The SQL is written for clarity rather than performance.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# A ``${name}`` placeholder expands to the shared subquery of that name in one of these folders.
_SHARED_FILES = "*/sql/shared/*.sql"

# Macro patterns and their SQL expansions. Macro arguments must be plain column names.
_SQL_MACROS = {
    r"match_key\(([\w.]+)\)": r"rtrim(lower(strip_accents(\1)), ' ')",
    r"utc\(([\w.]+)\)": r"make_timestamp(epoch_us(\1))",
    r"exact_ratio\(([\w.]+), ([\w.]+)\)": (
        r"((sign(\1) * sign(\2) * (((abs(\1) * 100)::HUGEINT * 2000000 + (abs(\2) * 100)::HUGEINT)"
        r" // nullif((abs(\2) * 200)::HUGEINT, 0)))::DECIMAL(30, 0) * 0.000001)"
    ),
}


def cross_check_sql(query: Callable[..., object]) -> str | None:
    """Return a named query's reference SQL, or None for models, approximations and nondeterministic runs."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_file(path) if path.exists() else None


def _expand_sql_file(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    for pattern, replacement in _SQL_MACROS.items():
        sql = re.sub(pattern, replacement, sql)
    shared_paths = {
        file.stem: file for file in Path(__file__).parent.glob(_SHARED_FILES)
    }
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({_expand_sql_file(shared_paths[match[1]])})",
        sql,
    )
