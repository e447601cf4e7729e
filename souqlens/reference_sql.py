"""Reference SQL for the jobs, in DuckDB's dialect.

Each `<name>.sql` file beside the operators states what one job returns, over views
named like the raw tables. A file may read another file's result by naming it as a
relation; `reference_sql(name)` prefixes those as common table expressions, in
dependency order. The SQL is a test oracle for the Spark jobs, not their execution path.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "operators" / "sql"]


@cache
def _files() -> dict[str, str]:
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text().strip().rstrip(";")
    return out


def available() -> list[str]:
    return sorted(_files())


def _deps(name: str, text: str) -> list[str]:
    names = _files()
    return [other for other in names if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def reference_sql(name: str) -> str:
    """The full statement for `name`, with every SQL it reads inlined as a CTE."""
    files = _files()
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for dep in _deps(n, files[n]):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{files[n]}\n)" for n in order[:-1]]
    body = files[name]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n) AS result"
