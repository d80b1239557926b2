"""Reference SQL implementations of the jobs, in the DuckDB dialect.

The statements live in the `sql` directory next to each job and read the input tables by name. They
favour clarity over performance, and the tests compare the Spark jobs' results against them.
Timestamps are returned as timezone-naive UTC values.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_LINE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement with its `-- uses:` dependencies prepended as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        uses_match = _USES_LINE.search(_load_statements()[current])
        dependencies[current] = uses_match.group(1).split(", ") if uses_match else []
        pending.extend(dependencies[current])
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
