"""Reference SQL for each report, used as documentation for analysts and as the expected result in tests.

A ``.sql`` file next to a report's code defines its result in DuckDB SQL over the extract and lookup tables.
A ``-- uses: a, b`` line declares the other statements that it depends on and references as tables.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the statement in ``<name>.sql``, with its dependencies prepended as common table expressions."""
    paths = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }
    sql_by_name = {}
    sorter = TopologicalSorter()
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = paths[current].read_text(encoding="utf-8")
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[current])
            for dep in line.split(", ")
        ]
        sorter.add(current, *dependencies)
        pending += [dep for dep in dependencies if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in sorter.static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
