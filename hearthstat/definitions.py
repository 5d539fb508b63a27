"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each ``sql/<name>.sql`` file next to a job's code specifies the expected output as simply as
possible, without regard for scalability. The tests validate the jobs against these queries. A
definition may select from the input tables and from other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including intermediate results that no job returns."""
    return list(_load_definitions())


def build_definition_sql(name: str) -> str:
    """Build a single query that computes ``name`` from the input tables, with dependencies as CTEs."""
    definitions = _load_definitions()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            ref
            for ref in _TABLE_REFERENCE.findall(definitions[current])
            if ref in definitions
        ]
        pending += [ref for ref in dependencies[current] if ref not in dependencies]
    ctes = [
        f"{cte} AS (\n{definitions[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
