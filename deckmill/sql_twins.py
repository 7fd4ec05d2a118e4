"""DuckDB reference queries that define the expected output of the jobs.

Each package keeps them in its `sql` folder, one file per result. They favour clear correctness
over performance, and the tests compare the Spark jobs against them. A statement may select from
the input tables and from any other statement by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    referenced_tables = set(
        re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    )
    graph = {name: sorted(referenced_tables & _load_statements().keys())}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def has_sql_equivalent(name: str) -> bool:
    return name in _load_statements()


def build_sql_equivalent(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
