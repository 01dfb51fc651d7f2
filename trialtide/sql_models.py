"""DuckDB SQL reference implementations of the jobs, used to independently validate Spark results.

Each `sql/<name>.sql` model next to the jobs is a single SELECT over raw tables and other models.
The SQL favors clarity, using full-table windows and pairwise joins, and is meant for small data.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_models() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _get_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_models()[name])
    return sorted(set(tables) & set(_load_models()))


def names() -> list[str]:
    """Return the names of all SQL models."""
    return list(_load_models())


def build_query(name: str) -> str:
    """Build one query that computes a model from the raw tables, with its dependencies as CTEs."""
    graph, to_visit = {}, [name]
    while to_visit:
        model = to_visit.pop()
        graph[model] = _get_dependencies(model)
        to_visit += [table for table in graph[model] if table not in graph]
    ctes = (
        f"{model} AS (\n{_load_models()[model]})"
        for model in TopologicalSorter(graph).static_order()
    )
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes), name)
