"""Reference implementations of each query in plain DuckDB SQL over the input tables.

These definitions favour clear correctness over performance: they generate all pairs and sort entire
groups. Tests compare the Spark results against them. A SQL file can reference any other by name.
"""

from __future__ import annotations

import re
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies included as CTEs."""
    definitions: dict[str, str] = {}
    _gather(name, definitions)
    ctes = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"with {ctes}\nselect * from {name}"


def list_definition_names() -> list[str]:
    filenames = (file.name for file in resources.files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _gather(name: str, definitions: dict[str, str]) -> None:
    sql = (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
        if (
            dependency not in definitions
            and (resources.files(__package__) / f"{dependency}.sql").is_file()
        ):
            _gather(dependency, definitions)
    definitions[name] = sql
