"""Reference SQL definitions of the queries, stored in a `sql` folder next to their implementations.

They specify each result as directly as possible, even if that takes an all-pairs join, and the tests compare the
Spark code against them. They use the DuckDB dialect, with one view per source table. Two comment directives
declare dependencies on other files:

    -- uses: clean_tickets, enrich_investors
    -- rerun: current_fact = build_ticket_fact with current_tickets as tickets
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RERUN_PATTERN = re.compile(
    r"^-- rerun: (\w+) = (\w+) with (\w+) as (\w+)$", re.MULTILINE
)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def defined_queries() -> set[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return set(_load_sql_files())


def sql_definition(name: str, **table_overrides: str) -> str:
    """Build one SQL statement with the query's dependencies as CTEs. `table_overrides` maps tables to replacements."""
    ctes = {
        table: f"select * from {replacement}\n"
        for table, replacement in table_overrides.items()
    }
    _collect_dependencies(name, ctes)
    return (
        "with "
        + ",\n".join(f"{table} as (\n{sql})" for table, sql in ctes.items())
        + f"\nfrom {name}\n"
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _load_sql_files()[name]
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    for alias, query, replacement, table in _RERUN_PATTERN.findall(sql):
        ctes[alias] = sql_definition(query, **{table: replacement})
    ctes[name] = sql
