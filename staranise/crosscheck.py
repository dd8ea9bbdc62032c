"""Reference implementations of the jobs in DuckDB SQL, used to test the Spark code.

Each definition is stored in the ``sql`` directory of its job's package. It queries the exports by
name and can reference any other definition as a table.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Load all SQL definitions, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def crosscheck_sql(name: str) -> str:
    """Build a query for the named definition that depends only on the exports."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in definitions() and table not in ctes:
                add_dependencies(definitions()[table])
                ctes[table] = f"{table} AS (\n{definitions()[table]}\n)"

    add_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}" if ctes else query
