"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores its definitions in its ``sql`` directory. They specify each query's expected
output, favouring clarity over scalability, and the tests validate the Spark code against them.
A definition declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", _read_sql(name), re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def build_sql_statement(name: str) -> str:
    """Build a single statement with its dependencies as CTEs. It expects views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
