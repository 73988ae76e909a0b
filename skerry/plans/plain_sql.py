"""Loader for the DuckDB SQL files stored alongside the jobs."""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent.parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file. Names with a leading underscore are shared fragments."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Build a runnable statement, adding the fragments listed in its `-- uses:` line as CTEs."""
    sql_files = statement_files()
    ctes: dict[str, str] = {}

    def load_with_dependencies(stem: str) -> str:
        sql = sql_files[stem].read_text(encoding="utf-8")
        for dependencies in USES_PATTERN.findall(sql):
            for cte_name in dependencies.split(", "):
                if cte_name not in ctes:
                    ctes[cte_name] = load_with_dependencies(f"_{cte_name}")
        return sql

    query = load_with_dependencies(name)
    if not ctes:
        return query
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{query})"
