"""Reference SQL definitions of the queries, in DuckDB's dialect.

The files in ``sql/`` are deliberately naive implementations, including pairwise joins, that the tests compare
the Spark plans against. Each file reads the raw tables or references another file's result by name.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_0-9]+)")


def sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
