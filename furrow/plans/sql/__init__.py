"""Reference implementations of the queries in DuckDB SQL over the input tables, written for clarity, not scale.

``NAME.sql`` defines the query or intermediate table of that name. Its ``-- uses:`` line lists the other files it
depends on, which it references as tables.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """List the queries and intermediate tables that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies included as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = (files(__name__) / f"{table}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(table, sql)

    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
