"""DuckDB SQL reference implementations that the tests compare each query's results against.

A SQL file can declare dependencies on other files with a ``-- uses: one, other`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Whitespace characters removed by trimming, written as the body of a regex character class.
_WHITESPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement over the standard tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        cte_sql = (
            files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", cte_sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, cte_sql)

    add_cte(query_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    trim_pattern = f"^[{_WHITESPACE}]+|[{_WHITESPACE}]+$"
    sql = f"WITH {cte_definitions}\nSELECT * FROM {query_name}"
    return sql.replace("{padding}", trim_pattern).replace("{whitespace}", _WHITESPACE)
