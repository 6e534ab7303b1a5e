"""Reference SQL for the queries, in the DuckDB dialect.

The statements are written for clarity, not for scale, and the tests compare each query with its reference.
Each file in ``sql`` is named after its query. A first line such as ``-- uses: link_nearby`` declares
dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def has_statement(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and fitted models have none."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def load_statement(query_name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the source tables."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in (
                uses_match[1].split(", ")
                if (uses_match := _USES_PATTERN.match(sql))
                else ()
            ):
                collect_ctes(dependency)
            ctes[cte_name] = sql

    collect_ctes(query_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"
