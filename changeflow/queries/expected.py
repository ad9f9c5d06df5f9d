"""DuckDB SQL that defines each query's expected result, written independently of the Spark code.

``sql/<query>.sql`` runs on views named after the recorded tables, with times as UTC timestamps.
It omits columns with no fixed expected value, such as serialised JSON or wall-clock times. It can
reference the CTEs in ``sql/shared`` by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def build_expected_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, prepending the shared CTEs it depends on."""
    shared_sql = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (_SQL_DIR / "shared").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", re.sub("--.*", "", sql)):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    query_sql = (_SQL_DIR / f"{query_name}.sql").read_text("utf-8")
    collect_ctes(query_sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query_sql})"
        if ctes
        else query_sql
    )
