"""Independent DuckDB SQL implementations of the queries, used as a reference in tests.

A statement references input tables by name. It may also reference another query's result or a shared step
from ``sql/shared``; these dependencies are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# CTE name -> (shared validation SQL, source that replaces its ``unchecked`` placeholder table).
_VALIDATION_CTES = {
    "checked_records": ("flight_checks", "flight_records"),
    "checked_reissues": ("flight_checks", "flight_reissues"),
    "checked_file_rows": ("flight_checks", "scan_flights_csv"),
    "checked_airports": ("airport_checks", "airport_records"),
    "checked_revised_airports": ("airport_checks", "airport_reissues"),
    "checked_list_rows": ("airport_checks", "scan_airports_csv"),
}


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def equivalent_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        if name not in ctes and (sql := _read_sql_file(name)):
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            ctes[name] = sql

    add_cte(query_name)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"


def _read_sql_file(name: str) -> str | None:
    if name in _VALIDATION_CTES:
        template_name, source_table = _VALIDATION_CTES[name]
        return _read_sql_file(template_name).replace(
            "FROM unchecked", f"FROM {source_table}"
        )
    paths = (_SQL_DIR / f"{name}.sql", _SQL_DIR / "shared" / f"{name}.sql")
    return next(
        (path.read_text(encoding="utf-8") for path in paths if path.exists()), None
    )
