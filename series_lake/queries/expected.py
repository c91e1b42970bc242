"""DuckDB reference SQL that independently computes the expected result of each query.

Each statement is stored in ``sql/<query name>.sql`` and runs against views named after the tables.
A ``-- uses: a, b`` directive on the first line includes the named CTEs from ``sql/shared``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_expected_sql(query_name: str) -> str:
    """Build the reference SQL for a query, including its shared CTEs."""
    statement = _read_sql(query_name)
    ctes = _resolve_ctes(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{cte_sql})"
        for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    entries = (files(__package__) / "sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql") for entry in entries if entry.is_file()
    )


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement uses, in dependency order."""
    first_line = statement.partition("\n")[0]
    ctes = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for cte_name in (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            cte_sql = _read_sql(f"shared/{cte_name}")
            ctes |= _resolve_ctes(cte_sql) | {cte_name: cte_sql}
    return ctes


def _read_sql(name: str) -> str:
    return (files(__package__) / f"sql/{name}.sql").read_text(encoding="utf-8")
