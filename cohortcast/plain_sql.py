"""Reference implementations of the queries in plain DuckDB SQL, for tests and documentation.

Each ``.sql`` file holds one statement. A directive such as ``-- uses: base_cells, stored_cells AS cells``
declares the other files it depends on, which are included as CTEs. The first definition of a name takes
precedence, so a statement can override the inputs of its dependencies.
"""

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]
USES_PREFIX = "-- uses: "


def load_statements(folders: Sequence[Path] = tuple(SQL_FOLDERS)) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies prepended as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def collect_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
        directives = (
            line.removeprefix(USES_PREFIX)
            for line in sql.splitlines()
            if line.startswith(USES_PREFIX)
        )
        for dependency in (
            dependency
            for directive in directives
            for dependency in directive.split(", ")
        ):
            file_stem, _, alias = dependency.partition(" AS ")
            if (alias or file_stem) not in ctes:
                collect_ctes(sql_by_name[file_stem], ctes)[alias or file_stem] = (
                    sql_by_name[file_stem]
                )
        return ctes

    def prepend_ctes(sql: str) -> str:
        cte_definitions = ",\n".join(
            f"{name} AS (\n{cte_sql})"
            for name, cte_sql in collect_ctes(sql, {}).items()
        )
        return (
            f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})"
            if cte_definitions
            else sql
        )

    return {name: prepend_ctes(sql) for name, sql in sql_by_name.items()}
