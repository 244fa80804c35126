"""DuckDB SQL definitions of the queries, used as reference implementations in tests.

A definition references input tables by name. It can also depend on other definitions, declared in
lines of the form `-- uses: first, second`.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def find_definition_files(*extra_folders: Path) -> dict[str, Path]:
    """Map each definition name to the path of its SQL file."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def load_definition(name: str, *extra_folders: Path) -> str:
    """Return the named definition as a self-contained statement, with its dependencies as CTEs."""
    files = find_definition_files(*extra_folders)
    ctes = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_with_dependencies(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_with_dependencies(name)
    body = ctes.pop(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body
