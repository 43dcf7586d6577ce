"""Reference SQL implementations of the reports (DuckDB dialect), to cross-check the Spark code.

Each statement is a file in the `sql` folder next to the report's code. A first line of the form
`-- uses: a, b` declares the statements it depends on, which are included as CTEs.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"
SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Return the named statement and its dependencies as one query over the source tables."""
    return assemble_statement(SQL_FILES[name])


def assemble_statement(path: Path) -> str:
    """Return the statement in `path` with its dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def load_with_dependencies(sql_path: Path) -> str:
        sql = sql_path.read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for name in header.removeprefix(USES_DIRECTIVE).replace(",", " ").split():
                if name not in dependencies:
                    dependencies[name] = load_with_dependencies(SQL_FILES[name])
        return sql

    body = load_with_dependencies(path)
    ctes = "".join(f"{name} AS (\n{sql}),\n" for name, sql in dependencies.items())
    return f"WITH {ctes}result AS (\n{body})\nSELECT * FROM result"
