"""Unoptimized reference implementations of the queries in DuckDB SQL.

Tests compare each query against the SQL file of the same name. A file's ``-- uses:`` line lists the files
it depends on as views; ``x as y`` substitutes file ``x`` for view ``y``, including in subsequent views.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a reference SQL file."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, over views named after the dataset's tables."""
    return prepend_views(_read_sql(name))


def prepend_views(sql: str) -> str:
    """Prepend a statement's direct and transitive view dependencies as CTEs."""
    views: dict[str, str] = {}

    def add_dependencies(query: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for file, _, alias in (
                entry.partition(" as ") for entry in line.split(", ")
            ):
                if (alias or file) not in views:
                    add_dependencies(_read_sql(file))
                    views[alias or file] = _read_sql(file)

    add_dependencies(sql)
    ctes = ",\n".join(
        f"{view} AS (\n{body})" for view, body in (views | {"result": sql}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    query_file = files(__name__) / f"{name}.sql"
    return (
        query_file
        if query_file.is_file()
        else files(__name__) / "shared" / f"{name}.sql"
    ).read_text()
