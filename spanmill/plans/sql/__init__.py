"""Reference DuckDB SQL for the built-in queries, one file per query.

The statements read each table through a view of the same name, favour clarity over scalability, and provide the
expected results for tests. A first line of ``-- uses: a, b`` lists the CTEs in ``shared`` that a statement depends on.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including the shared CTEs it depends on."""
    return prepend_shared_ctes(_read(f"{name}.sql"))


def prepend_shared_ctes(sql: str) -> str:
    """Prepend a ``WITH`` clause defining the shared CTEs that the statement uses, if any."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in map(str.strip, first_line.removeprefix(_USES_DIRECTIVE).split(",")):
            body = _read(f"shared/{name}.sql")
            ctes |= {**_resolve_shared_ctes(body), name: body}
    return ctes


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
