"""DuckDB SQL reference implementations that give tests the expected query results.

Each file under ``sql/`` is a single SELECT, in which ``$name`` refers to the result of ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_REFERENCE_PATTERN = re.compile(r"\$([a-z_]+)")


def get_expected_sql(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return expand_references(_read_sql_file(name))


def list_sql_names() -> list[str]:
    """List the names of all SQL files, including shared subqueries."""
    folder = resources.files(__package__) / "sql"
    return sorted(entry.name.removesuffix(".sql") for entry in folder.iterdir())


def expand_references(sql: str) -> str:
    """Recursively expand the file references in ``sql`` into common table expressions."""
    definitions: dict[str, str] = {}

    def resolve_reference(match: re.Match) -> str:
        name = match[1]
        if name not in definitions:
            definitions[name] = _SQL_REFERENCE_PATTERN.sub(
                resolve_reference, _read_sql_file(name)
            )
        return name

    body = _SQL_REFERENCE_PATTERN.sub(resolve_reference, sql)
    if not definitions:
        return body
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in definitions.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{body})"


def _read_sql_file(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
