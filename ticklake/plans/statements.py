"""DuckDB SQL reference implementations of the named queries, run against exported tables.

The statements are written for clarity, not for scale, and share no logic with the Spark code, so they
validate it independently. ``sql/shared.sql`` contains their common definitions.
"""

from importlib import resources

SHARED_SQL_NAME = "shared"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(
        {file.name.removesuffix(".sql") for file in files} - {SHARED_SQL_NAME}
    )


def sql(query_name: str) -> str:
    """Return the full SQL statement for a query, including the shared definitions."""
    return prepend_shared_sql(_read_sql(query_name))


def prepend_shared_sql(select_sql: str) -> str:
    """Wrap ``select_sql`` in a subquery and prepend the shared definitions."""
    return f"{_read_sql(SHARED_SQL_NAME)}\nSELECT * FROM (\n{select_sql})"


def _read_sql(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
