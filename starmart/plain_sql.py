"""Reference SQL for each exact result, which the tests use to verify the Spark code.

The queries live in a ``sql`` directory next to the code they mirror. They run on DuckDB against
views named after the archive tables, and use the shared definitions in ``shared_terms.sql``.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Return ``sql/<name>.sql`` from ``package`` with the shared definitions prepended."""
    shared_sql = (
        files(__package__).joinpath("shared_terms.sql").read_text(encoding="utf-8")
    )
    query = files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
