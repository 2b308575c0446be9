"""DuckDB reference queries over the raw exports that define each job's expected output with the default options.

The queries favour clarity over scalability: they use unbounded per-user windows, range joins and recursion. The
tests compare each job's output with the query of the same name.
"""

from __future__ import annotations

from importlib import resources

_SHARED_DEFINITIONS_FILE = "shared_definitions"


def load_job_queries() -> dict[str, str]:
    """Return a self-contained reference query for each job that has one, keyed by job name."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    names = sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
    return {
        name: with_shared_definitions(_read_sql(name))
        for name in names
        if name != _SHARED_DEFINITIONS_FILE
    }


def with_shared_definitions(query: str) -> str:
    """Prepend the shared session, event and user CTEs to a query."""
    return f"{_read_sql(_SHARED_DEFINITIONS_FILE)}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
