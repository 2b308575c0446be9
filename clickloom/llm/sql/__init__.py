"""DuckDB SQL reference implementations of selected corpus jobs, run against the ``documents`` table.

The queries favour clarity over scalability: they enumerate every pair and every window. Tests compare job output
against their results.
"""

from __future__ import annotations

from importlib import resources


def _load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


JACCARD_COMPONENTS = _load_sql("jaccard_components")
QUALITY_STATISTICS = _load_sql("quality_statistics")
REPEATED_PASSAGES = _load_sql("repeated_passages")
