"""Check that jobs with a SQL equivalent return exactly the same rows as their reference query."""

from __future__ import annotations

import pytest

from clickloom.llm import jobs, sql
from tests.comparing import assert_same_rows, connect


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.jaccard_components, sql.JACCARD_COMPONENTS),
        (jobs.quality_verdicts, sql.QUALITY_STATISTICS),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["jaccard_components", "quality_statistics", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, samples, job, statement):
    folder = str(samples / "sf0.001")
    with connect(folder) as connection:
        expected = connection.sql(statement)
        assert_same_rows(
            job(spark, folder).select(*expected.columns), expected.fetchall()
        )
