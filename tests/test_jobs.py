"""Verify that each job with a reference SQL query returns the same schema and rows as that query."""

from pathlib import Path

import pytest

from clickloom.jobs import all_jobs
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql
from tests.made_up import write_exports
from tests.running import run_ahead


@pytest.fixture(scope="module")
def checked(request, spark, samples, awkward, tmp_path_factory):
    empty_dir = write_exports(tmp_path_factory.mktemp("empty"))
    input_dirs = {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward.location,
        "empty": empty_dir,
    }

    def check_job(job, data):
        result = all_jobs()[job](spark, input_dirs[data])
        return (
            assert_matches_sql(result, job, input_dirs[data])
            if job in REFERENCE_QUERIES
            else result.collect()
        )

    with run_ahead(request, check_job) as get_result:
        yield get_result


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(checked, job, data):
    checked(job=job, data=data)


def test_sql_comparison_rejects_incorrect_results(spark, awkward):
    hosts = all_jobs()["referrer_hosts"](spark, awkward.location)
    for incorrect_df in (
        hosts.where("host != '(invalid)'"),
        hosts.withColumn("user_count", hosts.session_count),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(incorrect_df, "referrer_hosts", awkward.location)


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    for name, job in all_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in docs
