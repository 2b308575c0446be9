"""Crash recovery tests: each multi-run job is interrupted before every write is published, then restarted."""

import pytest

from clickloom import Warehouse
from clickloom.jobs import Options, all_jobs
from tests.comparing import assert_matches_sql
from tests.running import restart_until_done, run_ahead, stop_before_each_publish

EXPECTED_RESTARTS = {
    "staging_run": 12,
    "funnel_change_backfill": 10,
    "migration_backfill": 11,
    "users_dim_history": 9,
}


@pytest.fixture(scope="module")
def resumed(request, spark, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("resumed")

    def run_and_verify(job):
        options = Options(output_dir=str(output_dir / job), environment="prod")
        result, restart_count = restart_until_done(
            lambda: all_jobs()[job](spark, awkward.location, options)
        )
        assert restart_count == EXPECTED_RESTARTS[job]
        assert_matches_sql(result, job, awkward.location)
        assert Warehouse(spark, options.output_dir, "staging").table_names()

    with stop_before_each_publish(), run_ahead(request, run_and_verify) as get_result:
        yield get_result


@pytest.mark.parametrize("job", EXPECTED_RESTARTS)
def test_job_recovers_from_crash_before_each_publish(resumed, job):
    resumed(job=job)
