"""Test helpers for concurrent execution, write failure injection and task metrics collection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from clickloom.storage.files import Folder


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable[..., Any]
) -> Iterator[Callable[..., Any]]:
    """Submit ``work`` with the parameters of each selected test that uses the fixture, and yield a result getter.

    A small Spark job uses about one core, so running jobs concurrently makes the suite several times faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {frozenset(case.items()): pool.submit(work, **case) for case in cases}
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def stop_before_each_publish(of: str = "") -> Iterator[None]:
    """Fail the first attempt to create each manifest or record, after its data has been written.

    Args:
        of: Only inject failures for paths that contain this substring.
    """
    original_create, attempted = Folder.create, set()

    def fail_first_create(folder: Folder, name: str, content: bytes) -> None:
        if of in folder.path and (folder.path, name) not in attempted:
            attempted.add((folder.path, name))
            raise Stopped
        original_create(folder, name, content)

    with patch.object(Folder, "create", fail_first_create):
        yield


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter[str]]:
    """Collect input (``read``) and shuffle write (``shuffled``) record counts for the jobs run in this block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def restart_until_done(work: Callable[[], Any]) -> tuple[Any, int]:
    """Retry ``work`` after each simulated crash, and return its result and the number of restarts."""
    for restarts in range(30):
        try:
            return work(), restarts
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
    raise AssertionError("restarting makes no progress")
