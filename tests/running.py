"""Run small jobs concurrently. Each mostly waits on query planning, leaving cores idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.sizing import SLICE_ROWS_SETTING

Job = Callable[[SparkSession, str], DataFrame]

# Tiny slices, no auto-broadcast joins, tiny Arrow batches, and a time zone whose dates mostly differ from UTC.
STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}
_MAX_CONCURRENT_JOBS = 5


def run_jobs_concurrently(
    spark: SparkSession,
    jobs: Iterable[Job],
    data_dir: str,
    settings: Mapping[str, str] | None = None,
) -> dict[Job, Future]:
    """Run each job in its own session. Each future holds an Arrow table or the job's exception."""

    def run_job(job: Job):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def parametrize_jobs(jobs: Iterable[Job]):
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


def selected_jobs(request: pytest.FixtureRequest) -> list[Job]:
    """Return the distinct jobs of the selected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return list(dict.fromkeys(test.callspec.params["job"] for test in tests))
