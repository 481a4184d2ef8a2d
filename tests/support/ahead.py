"""Run a parametrised test's jobs concurrently, since a single job on small tables leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_CONCURRENT_JOBS = 6


def submit_test_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job(name)`` for the ``name`` parameter of each selected test that uses the calling fixture.

    Intended for module-scoped fixtures. Yields a dict of futures keyed by name.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    job_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)
