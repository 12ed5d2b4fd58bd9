"""Run jobs concurrently. On small tables, jobs mostly wait on Spark query planning, so they parallelize well."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_CONCURRENT_JOBS = 6


@contextmanager
def checks_in_background(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool for the ``job`` parameter of every selected test that uses the calling fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {
            job: pool.submit(check, job)
            for job in (item.callspec.params["job"] for item in dependent_tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
