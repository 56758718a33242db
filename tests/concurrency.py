"""Run Spark tests concurrently within a single Spark application.

Jobs on small inputs are dominated by single-threaded planning and compilation, so this makes the
suite several times faster. These tests may use only session-scoped fixtures and must not modify a
shared Spark session.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

OUTCOME_KEY = pytest.StashKey[Future]()

_MAX_THREADS = 8


@contextmanager
def spark_tests_running(request: pytest.FixtureRequest) -> Iterator[None]:
    """Submit each selected Spark test to a thread pool and stash its future under `OUTCOME_KEY`."""
    tests = [test for test in request.session.items if "spark" in test.fixturenames]
    calls = [(test, _resolve_test_arguments(test, request)) for test in tests]
    pool = ThreadPoolExecutor(min(os.cpu_count(), _MAX_THREADS))
    try:
        for test, arguments in calls:
            test.stash[OUTCOME_KEY] = pool.submit(test.obj, **arguments)
        yield
    finally:
        pool.shutdown(cancel_futures=True)


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    parameters = test.callspec.params if hasattr(test, "callspec") else {}
    return {
        name: parameters[name] if name in parameters else request.getfixturevalue(name)
        for name in inspect.signature(test.obj).parameters
    }
