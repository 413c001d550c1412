"""Precompute the slow part of parametrized tests concurrently in a thread pool.

On small tables, a Spark job's runtime is dominated by planning and scheduling, which use one core.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def precompute_in_background(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """Submit ``compute(**params)`` for each selected test that uses the requesting fixture.

    Yields a function that takes the same parameters and blocks until it can return that result.
    """
    cases = {
        frozenset(test.callspec.params.items()): test.callspec.params
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {case: pool.submit(compute, **params) for case, params in cases.items()}
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
