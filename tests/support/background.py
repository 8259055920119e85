"""Run the queries of a parametrized test concurrently. On small tables, each spends most of its time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from inspect import Parameter, Signature, signature

import pytest

NUM_THREADS = 5


@contextmanager
def started(
    request: pytest.FixtureRequest, test: Callable, compute: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `compute(folder, name)` for each selected case of `test` and yield the futures, keyed by case."""
    selected_cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(NUM_THREADS)
    try:
        yield {
            (case["folder"], case["name"]): pool.submit(compute, **case)
            for case in selected_cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def cases_together(test: Callable[..., None]) -> Callable[..., None]:
    """Run all selected cases of a parametrized test concurrently on the first call. Fixtures must outlive a case."""
    futures: dict[str, Future] = {}

    @wraps(test)
    def wrapper(request: pytest.FixtureRequest, **kwargs: object) -> None:
        if not futures:
            with ThreadPoolExecutor(NUM_THREADS) as pool:
                for item in (
                    item for item in request.session.items if item.function is wrapper
                ):
                    futures[item.nodeid] = pool.submit(
                        test, **{**kwargs, **item.callspec.params}
                    )
        futures[request.node.nodeid].result()

    parameters = [
        *signature(test).parameters.values(),
        Parameter("request", Parameter.KEYWORD_ONLY),
    ]
    wrapper.__signature__ = Signature(parameters)
    return wrapper
