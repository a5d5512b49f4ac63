"""Run test cases concurrently when their runtime is dominated by Spark planning and scheduling small jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def submit_selected_cases(request, run_case: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture.

    Intended for module-scoped fixtures. Yields a dict of futures keyed by test name.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)
