"""Run parametrised test cases concurrently, since a small job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

WORKERS = 4


@contextmanager
def run_ahead(request, work):
    """Submit ``work(**parameters)`` for each selected case in the class; yield futures by case."""
    cases = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(WORKERS)
    try:
        yield {case: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
