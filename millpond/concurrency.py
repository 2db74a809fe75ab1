"""Helpers for running independent Spark jobs concurrently."""

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_CONCURRENT_JOBS = 16


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the jobs concurrently and return their results in input order.

    The first runs in the caller's thread, where it can be interrupted. The others inherit the caller's job group, so
    stopping a stream cancels them too. If one fails, the rest finish before its error is raised.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs[1:]
        ]
        inline_results = [job() for job in jobs[:1]]
    return inline_results + [future.result() for future in futures]


@contextmanager
def run_periodically(
    spark: SparkSession, job: Callable[[], object], pause_seconds: float
) -> Iterator[None]:
    """Run a job in a background thread until the context exits, waiting ``pause_seconds`` before each run.

    Errors are logged immediately and do not stop later runs. The first error is re-raised on exit.
    """
    stop_event = Event()
    errors: list[Exception] = []

    def run_until_stopped() -> None:
        while not stop_event.wait(pause_seconds):
            try:
                job()
            except Exception as error:
                _log.exception("a background job failed")
                errors[:] = errors or [error]

    with ThreadPoolExecutor(1) as pool:
        pool.submit(inheritable_thread_target(spark)(run_until_stopped))
        try:
            yield
        finally:
            stop_event.set()
    if errors:
        raise errors[0]
