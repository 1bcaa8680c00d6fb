"""Running independent Spark jobs at the same time.

Spark schedules jobs submitted from several driver threads concurrently, so
writes that do not depend on each other (tables of one tier of a load) share
the cluster instead of queueing behind each other's last, smallest tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

T = TypeVar("T")


def in_parallel(*steps: Callable[[], T]) -> list[T]:
    """Run `steps` in driver threads and return their results in order.

    The first error is raised at once; steps still running then finish on their own.
    """
    if len(steps) == 1:
        return [steps[0]()]
    pool = ThreadPoolExecutor(max_workers=len(steps))
    try:
        futures = [pool.submit(step) for step in steps]
        ended, _ = wait(futures, return_when=FIRST_EXCEPTION)
        for failed in (f for f in ended if f.exception()):
            raise failed.exception()
        return [f.result() for f in futures]
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
