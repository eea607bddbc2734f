"""Concurrent execution of independent Spark actions to improve cluster utilization."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_WORKERS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Run the actions concurrently and return their results in input order.

    Actions inherit the caller's job group, tags and context variables. With one worker they run
    sequentially, and a failure prevents the remaining actions from starting.
    """
    if workers == 1 or len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
