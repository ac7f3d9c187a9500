"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results. Exceptions are raised only after all actions finish.

    Each thread sets `spark` as its active session and inherits the caller's job group, so cancelling the caller's
    jobs also cancels these.
    """

    def run_action(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Wrap each action separately so that every thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]
