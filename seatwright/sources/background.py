"""Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


class Background:
    """Context manager that waits for all submitted actions on exit and raises if any failed."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._started: list[Future] = []

    def start(self, action: Callable, *args) -> Future:
        """Submit an action in the caller's job group, so that it is cancelled with the caller."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args
        )
        self._started.append(future)
        return future

    def __enter__(self) -> "Background":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for future in self._started:
                future.result()
