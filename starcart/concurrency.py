"""Helpers for running Spark jobs concurrently and cancelling them on timeout."""

import threading
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Value = TypeVar("Value")
Result = TypeVar("Result")

_DEADLINE_PROPERTY = "starcart.deadline"


class TimeLimitExceeded(RuntimeError):
    """Raised when an operation is aborted for exceeding its time limit."""


def map_concurrently(
    spark: SparkSession,
    func: Callable[[str, Value], Result],
    items: Mapping[str, Value],
    max_workers: int = 10,
) -> dict[str, Result]:
    """Call ``func(name, value)`` per item in a thread pool, so small tables can use idle cores.

    Errors are raised only after all calls have finished, so that no writes are still in progress
    while the caller cleans up.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name, value)
            for name, value in items.items()
        }
    return {name: future.result() for name, future in futures.items()}


def check_deadline(spark: SparkSession) -> None:
    """Raise if the current thread's deadline has passed. Call this just before publishing."""
    deadline = spark.sparkContext.getLocalProperty(_DEADLINE_PROPERTY)
    if deadline is not None and time.monotonic() > float(deadline):
        raise TimeLimitExceeded("the time limit has passed, so nothing is published")


def run_with_time_limit(
    spark: SparkSession, func: Callable[[], Result], seconds: float, grace: float = 60.0
) -> Result:
    """Call ``func`` with a timeout of ``seconds``, after which only its Spark jobs are cancelled.

    Code that hangs outside Spark cannot be interrupted. Its thread is abandoned after ``grace``
    more seconds; any job it starts later is also cancelled, and ``check_deadline`` aborts it.
    """
    sc = spark.sparkContext
    tag = f"starcart-{uuid.uuid4().hex}"
    future = Future()

    def run_tagged() -> None:
        try:
            sc.addJobTag(tag)
            sc.setInterruptOnCancel(True)
            sc.setLocalProperty(_DEADLINE_PROPERTY, str(time.monotonic() + seconds))
            future.set_result(func())
        except BaseException as error:
            future.set_exception(error)

    def cancel_until_done() -> None:
        while not future.done():
            sc.cancelJobsWithTag(tag)
            wait([future], timeout=0.2)

    threading.Thread(
        target=inheritable_thread_target(spark)(run_tagged), daemon=True
    ).start()
    if wait([future], seconds).not_done:
        threading.Thread(target=cancel_until_done, daemon=True).start()
        if wait([future], grace).not_done or future.exception():
            raise TimeLimitExceeded(f"stopped after {seconds:g} seconds")
    return future.result()
