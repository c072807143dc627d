"""Concurrent submission of independent Spark jobs, with failure isolation."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so one job's stragglers do not leave executors idle.

    With ``max_workers=1``, items run sequentially and processing stops at the first error.
    """
    if max_workers == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def collect_failures(
    spark: SparkSession, action: Callable[[Item], object], items: Sequence[Item]
) -> dict[Item, str]:
    """Run ``action`` on every item and return the error class for each item that failed.

    Error messages are discarded because they may contain passwords or patient data.
    """

    def try_action(item: Item) -> str | None:
        try:
            action(item)
        except Py4JJavaError as error:
            return error.java_exception.getClass().getSimpleName()
        except PySparkException as error:
            return error.getCondition() or type(error).__name__
        return None

    outcomes = zip(items, map_concurrently(spark, try_action, items), strict=True)
    return {item: error for item, error in outcomes if error is not None}


def run_skipping_failures(
    spark: SparkSession,
    action: Callable[[Sequence[Item]], Result],
    probe: Callable[[Item], DataFrame],
    items: Sequence[Item],
    all_may_fail: bool = False,
) -> tuple[Result, dict[Item, str]]:
    """Run ``action`` on all items as a batch; on failure, retry with those whose ``probe`` is readable.

    Returns the result and the skipped items with their error classes. The original error is re-raised
    if no probe fails. It is also re-raised if every probe fails, which suggests a systemic problem.
    Set ``all_may_fail`` when there are too few items to draw that conclusion.
    """

    def run_probe(item: Item) -> None:
        probe(item).write.format("noop").mode("overwrite").save()

    try:
        return action(items), {}
    except SPARK_ERRORS:
        failures = collect_failures(spark, run_probe, items)
        if not failures or (len(failures) == len(items) and not all_may_fail):
            raise
    return action([item for item in items if item not in failures]), failures
