"""Run independent steps concurrently in one Spark session so small jobs can use idle executors."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")


def run_as_completed(
    spark: SparkSession, work: Callable[[Item], object], items: Iterable[Item]
) -> Iterator[dict[Item, BaseException | None]]:
    """Run ``work`` on all items concurrently and yield batches of items as they complete.

    Each batch maps an item to its exception, or None on success. Threads inherit the caller's
    job group and tags, so cancelling by group or tag also cancels their Spark jobs.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        pending = {
            pool.submit(_with_caller_context(spark, work), item): item for item in items
        }
        while pending:
            done, _ = wait(pending, return_when=FIRST_COMPLETED)
            yield {pending.pop(future): future.exception() for future in done}


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], object], items: Iterable[Item]
) -> None:
    """Run ``work`` on all items concurrently, wait for all, then raise the first error, if any."""
    errors = [
        error
        for batch in run_as_completed(spark, work, items)
        for error in batch.values()
    ]
    for error in filter(None, errors):
        raise error


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], Item]) -> Iterator[Future[Item]]:
    """Run ``work`` in a background thread. On exit, wait for it and propagate any exception."""
    with in_advance(spark, work) as future:
        yield future
        future.result()


@contextmanager
def in_advance(spark: SparkSession, work: Callable[[], Item]) -> Iterator[Future[Item]]:
    """Like ``meanwhile``, for speculative work: errors surface only if the result is requested."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(_with_caller_context(spark, work))


def _with_caller_context(spark: SparkSession, work: Callable) -> Callable:
    """Wrap ``work`` to inherit the caller's Spark local properties and context variables.

    Each wrapper is for use by a single thread.
    """
    return partial(copy_context().run, inheritable_thread_target(spark)(work))
