"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run ``action`` on a few items concurrently, in the caller's job group and scratch scope.

    If a call fails, the remaining calls finish before its exception is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_properties(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
