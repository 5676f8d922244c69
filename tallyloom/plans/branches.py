"""Concurrent execution of independent job branches."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list:
    """Submit each branch's Spark jobs from its own thread, so a low-parallelism stage does not leave cores idle."""
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]
