"""Helpers for accessing report tables and running report jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.versioned import VersionedTable

T = TypeVar("T")


def get_report_table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    """Return the versioned table for the named report."""
    return VersionedTable(spark, f"{output_dir.rstrip('/')}/{name}")


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest version of a report."""
    return get_report_table(spark, output_dir, name).read()


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]], max_workers: int = 8
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small stages do not leave cores idle."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
