"""Utilities for materializing and caching DataFrames, and for running independent actions concurrently."""

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import (
    FILE_OPTIONS,
    escape_glob,
    remove,
    create_temp_folder,
    temporary_folder,
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it is small.
    """
    return _write_and_reload(rows, create_temp_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so long-running jobs do not accumulate temporary folders."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_reload(rows, folder)


class RollingMaterializer:
    """Materialize DataFrames in a loop, retaining the latest ``keep`` results and deleting older ones."""

    def __init__(self, keep: int = 1):
        self.keep = keep
        self._folders: deque[str] = deque()

    def __call__(self, rows: DataFrame) -> DataFrame:
        self._folders.append(create_temp_folder(rows.sparkSession))
        materialized_df = _write_and_reload(rows, self._folders[-1])
        if len(self._folders) > self.keep:
            remove(rows.sparkSession, self._folders.popleft())
        return materialized_df


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**FILE_OPTIONS["parquet"]).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{escape_glob(folder)}/rows"
    )


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost blocks are recomputed.

    ``fill`` populates the cache eagerly, so concurrent actions do not each compute the DataFrame.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not block each other.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inherit_properties(action)) for action in actions
            ]
        ]
