"""Scratch table and parallelism utilities shared by all jobs.

Results that are read more than once, or that end an iteration step, are materialized as Parquet
under ``spark.checkpoint.dir``. Unlike a cache, a scratch table survives executor loss,
truncates the lineage, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.jvm import ScratchFolder, estimated_bytes, scanned_paths

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

FULL_TASK_BYTES = 32 << 20
CONCURRENT_JOBS = 6
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scratch_folders: dict[tuple[str, str], ScratchFolder] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, tuple[ScratchFolder, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeweave-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    with _lock:
        parent_dir = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent_dir)
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = ScratchFolder(spark, parent_dir)
        return _scratch_folders[cache_key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the application's scratch directory, which exists until the application exits."""
    return _get_scratch_folder(spark).new_path(name)


def store_path(spark: SparkSession, store: str | None, name: str) -> str:
    """Return an output path under the persistent ``store`` directory, or a scratch path if none is given."""
    return f"{store}/{name}" if store else scratch_path(spark, name)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for the jobs and streams started inside the block."""
    with _lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        # With concurrent threads, only the one that changed the setting restores it.
        if previous_value != value:
            with _lock:
                spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it."""
    folder = _get_scratch_folder(rows.sparkSession)
    path = folder.new_path("table")
    # Clean up shuffle files eagerly; otherwise they remain until a later garbage collection.
    with session_setting(rows.sparkSession, SHUFFLE_CLEANUP, "true"):
        rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_tables[table] = (folder, path)
    _scope.get([]).append(table)
    return table


def materialize_with_cleanup(
    build_fn: Callable[..., DataFrame], /, *args: Any
) -> DataFrame:
    """Materialize ``build_fn(*args)``, then drop its intermediate scratch tables."""
    return releases_scratch(lambda: materialize(build_fn(*args)))()


def compute_aggregates(table: DataFrame, /, **measures: Column) -> dict[str, Any]:
    """Compute aggregates over all rows of a materialized table."""
    (metrics,) = table.agg(
        *(value.alias(name) for name, value in measures.items())
    ).collect()
    return metrics.asDict()


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the table along with aggregates computed over it.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session unable to
    serialize newly fitted MLlib classifiers for tasks.
    """
    table = materialize(rows)
    return table, compute_aggregates(table, **measures)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table along with its row count."""
    table, metrics = materialize_measured(rows, rows=F.count("*"))
    return table, metrics["rows"]


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Drop scratch tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if table in _scratch_tables:
            folder, path = _scratch_tables.pop(table)
            folder.release(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables that this thread materializes inside the block and drop them on exit."""
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        drop_scratch_tables(*tables)


def releases_scratch(
    query: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to drop the scratch tables it creates, except those that its result reads."""

    @wraps(query)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            result = query(*args, **kwargs)
            created = _scope.get()
            input_paths = scanned_paths(result)
            retained = [
                table
                for table in created
                if table in _scratch_tables and scanned_paths(table) <= input_paths
            ]
            created[:] = [table for table in created if table not in retained]
        _scope.get([]).extend(retained)
        return result

    return wrapper


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small batch input across all cores before costly per-row work; other inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) >= cores * FULL_TASK_BYTES:
        return rows
    return rows.repartition(cores)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
