"""Spark session setup and management of intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lapwright.sources import files

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Use concurrent output writers for a few partitions instead of sorting by the partition column. With planned writes
# off, Spark makes that choice in one step, so a write in another thread stays correct if these settings change mid-run.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
# Per session: the reference count of writes using those settings, and the original values to restore.
_unsorted_write_refs: WeakKeyDictionary[SparkSession, tuple[int, dict[str, str]]] = (
    WeakKeyDictionary()
)
_unsorted_write_lock = Lock()

# Directories written by `materialize` in this process. `release` only ever deletes these.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "open_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew handling enabled. `settings` override the defaults."""
    builder = SparkSession.builder.appName("lapwright").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which every executor must be able to access.

    Only a local session may leave it unset, since the fallback temporary directory exists on one machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapwright-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Apply `_UNSORTED_WRITE_SETTINGS`, restoring the original values when the last overlapping context exits."""
    with _unsorted_write_lock:
        ref_count, original_conf = _unsorted_write_refs.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in _UNSORTED_WRITE_SETTINGS},
        )
        _unsorted_write_refs[spark] = ref_count + 1, original_conf
        for name, value in _UNSORTED_WRITE_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _unsorted_write_lock:
            ref_count, _ = _unsorted_write_refs.pop(spark)
            if ref_count > 1:
                _unsorted_write_refs[spark] = ref_count - 1, original_conf
            else:
                for name, value in reversed(original_conf.items()):
                    spark.conf.set(name, value)


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so the result survives executor loss.

    Parquet is preferred to a checkpoint: it supports column pruning, and the planner sees the
    actual size instead of estimates that compound with every loop iteration.

    `split_by` names a partition column with two or three values, so filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/lapwright-work-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    with _unsorted_writes(spark) if split_by else nullcontext():
        rows.write.parquet(path, partitionBy=split_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if (scope := _active_scope.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, split_by: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        split_by,
    )
    return materialized_df, observation.get


def move_materialized_partition(
    df: DataFrame, split_by: str, value: str, target: str
) -> bool:
    """Preserve one partition of a `materialize` result by moving it to `target`. Return False if it cannot be moved."""
    path = _materialized_paths.get(df)
    return path is not None and files.move(
        df.sparkSession, f"{path}/{split_by}={value}", target
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = files.resolve_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def work_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release everything materialized in the block. Yield a function that moves a result to the parent scope."""
    scoped_dfs: list[DataFrame] = []
    parent_scope = _active_scope.get()
    token = _active_scope.set(scoped_dfs)

    def retain(df: DataFrame) -> DataFrame:
        scoped_dfs.remove(df)
        if parent_scope is not None:
            parent_scope.append(df)
        return df

    try:
        yield retain
    finally:
        _active_scope.reset(token)
        release(*scoped_dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs can use idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
