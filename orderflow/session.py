"""Spark session setup, shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderflow.sources.files import Folder

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Track each materialized DataFrame's directory, and the DataFrames in the innermost active scope.
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("orderflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, the folder that all executors share.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/orderflow/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Checkpoint `rows` to shared storage to truncate lineage; the result survives executor loss.

    Files are written to a new directory with the given Parquet `options`. The directory is deleted
    by `release`, when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.options(**(options or {})).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_DIRS[materialized] = Folder(spark, path)
    _MATERIALIZED_DIRS[materialized].discard_at_exit()
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(materialized)
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards."""
    for df in dfs:
        if directory := _MATERIALIZED_DIRS.pop(df, None):
            directory.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all DataFrames materialized inside the block on exit."""
    scoped_dfs: list[DataFrame] = []
    token = _SCRATCH_SCOPE.set(scoped_dfs)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        release(*scoped_dfs)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


class ObservedFrame:
    """Wrapper that collects named aggregate metrics during the first action on `rows`."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._observation = Observation() if metrics else None
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = rows.observe(self._observation, *metric_exprs) if metrics else rows

    def results(self) -> dict[str, Any]:
        """Return the metrics from the first action; empty if Spark pruned the rows from its plan."""
        # `Observation.get` fails on the empty row that Spark reports for a pruned observation.
        if self._observation is None or not self._observation._jo.getRow().length():
            return {}
        return self._observation.get


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
