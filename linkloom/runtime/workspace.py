"""Per-job scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import files
from linkloom.runtime.frames import estimated_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

MIN_PARTITION_ROWS = 10_000
FULL_PARTITION_ROWS = 2_000_000
MANY_PARTITIONS = 10_000

# A checkpoint inherits its plan's size estimate, which every join multiplies. The estimate can grow
# until arithmetic on it stalls the planner, so above this bit length a table is written instead.
MAX_ESTIMATE_BITS = 2_000
MEASURE_WAIT_SECONDS = 10

LOOP_SETTINGS = {
    # Adaptive re-planning between stages would break the co-partitioning of a loop's tables.
    "spark.sql.adaptive.enabled": "false",
    # Reuse the same generated class in every iteration, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Propagating constraints through a chain of joins adds planning time and infers nothing new.
    "spark.sql.constraintPropagation.enabled": "false",
    # With one group per page, the small first-level hash map only adds a lookup miss per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}
# Without this, each session cloned for a ``with`` block would recompile the same classes.
SHARED_CODE = {"spark.sql.artifact.isolation.enabled": "false"}
# Delete a saved table's shuffle files immediately instead of waiting for garbage collection.
PROMPT_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not files.runs_locally(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        # Use Spark's temp folder, which is cleaned up when the application ends.
        sc.setCheckpointDir(files.child(sc._temp_dir, "linkloom"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return files.child(shared_root(spark), f"{label}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def loop_partitions(n_rows: int, cores: int) -> int:
    """Choose a partition count for a loop over ``n_rows`` rows.

    Small inputs are spread across the cores; larger ones get one partition per FULL_PARTITION_ROWS.
    The shuffle block count is quadratic in the partition count, so beyond MANY_PARTITIONS the
    partitions grow in size as well as in number.
    """
    by_size = math.ceil(n_rows / FULL_PARTITION_ROWS)
    by_cores = min(cores, math.ceil(n_rows / MIN_PARTITION_ROWS))
    return max(2, by_cores, min(by_size, math.isqrt(by_size * MANY_PARTITIONS)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the caches and configuration of ``spark``, then apply ``settings``."""
    session = spark.newSession()
    sql_conf = session._jsparkSession.sessionState().conf()
    for name, value in {**spark.conf.getAll, **SHARED_CODE, **settings}.items():
        sql_conf.setConfString(name, value)
    return session


def _bind_to_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to ``spark``, so it runs with that session's settings."""
    if frame.sparkSession is spark:
        return frame
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, frame._jdf.logicalPlan()), spark
    )


@dataclass(frozen=True)
class _StoredFrame:
    frame: DataFrame
    path: str


class _ObservedFrame:
    """A DataFrame whose row count and other aggregate metrics are collected while it is written."""

    def __init__(self, frame: DataFrame, metrics: Mapping[str, Column]) -> None:
        self._aggregates = [
            F.count("*").alias("rows"),
            *(expr.alias(name) for name, expr in metrics.items()),
        ]
        self._observation = Observation()
        self.frame = frame.observe(self._observation, *self._aggregates)

    def results(self, saved_df: DataFrame) -> dict[str, Any]:
        """Return the observed metrics, recomputing them if Spark drops the listener event."""
        deadline = time.monotonic() + MEASURE_WAIT_SECONDS
        while time.monotonic() < deadline:
            if self._observation._jo.future().isCompleted():
                return self._observation.get
            time.sleep(0.002)
        return saved_df.agg(*self._aggregates).first().asDict()


class Workspace:
    """Manages a job's intermediate data and deletes it when the ``with`` block exits.

    Anything that truncates lineage is written to shared storage, so executor loss never loses data.
    ``save`` and ``cut`` also collect aggregate metrics during the write, so a loop can check for
    convergence without a second pass.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._session = spark
        self._folder = new_shared_path(spark, "scratch")
        self._measured: dict[int, tuple[DataFrame, dict[str, Any]]] = {}
        self._stored: dict[int, _StoredFrame] = {}
        self._held: dict[int, DataFrame] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*reversed(self._held.values()))
        self.release(*(stored.frame for stored in self._stored.values()))
        files.delete_owned_path(self.spark, self._folder)

    def save(self, frame: DataFrame, **metrics: Column) -> DataFrame:
        """Materialize as Parquet, so later plans get column pruning and an accurate size."""
        path = files.child(self._folder, uuid.uuid4().hex)
        observed = _ObservedFrame(self.adopt(frame), metrics)
        observed.frame.write.parquet(path)
        saved_df = self.spark.read.schema(frame.schema).parquet(path)
        self._stored[id(saved_df)] = _StoredFrame(saved_df, path)
        return self.note(saved_df, **observed.results(saved_df))

    def cut(self, frame: DataFrame, **metrics: Column) -> DataFrame:
        """Checkpoint a loop's state. This is faster than ``save`` and preserves partitioning."""
        observed = _ObservedFrame(self.adopt(frame), metrics)
        if estimated_bytes(observed.frame).bit_length() > MAX_ESTIMATE_BITS:
            return self.save(frame, **metrics)
        saved_df = _bind_to_session(observed.frame.checkpoint(), self.spark)
        path = saved_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        self._stored[id(saved_df)] = _StoredFrame(saved_df, path)
        return self.note(saved_df, **observed.results(saved_df))

    def adopt(self, frame: DataFrame) -> DataFrame:
        """Bind ``frame`` to the current session, so any active ``configured`` settings apply."""
        return _bind_to_session(frame, self._session)

    def note(self, frame: DataFrame, **metrics: Any) -> DataFrame:
        """Record precomputed metrics for ``frame``."""
        self._measured[id(frame)] = frame, metrics
        return frame

    def owns(self, frame: DataFrame) -> bool:
        """Return whether ``frame`` is the exact object returned by ``save`` or ``cut``."""
        return id(frame) in self._stored

    def measure(
        self, frame: DataFrame, name: str, fallback: Column | None = None
    ) -> Any:
        """Return a recorded metric for ``frame``, or compute the ``fallback`` aggregate."""
        _, metrics = self._measured.get(id(frame), (None, {}))
        if name in metrics or fallback is None:
            return metrics[name]
        return frame.agg(fallback).first()[0]

    def count(self, frame: DataFrame) -> int:
        """Return the row count. No Spark job is needed for a result of ``save`` or ``cut``."""
        return self.measure(frame, "rows", F.count("*"))

    def hold(self, frame: DataFrame) -> DataFrame:
        """Cache ``frame`` on the executors. Lineage is preserved, so lost blocks are recomputed."""
        cached_df = self.adopt(frame).persist()
        self._held[id(cached_df)] = cached_df
        return cached_df

    def release(self, *frames: DataFrame | None) -> None:
        """Unpersist or delete DataFrames early, ignoring any not managed by this workspace."""
        for frame in frames:
            if id(frame) in self._held:
                self._held.pop(id(frame)).unpersist()
            if self.owns(frame):
                del self._measured[id(frame)]
                files.delete_owned_path(self.spark, self._stored.pop(id(frame)).path)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Checkpoint a result so that it outlives the workspace."""
        return _bind_to_session(self.adopt(frame).checkpoint(), self.spark)

    @contextmanager
    def configured(self, settings: Mapping[str, str]) -> Iterator[None]:
        """Apply SQL settings to DataFrames saved, checkpointed or cached in the ``with`` block.

        These operations run in a separate session, so the caller's other queries are unaffected.
        """
        previous_session, self._session = self._session, _clone_session(
            self._session, settings
        )
        try:
            yield
        finally:
            self._session = previous_session

    @contextmanager
    def looping(
        self, n_rows: int, settings: Mapping[str, str] | None = None
    ) -> Iterator[None]:
        """Use fixed partitioning for a loop that processes about ``n_rows`` rows per iteration.

        DataFrames cached with ``hold`` inside the block are unpersisted when it ends.
        """
        n_partitions = loop_partitions(
            n_rows, self.spark.sparkContext.defaultParallelism
        )
        settings = {
            **LOOP_SETTINGS,
            PARTITIONS_SETTING: str(n_partitions),
            **(settings or {}),
        }
        already_cached = set(self._held)
        with self.configured(settings):
            yield
        self.release(
            *(frame for key, frame in self._held.items() if key not in already_cached)
        )
