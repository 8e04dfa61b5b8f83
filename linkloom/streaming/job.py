"""Base class, stream readers and state store settings shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linkloom.runtime import files
from linkloom.runtime.workspace import session_settings
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.text import source_file_name

# State is never evicted, so use RocksDB to keep it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # There is one state store per operator and partition, and each would preallocate megabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking row counts for progress metrics costs a lookup before every write and replay.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the schema of ``table_name``."""
    return (
        _stream_reader(spark, files_per_batch).schema(SCHEMAS[table_name]).parquet(path)
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files under ``path`` as ``file_name`` and ``value`` columns."""
    lines = _stream_reader(spark, files_per_batch).text(path)
    return lines.select(source_file_name().alias("file_name"), "value")


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoint in the ``store`` directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self._store = store

    def folder(self, name: str) -> str:
        """Return the path of the job's ``name`` subdirectory."""
        return files.child(self._store, name)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that processes ``stream``, without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", self.folder("checkpoint")
        )
        with session_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()
