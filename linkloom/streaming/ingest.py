"""Incremental ingestion of dump files into a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkloom.operators.extract import build_link_graph
from linkloom.streaming.job import StreamJob

GRAPH_SCHEMA = "line_id BIGINT, file_name STRING, title STRING, links ARRAY<STRING>"


class DumpIngest(StreamJob):
    """Appends one graph row per dump line with a title, using Spark's exactly-once file sink."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        graph = build_link_graph(stream)
        return graph.writeStream.format("parquet").option("path", self.folder("graph"))

    def result(self) -> DataFrame:
        return self.spark.read.schema(GRAPH_SCHEMA).parquet(self.folder("graph"))
