"""Run NumPy code over a DataFrame's text column in size-limited slices."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.arrays import lengths_to_bounds
from linkloom.runtime.frames import estimated_bytes

SLICE_BYTES = 2 * 2**20
SMALL_CORPUS_BYTES = 24 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_LOCK = Lock()

Columns = Mapping[str, Any]


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors. If it runs from an archive, it already is."""
    archive = Path(spark.sparkContext._temp_dir, f"{_PACKAGE_DIR.name}-tasks.zip")
    with _SHIP_LOCK:
        if archive.exists() or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(archive))


class OutputSchema:
    """A task's output schema in both Spark and Arrow form."""

    def __init__(self, schema: str | StructType) -> None:
        self.spark = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, **columns: Any) -> pa.RecordBatch:
        """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the schema."""
        arrays = [
            _to_arrow_array(columns[field.name], field.type) for field in self.arrow
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow)

    def table(self, **columns: Any) -> pa.Table:
        """Wrap the result of ``batch`` in an Arrow table, for functions that must return one."""
        return pa.Table.from_batches([self.batch(**columns)])


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string").cast("binary"), lit(b""))


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes."""
    return docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores; Spark would otherwise use one or two tasks."""
    if estimated_bytes(docs) > SMALL_CORPUS_BYTES:
        return docs
    return docs.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of at most ``max_bytes``. An oversized text gets its own slice."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def annotate(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from each slice of texts, passed as bytes.

    Only the text is serialized to the Python workers, and only the new columns are returned.
    """
    ship_library(docs.sparkSession)
    output_schema = OutputSchema(schema)

    def compute_annotations(texts: pa.Array) -> pa.Array:
        chunks = [
            output_schema.batch(**batch_fn(texts[row_slice])).to_struct_array()
            for row_slice in iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a later filter.
    annotation_col = arrow_udf(
        compute_annotations, output_schema.spark
    ).asNondeterministic()(text_bytes())
    passthrough_cols = docs.drop(*output_schema.spark.names).columns
    annotated = repartition_small_corpus(docs).select(
        struct(*map(quoted, passthrough_cols)).alias("row"),
        annotation_col.alias("found"),
    )
    return annotated.select("row.*", "found.*")


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"
