"""Token ids in raw binary shards, with constant-time access by document.

A store is a directory containing:

- ``*.ids``: shards of raw little-endian ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in manifest order, they hold the documents sorted by ascending ``doc_id``.
- ``*.index``: index partitions. Each holds the byte length of a minimal perfect hash function, the
  serialized function, and one SLOT_DTYPE record per key. Keys are not stored in the index; a
  fingerprint is used to reject unknown keys.
- ``keys``: a Parquet table of all keys.
- ``manifest.json``: the names of the committed files, written last. Every task attempt writes to
  a unique file name, so a failed or retried task never corrupts a committed file.

A key is ``(doc_id, copy)``, where ``copy`` numbers the rows of one ``doc_id`` from 0. Rows with a
null ``doc_id`` sort first and can be looked up by null. Any pyarrow file system is supported.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from linkloom.llm.arrays import lengths_to_bounds, run_bounds
from linkloom.llm.batches import (
    OutputSchema,
    select_id_and_bytes,
    ship_library,
    iter_slices,
)
from linkloom.llm.perfect_hash import PerfectHash, hash_keys
from linkloom.llm.tokens import Vocabulary
from linkloom.runtime import files
from linkloom.runtime.skew import HotKeySalts, skew_lookup_join
from linkloom.runtime.workspace import Workspace, shuffle_partitions

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
KEY_SCHEMA = "doc_id long, copy long"
LOCATION_SCHEMA = "shard int, offset long, n_tokens long"
MANIFEST, KEYS = "manifest.json", "keys"
PART_SEED, FINGERPRINT_SEED = -1, -2
KEYS_PER_PARTITION = 250_000
TOKENS_PER_BATCH = 2**20


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    uri = files.child(folder, name).removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_output(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(folder, name)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)


def _open_input(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_input_file(path)


def _attempt_file_name(partition_id: int, suffix: str) -> str:
    return f"{partition_id:06d}-{uuid.uuid4().hex[:12]}.{suffix}"


def _key_matrix(doc_ids: pa.Array, copy_numbers: pa.Array) -> np.ndarray:
    columns = doc_ids.fill_null(0), doc_ids.is_null().cast(pa.int64()), copy_numbers
    return np.column_stack([column.to_numpy() for column in columns])


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (hash_keys(keys, PART_SEED) % np.uint64(n_partitions)).astype(np.int32)


def _partition_column(n_partitions: int) -> Column:
    def assign_partitions(doc_ids: pa.Array, copy_numbers: pa.Array) -> pa.Array:
        return pa.array(
            _partition_ids(_key_matrix(doc_ids, copy_numbers), n_partitions)
        )

    return arrow_udf(assign_partitions, "int")("doc_id", "copy")


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``starts`` holds the global token offset of each shard."""

    folder: str
    id_type: str
    shards: list[str | None]
    starts: list[int]
    index_parts: list[str | None]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Read the manifest of the store at an absolute path or URI."""
        with _open_input(folder, MANIFEST) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema(KEY_SCHEMA).parquet(files.child(self.folder, KEYS))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or None if the key is not found.

        Intended for data loaders: a lookup takes four reads and does not need Spark.
        """
        key = _key_matrix(pa.array([doc_id], pa.int64()), pa.array([copy]))
        matches, slots = self._probe(_partition_ids(key, len(self.index_parts))[0], key)
        if not len(matches):
            return None
        with _open_input(self.folder, self.shards[slots["shard"][0]]) as shard:
            payload = self._payload(
                shard, int(slots["offset"][0]), int(slots["n_tokens"][0])
            )
        return np.frombuffer(payload, self.id_type)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id`` and, if the column is present, ``copy``.

        Returns one row per matching key, with ``start`` (the global token offset), ``n_tokens``
        and ``ids`` (little-endian unsigned 32-bit). Unmatched keys are dropped. Keys are
        deduplicated first, so a repeated key is read once and cannot skew an index partition.
        """
        spark = keys.sparkSession
        ship_library(spark)
        # Safe to broadcast: the manifest has one name per file, bounded by the writer's task count.
        broadcast_store = spark.sparkContext.broadcast(self)
        location_schema = OutputSchema(f"{KEY_SCHEMA}, {LOCATION_SCHEMA}")
        document_schema = OutputSchema(
            f"{KEY_SCHEMA}, start long, n_tokens long, ids binary"
        )

        def probe_index(group_key: tuple, rows: pa.Table) -> pa.Table:
            lookup_keys = _key_matrix(rows["doc_id"], rows["copy"])
            matches, slots = broadcast_store.value._probe(
                group_key[0].as_py(), lookup_keys
            )
            rows = rows.take(matches)
            locations = {name: slots[name].copy() for name in LOCATION_COLUMNS}
            return location_schema.table(
                doc_id=rows["doc_id"], copy=rows["copy"], **locations
            )

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from broadcast_store.value._read(batch, document_schema)

        offset_bucket = expr(f"offset div {TOKENS_PER_BATCH}")
        copy = coalesce("copy", lit(0)) if "copy" in keys.columns else lit(0)
        return (
            keys.select(col("doc_id").cast("long"), copy.cast("long").alias("copy"))
            .distinct()
            .withColumn("part", _partition_column(len(self.index_parts)))
            .groupBy("part")
            .applyInArrow(probe_index, location_schema.spark)
            # These small rows trigger large reads, so their partitions must not be coalesced.
            .repartition(shuffle_partitions(spark), "shard", offset_bucket)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read_documents, document_schema.spark)
        )

    def _probe(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the indices and slots of the matches."""
        empty_result = np.empty(0, np.int64), np.empty(0, SLOT_DTYPE)
        if self.index_parts[partition_id] is None:
            return empty_result
        with _open_input(self.folder, self.index_parts[partition_id]) as index:
            perfect_hash = PerfectHash.from_bytes(
                index.read(int.from_bytes(index.read(8), "little"))
            )
            slot_ids = perfect_hash.slots(keys)
            candidates = np.flatnonzero(slot_ids >= 0)
            if not len(candidates):
                return empty_result
            low = slot_ids[candidates].min()
            high = slot_ids[candidates].max() + 1
            slot_bytes = index.read_at(
                (high - low) * SLOT_DTYPE.itemsize,
                index.tell() + low * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, SLOT_DTYPE)[slot_ids[candidates] - low]
        is_match = slots["fingerprint"] == hash_keys(keys[candidates], FINGERPRINT_SEED)
        return candidates[is_match], slots[is_match]

    def _payload(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> bytes:
        bytes_per_token = np.dtype(self.id_type).itemsize
        payload = shard.read_at(n_tokens * bytes_per_token, offset * bytes_per_token)
        if len(payload) != n_tokens * bytes_per_token:
            raise OSError(f"a shard of {self.folder} is shorter than its index says")
        return payload

    def _read(
        self, locations: pa.RecordBatch, schema: OutputSchema
    ) -> Iterator[pa.RecordBatch]:
        shards, offsets, lengths = (
            locations[name].to_numpy() for name in LOCATION_COLUMNS
        )
        runs = run_bounds(shards, np.cumsum(lengths) // TOKENS_PER_BATCH)
        for run in itertools.starmap(slice, itertools.pairwise(runs.tolist())):
            with _open_input(self.folder, self.shards[shards[run.start]]) as shard:
                spans = zip(offsets[run].tolist(), lengths[run].tolist())
                payloads = [self._payload(shard, *span) for span in spans]
            yield schema.batch(
                doc_id=locations["doc_id"][run],
                copy=locations["copy"][run],
                start=self.starts[shards[run.start]] + offsets[run],
                n_tokens=lengths[run],
                ids=[
                    np.frombuffer(raw, self.id_type).astype("<u4").tobytes()
                    for raw in payloads
                ],
            )


def _range_partition_by_id(docs: DataFrame, work: Workspace) -> DataFrame:
    """Sort documents into balanced ``doc_id`` ranges, splitting heavily duplicated rows across them."""
    df = select_id_and_bytes(docs)
    sort_keys = ["doc_id", xxhash64("text")]
    if HotKeySalts.find(df.select("doc_id"), "doc_id").counts:
        # Identical rows need a row id as a tiebreaker. Materialize it so it is stable across passes.
        df = work.save(df.withColumn("number", monotonically_increasing_id()))
        sort_keys.append("number")
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _write_shards(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, id_type: str
) -> DataFrame:
    """Tokenize each partition, stream it to a shard, and return each document's location."""
    schema = OutputSchema(f"doc_id long, file string, row long, {LOCATION_SCHEMA}")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = _attempt_file_name(shard, "ids")
        n_rows = 0
        n_tokens = 0
        with _open_output(folder, file_name) as output:
            for chunk in itertools.chain([first_chunk], chunks):
                ids, bounds = vocabulary.encode(chunk["text"])
                output.write(ids.astype(id_type).tobytes())
                yield schema.batch(
                    doc_id=chunk["doc_id"],
                    file=pa.repeat(file_name, len(chunk)),
                    row=n_rows + np.arange(len(chunk)),
                    shard=pa.repeat(shard, len(chunk)),
                    offset=n_tokens + bounds[:-1],
                    n_tokens=np.diff(bounds),
                )
                n_rows, n_tokens = n_rows + len(chunk), n_tokens + len(ids)

    return docs.mapInArrow(write_shard, schema.spark)


def _with_copy_numbers(entries: DataFrame, shard_row_offsets: np.ndarray) -> DataFrame:
    """Add ``copy``, each row's offset within the contiguous run of rows sharing its ``doc_id``."""
    numbered = entries.withColumn(
        "row", col("row") + lit(shard_row_offsets)[col("shard")]
    )
    first_rows = numbered.groupBy("doc_id").agg(
        F.min("row").alias("first"), count("*").alias("n")
    )
    join_key = array("doc_id").alias("key")
    duplicates = first_rows.filter(col("n") > 1).select(join_key, "first")
    copy = coalesce(col("row") - col("first"), lit(0)).alias("copy")
    return skew_lookup_join(
        numbered.select("*", join_key), duplicates, "key", "left"
    ).select("doc_id", copy, *LOCATION_COLUMNS)


def _write_index(
    entries: DataFrame, folder: str, n_partitions: int
) -> list[str | None]:
    schema = OutputSchema("part int, file string")

    def write_partition(group_key: tuple, rows: pa.Table) -> pa.Table:
        keys = _key_matrix(rows["doc_id"], rows["copy"])
        perfect_hash = PerfectHash.build(keys)
        slot_ids = perfect_hash.slots(keys)
        slots = np.empty(len(keys), SLOT_DTYPE)
        slots["fingerprint"][slot_ids] = hash_keys(keys, FINGERPRINT_SEED)
        for column in LOCATION_COLUMNS:
            slots[column][slot_ids] = rows[column].to_numpy()
        file_name = _attempt_file_name(group_key[0].as_py(), "index")
        header = perfect_hash.to_bytes()
        with _open_output(folder, file_name) as output:
            output.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
        return schema.table(part=[group_key[0].as_py()], file=[file_name])

    partitions = entries.withColumn("part", _partition_column(n_partitions)).groupBy(
        "part"
    )
    file_names = dict(partitions.applyInArrow(write_partition, schema.spark).collect())
    return [file_names.get(partition_id) for partition_id in range(n_partitions)]


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    work: Workspace,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize all documents into a new store. ``folder`` must not exist yet.

    Texts are shuffled once, into ``doc_id`` order, and tasks write shards and index partitions in
    parallel. A null or empty text is stored as just the end-of-document token. Rows that share a
    ``doc_id`` are all stored, ordered by text hash. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    ship_library(spark)
    folder = files.qualify_path(spark, folder)
    id_type = "<u2" if vocabulary.n_ids <= 2**16 else "<u4"
    locations = work.save(
        _write_shards(_range_partition_by_id(docs, work), vocabulary, folder, id_type)
    )
    totals = locations.groupBy("shard", "file").agg(count("*"), F.sum("n_tokens"))
    stats_by_shard = {shard: stats for shard, *stats in totals.collect()}
    shards = [
        stats_by_shard.get(shard, (None, 0, 0))
        for shard in range(max(stats_by_shard, default=0) + 1)
    ]
    file_names, row_counts, token_counts = zip(*shards)

    entries = work.save(_with_copy_numbers(locations, lengths_to_bounds(row_counts)))
    entries.select("doc_id", "copy").write.parquet(files.child(folder, KEYS))
    index_parts = _write_index(
        entries, folder, max(1, math.ceil(sum(row_counts) / keys_per_part))
    )
    work.release(locations, entries)

    store = TokenStore(
        folder,
        id_type,
        list(file_names),
        lengths_to_bounds(token_counts)[:-1].tolist(),
        index_parts,
    )
    metadata = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    with _open_output(folder, MANIFEST) as manifest:
        manifest.write(json.dumps(metadata).encode())
    return store
