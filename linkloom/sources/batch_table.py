"""A Parquet table that is updated in numbered batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkloom.runtime import files
from linkloom.runtime.frames import empty_frame

BATCH = "batch"
MERGED = "merged"
SNAPSHOT = "snapshot"
FOLDERS_PER_MERGE = 8


class _BatchFolder(NamedTuple):
    """A folder covering batches ``first`` to ``last``, after ``tier`` rounds of compaction."""

    name: str
    last: int
    first: int
    tier: int

    @classmethod
    def named(cls, name: str) -> _BatchFolder:
        kind, last, *first_and_tier = name.split("-")
        defaults_by_kind = {BATCH: (last, 0), SNAPSHOT: (-1, -1)}
        return cls(
            name, int(last), *map(int, defaults_by_kind.get(kind, first_and_tier))
        )

    @classmethod
    def new(cls, kind: str, last: int, *first_and_tier: int) -> _BatchFolder:
        return cls.named("-".join([kind, f"{last:010d}", *map(str, first_and_tier)]))


class BatchTable:
    """Stores each batch in its own folder, so update cost is proportional to the batch size.

    ``merge`` reduces stored rows to the table's current rows, for example by keeping the latest
    record per key. It must accept its own output. Without it, batches are simply appended. Tiered
    compaction merges folders of one tier into a single folder of the next, so a row is rewritten
    only a logarithmic number of times.

    A folder is visible only once it is marked complete, and a complete batch is never overwritten,
    so retrying a batch after a failure is idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._folders_per_merge = folders_per_merge
        self._written: set[str] = set()

    def _location(self, folder: _BatchFolder) -> str:
        return files.child(self._path, folder.name)

    def _complete(self) -> list[_BatchFolder]:
        names = files.list_complete_folders(self._spark, self._path)
        return [
            _BatchFolder.named(n)
            for n in names
            if n.partition("-")[0] in (BATCH, MERGED, SNAPSHOT)
        ]

    def _current(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the fewest folders that cover every batch exactly once, newest first."""
        active_folders = []
        upper_bound = math.inf if before is None else before
        for folder in sorted(
            self._complete(), key=lambda folder: (-folder.last, folder.first)
        ):
            if folder.last < upper_bound:
                active_folders.append(folder)
                upper_bound = folder.first
        return active_folders

    def _stored(self, folders: list[_BatchFolder]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._location, folders)
        )

    def _merged(self, folders: list[_BatchFolder]) -> DataFrame:
        return (
            self._merge(self._stored(folders)) if self._merge else self._stored(folders)
        )

    def _store(self, rows: DataFrame, folder: _BatchFolder) -> None:
        rows.write.mode("overwrite").parquet(self._location(folder))
        files.mark_complete(self._spark, self._location(folder))
        self._written.add(self._location(folder))

    def _retire(self) -> None:
        """Delete folders this instance wrote that an earlier compaction or snapshot superseded."""
        for path in self._written.intersection(self.superseded()):
            files.delete_owned_path(self._spark, path)
            self._written.remove(path)

    def _compact(self, before: int) -> None:
        while True:
            candidates = self._current(before)[: self._folders_per_merge]
            if (
                len(candidates) < self._folders_per_merge
                or candidates[0].tier != candidates[-1].tier
            ):
                return
            if candidates[0].tier == 0:
                self._retire()
            target = _BatchFolder.new(
                MERGED, candidates[0].last, candidates[-1].first, candidates[0].tier + 1
            )
            self._store(self._merged(candidates), target)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read. This instance deletes only those it wrote."""
        return sorted(map(self._location, set(self._complete()) - set(self._current())))

    def next_batch_id(self) -> int:
        """Return the ID following the last complete batch, or 0 if there is none."""
        return max((folder.last for folder in self._complete()), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already complete, and return its stored rows."""
        folder = _BatchFolder.new(BATCH, batch_id)
        if files.is_complete(self._spark, self._location(folder)):
            # A streaming query only commits state for a replayed batch if the batch is evaluated.
            rows.write.format("noop").mode("append").save()
        else:
            self._compact(batch_id)
            self._store(rows, folder)
        return self._stored([folder])

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Atomically replace the table with a snapshot of ``rows`` as of ``batch_id``.

        Newly superseded folders are retained until the next cleanup, for in-flight readers.
        """
        folder = _BatchFolder.new(SNAPSHOT, batch_id)
        if not files.is_complete(self._spark, self._location(folder)):
            self._retire()
            self._store(rows, folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were ``before`` the latest batch."""
        folders = self._current(before)
        return (
            self._merged(folders) if folders else empty_frame(self._spark, self._schema)
        )
