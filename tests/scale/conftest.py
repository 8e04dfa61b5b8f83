"""Fixtures for tracking a job's shuffle disk usage and output row counts."""

from pathlib import Path

import pytest


class ShuffleTracker:
    """Record shuffle bytes on disk and the output row count after each workspace write."""

    def __init__(self, work):
        disk_manager = (
            work.spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
        )
        self._work = work
        self._folders = [Path(name) for name in disk_manager.localDirsString()]
        self._older, self._sizes = self._files(), {}
        self.on_disk, self.rows = [], []

    def _files(self):
        return {
            file
            for local_dir in self._folders
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def watching(self, write):
        def tracked_write(df, **metrics):
            written_df, sizes = write(df, **metrics), {}
            for file in self._files() - self._older:
                try:
                    sizes[file] = file.stat().st_size
                except FileNotFoundError:
                    continue
            self._sizes.update(sizes)
            self.on_disk.append(sum(sizes.values()))
            self.rows.append(self._work.count(written_df))
            return written_df

        return tracked_write

    @property
    def shuffled(self):
        return sum(self._sizes.values())


@pytest.fixture
def watch(work, monkeypatch):
    """Return a function that attaches a new ShuffleTracker to the workspace."""

    def start_tracking():
        tracker = ShuffleTracker(work)
        for name in ("save", "cut"):
            monkeypatch.setattr(work, name, tracker.watching(getattr(work, name)))
        return tracker

    return start_tracking
