"""The main job with checkpointing, so that a new process can resume an interrupted run."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.flow import (
    DAMPING,
    ITERATIONS,
    RESET,
    ScorePropagator,
    ScoreSpec,
    validate_iterations,
)
from linkloom.operators.rank import build_dump_state, merged_pages, project_ranks
from linkloom.runtime import files
from linkloom.runtime.workspace import Workspace, shared_root
from linkloom.sources.graph_files import read_graph, write_graph
from linkloom.sources.ranking_files import write_ranking
from linkloom.sources.text import Paths, check_no_path_overlap, scan_pages, split_paths

ITERATION_MARKER = "_ITERATION-"
FINISHED_MARKER = "_FINISHED"


@dataclass
class RestartableRanking:
    """The main job, checkpointing its state as a Parquet graph after every iteration.

    Checkpoints alternate between two folders in ``progress_dir`` (by default the session's shared
    folder), so the last complete one stays intact while the next is written. A checkpoint is
    committed once its iteration marker file exists. Folder names include a hash of the paths and
    settings, so a job with a different configuration never resumes from them.
    """

    spark: SparkSession
    inputs: Paths
    output: str
    progress_dir: str | None = None
    iterations: int = ITERATIONS
    damping: float = DAMPING
    reset: float = RESET
    single_file: bool = True
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    @cached_property
    def _stem(self) -> str:
        paths = [
            files.qualify_path(self.spark, p)
            for p in (*split_paths(self.inputs), self.output)
        ]
        job_key = json.dumps([paths, self.iterations, self.damping, self.reset])
        name = f"ranking-{hashlib.sha256(job_key.encode()).hexdigest()[:20]}"
        return files.child(self.progress_dir or shared_root(self.spark), name)

    def save_folder(self, iteration: int) -> str:
        """Return the checkpoint folder for an iteration."""
        return f"{self._stem}-{'odd' if iteration % 2 else 'even'}"

    def _iteration_in(self, folder: str) -> int:
        names = files.list_names(self.spark, folder)
        markers = [name for name in names if name.startswith(ITERATION_MARKER)]
        if not markers or FINISHED_MARKER in names:
            return 0
        return int(markers[0].removeprefix(ITERATION_MARKER))

    def last_complete(self) -> int:
        """Return the latest iteration with a committed checkpoint, or 0 if there is none."""
        return max(self._iteration_in(self.save_folder(parity)) for parity in (0, 1))

    def _load(self, iteration: int) -> DataFrame:
        return read_graph(self.spark, [self.save_folder(iteration)])

    def _save(self, state: DataFrame, iteration: int) -> None:
        folder = self.save_folder(iteration)
        write_graph(state, folder)
        self._written.add(folder)
        files.touch(self.spark, files.child(folder, f"{ITERATION_MARKER}{iteration}"))
        self._retire(iteration - 1)

    def _retire(self, iteration: int) -> None:
        """Delete a checkpoint if this instance wrote it; otherwise only mark it as finished."""
        folder = self.save_folder(iteration)
        if folder in self._written:
            files.delete_owned_path(self.spark, folder)
            self._written.remove(folder)
        elif files.exists(self.spark, folder):
            files.touch(self.spark, files.child(folder, FINISHED_MARKER))

    def advance_to(self, target_iteration: int) -> None:
        """Run and checkpoint through ``target_iteration``. Only iteration 1 reads the dump."""
        validate_iterations(target_iteration)
        n_completed = self.last_complete()
        if n_completed >= target_iteration:
            return
        with Workspace(self.spark) as work:
            if n_completed:
                # The cached links must stay recomputable after their checkpoint is overwritten.
                state = work.save(self._load(n_completed))
            else:
                lines = scan_pages(self.spark, self.inputs).select("value")
                check_no_path_overlap(lines, self.output)
                state = build_dump_state(lines, work)
            with merged_pages(state, work) as pages:
                propagator = ScorePropagator(
                    pages, [ScoreSpec("rank", self.damping, self.reset)], work
                )
                for iteration in range(n_completed + 1, target_iteration + 1):
                    self._save(
                        propagator.receive(pages.rows, propagator.send(state)),
                        iteration,
                    )
                    state = self._load(iteration)

    def run(self) -> int:
        """Finish the job, write the ranking and return the iteration it resumed from."""
        resumed_after = self.last_complete()
        self.advance_to(self.iterations)
        ranking = project_ranks(self._load(self.iterations))
        check_no_path_overlap(ranking, self.output)
        write_ranking(ranking, self.output, self.single_file)
        for iteration in (self.iterations - 1, self.iterations):
            self._retire(iteration)
        return resumed_after
