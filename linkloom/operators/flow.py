"""The PageRank loop shared by all rankings: propagate scores, sum per target and apply damping.

Links are partitioned by source once and cached. Each iteration then needs one shuffle, and
map-side aggregation means that a hub receives only one row per task. Multiple scores can be
propagated in the same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, size, try_divide

from linkloom.runtime.skew import PartitionedJoinSide
from linkloom.runtime.workspace import Workspace

# PageRank defaults. RESET is not normalized by the page count, so ranks do not sum to one.
ITERATIONS = 10
DAMPING = 0.85
RESET = 0.15

# Iterations chained into one query plan. This also limits recomputation after executor loss.
CHECKPOINT_INTERVAL = 10
# Maximum scores propagated together. Wider rows generate code too large to JIT-compile well.
SCORES_PER_LOOP = 16


@dataclass(frozen=True)
class ScoreSpec:
    """A score column that each iteration sets to ``reset + damping * sum(contributions)``."""

    name: str = "rank"
    damping: float = DAMPING
    reset: float | Column = RESET

    @property
    def mass(self) -> str:
        """The name of the column that holds the sum of incoming contributions."""
        return f"{self.name}_mass"

    def damped(self, mass: Column) -> Column:
        """Apply damping and reset to ``mass``, treating null (no contributions) as zero."""
        return coalesce(mass, lit(0.0)) * self.damping + self.reset


class ScorePropagator:
    """Propagate scores along cached links. Use inside ``Workspace.looping``.

    A sender row has a ``title`` and either ``links``, which split its score equally, or a single
    ``target``, which receives ``weight / out_weight`` of it. *Mass* refers to a DataFrame of
    contributions summed per target.
    """

    def __init__(
        self, senders: PartitionedJoinSide, scores: Sequence[ScoreSpec], work: Workspace
    ) -> None:
        self._senders = senders
        self._scores = scores
        self._work = work
        self._damped = {score.name: score.damped(col(score.mass)) for score in scores}
        self._sums = [F.sum(score.name).alias(score.mass) for score in scores]
        if "links" in senders.rows.columns:
            self._route = col("links")
            self._slots = explode("links")
            fraction = try_divide(lit(1.0), size("links"))
        else:
            self._route = col("target").alias("title")
            self._slots = None
            fraction = col("weight") / col("out_weight")
        self._held_shares = [
            (col(name) * fraction).alias(name) for name in self._damped
        ]
        self._new_shares = [
            (value * fraction).alias(name) for name, value in self._damped.items()
        ]

    def _sum_shares(self, df: DataFrame, contribution_cols: list[Column]) -> DataFrame:
        contributions = df.select(self._route, *contribution_cols)
        if self._slots is not None:
            contributions = contributions.withColumn("title", self._slots)
        return contributions.groupBy("title").agg(*self._sums)

    def send(self, scored_senders: DataFrame) -> DataFrame:
        """Compute the mass per target from sender rows that already have score columns."""
        return self._sum_shares(scored_senders, self._held_shares)

    def advance(self, mass: DataFrame, iterations: int) -> DataFrame:
        """Run the given number of iterations and return the resulting mass."""
        last_checkpoint = None
        for iteration in range(1, iterations + 1):
            mass = self._sum_shares(self._senders.join(mass, "left"), self._new_shares)
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                mass = self._work.cut(mass)
                self._work.release(last_checkpoint)
                last_checkpoint = mass
        return mass

    def receive(self, pages: DataFrame, mass: DataFrame) -> DataFrame:
        """Compute scores for ``pages`` from ``mass``, discarding mass sent to other targets."""
        pages_with_mass = pages.join(mass.hint("shuffle_hash"), "title", "left")
        return pages_with_mass.withColumns(self._damped).drop(
            *(score.mass for score in self._scores)
        )


def validate_iterations(iterations: int, minimum: int = 1) -> None:
    """Raise ``ValueError`` if ``iterations`` is less than ``minimum``."""
    if iterations < minimum:
        raise ValueError(f"iterations must be at least {minimum}, not {iterations}")


def propagate_scores(
    pages: DataFrame,
    edges: DataFrame,
    scores: Sequence[ScoreSpec],
    work: Workspace,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Propagate scores over weighted edges and return ``pages`` with their final scores.

    ``pages`` has one row per ``title``, with its ``out_weight``, the initial value of each score
    and any column used by a reset expression. ``edges`` has ``title``, ``target`` and an optional
    ``weight``, which defaults to 1.
    """
    validate_iterations(iterations)
    n_edges = work.count(edges)
    if "weight" not in edges.columns:
        edges = edges.withColumn("weight", lit(1))
    with work.looping(n_edges + work.count(pages)):
        positive_edges = edges.filter(col("weight") > 0).select(
            "title", "target", "weight"
        )
        senders = PartitionedJoinSide.partition(
            positive_edges, "title", n_edges, work, attach=pages
        )
        propagator = ScorePropagator(senders, scores, work)
        mass = propagator.advance(propagator.send(senders.rows), iterations - 1)
        return work.save(propagator.receive(pages, mass))
