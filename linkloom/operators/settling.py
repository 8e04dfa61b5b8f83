"""PageRank iterated to convergence, from scratch or warm-started from a previous ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from linkloom.operators.flow import (
    DAMPING,
    CHECKPOINT_INTERVAL,
    RESET,
    ScorePropagator,
    ScoreSpec,
)
from linkloom.operators.numbering import IndexedGraph
from linkloom.operators.rank import merge_duplicate_pages, project_ranks
from linkloom.runtime.skew import PartitionedJoinSide
from linkloom.runtime.workspace import Workspace

TOLERANCE = 0.001
MAX_ITERATIONS = 500


class NotConvergedError(RuntimeError):
    """Raised when ranks do not converge within the iteration limit."""


def explode_self_and_links(is_active: Column) -> Column:
    """Generate ``slot`` and ``title`` rows for the page (slot 0) and, if active, its links."""
    links = when(is_active, col("links")).otherwise(array())
    return posexplode(array_prepend(links, col("title"))).alias("slot", "title")


def _first_iteration(
    pages: PartitionedJoinSide, initial_ranks: DataFrame | None, work: Workspace
) -> DataFrame:
    """Return each page's ``rank`` after one iteration, with the rank delta as ``pending``."""
    if initial_ranks is None:
        return pages.rows.select(
            "title", lit(RESET).alias("rank"), lit(RESET).alias("pending")
        )
    state = pages.join(initial_ranks, "left").fillna(0.0, ["rank"])
    propagator = ScorePropagator(pages, [ScoreSpec()], work)
    updated = propagator.receive(
        state.select("title", col("rank").alias("before")), propagator.send(state)
    )
    return updated.select(
        "title", "rank", (col("rank") - col("before")).alias("pending")
    )


def rank_converged(
    graph: DataFrame,
    work: Workspace,
    initial_ranks: DataFrame | None = None,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[DataFrame, int]:
    """Run PageRank until every rank's relative error is guaranteed to be within ``tolerance``.

    Returns the ranking and the iteration count. Pass ``initial_ranks`` to warm-start the run.

    Each page propagates only its rank delta, accumulating it as a residual until its magnitude
    exceeds ``tolerance * RESET``. Converged regions of the graph become inactive, and in a warm
    start after a few edits most pages never become active.

    The exact ranks result from propagating an input of RESET per page, and the error is the result
    of propagating the residuals. Once all pages are inactive, each page's error is therefore at
    most ``tolerance`` times its rank. Between checkpoints, pages that neither send nor receive
    updates stay cached and are not shuffled.
    """
    residual = col("pending")
    is_self = col("slot") == 0
    is_active = F.abs(residual) > tolerance * RESET
    share = try_divide(residual * DAMPING, size("links")).alias("share")
    message_columns = [
        "rank",
        when(~is_active, residual).otherwise(0.0).alias("held"),
        share,
    ]
    aggregates = [
        F.sum(when(is_self, 0.0).otherwise(col("share"))).alias("received"),
        F.max(when(is_self, col("rank"))).alias("own_rank"),
        F.max(when(is_self, col("held"))).alias("own_pending"),
    ]
    updated_columns = [
        (coalesce(f"own_{name}", name) + coalesce("received", lit(0.0))).alias(name)
        for name in ("rank", "pending")
    ]
    slots = explode_self_and_links(is_active)

    indexed_graph = IndexedGraph.save(
        merge_duplicate_pages(graph.dropna(subset="title")), work
    )
    initial_ranks = (
        None
        if initial_ranks is None
        else indexed_graph.numbered(project_ranks(initial_ranks))
    )
    with work.looping(indexed_graph.size):
        pages = PartitionedJoinSide.of_aggregate(
            indexed_graph.lists(work), "title", work
        )
        state, n_iterations, prev_frames = (
            _first_iteration(pages, initial_ranks, work),
            1,
            [],
        )
        while True:
            state = work.cut(state, unsettled=count_if(is_active))
            work.release(*prev_frames)
            n_active = work.measure(state, "unsettled")
            if not n_active:
                return project_ranks(indexed_graph.titled(state)), n_iterations
            if n_iterations >= max_iterations:
                raise NotConvergedError(
                    f"{n_active} ranks still change after {n_iterations} iterations"
                )
            cached_state = PartitionedJoinSide.of_aggregate(
                state.repartition("title"), "title", work
            )
            prev_frames, state = [cached_state.rows, state], cached_state.rows.filter(
                is_active
            )
            for n_remaining in reversed(
                range(min(CHECKPOINT_INTERVAL, max_iterations - n_iterations))
            ):
                updates = (
                    pages.join(state)
                    .select(slots, *message_columns)
                    .groupBy("title")
                    .agg(*aggregates)
                )
                state = cached_state.join(
                    updates, "inner" if n_remaining else "left"
                ).select("title", *updated_columns)
                n_iterations += 1
