"""Approximate metrics over all-pairs distances, which are too large to materialize."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from linkloom.functions.numbers import ratio_or_zero
from linkloom.operators.edges import SimpleGraph, with_occurrence_count
from linkloom.operators.traversal import (
    STEPS_PER_BURST,
    doubled,
    least_values,
    messaging,
    receiver,
)
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import FULL_PARTITION_ROWS, PROMPT_CLEANUP, Workspace

# 2**10 registers: a standard error of 3.3% in 1 KB per page. Small cardinalities are almost exact.
BALL_SKETCH_BITS = 10
# For partition sizing, a row with a sketch counts as roughly this many plain rows.
SKETCH_ROW_WEIGHT = 24
# A partition's sketches then fit in memory, so Spark can avoid sort-based aggregation.
MERGE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        FULL_PARTITION_ROWS // SKETCH_ROW_WEIGHT
    )
}
# After this many batches of iterations only chains remain, so sketches also use shortcut edges.
# Shortcuts double in length every few batches and never exceed 1/12 of the distance covered.
BURSTS_OF_SINGLE_CLICKS = 6
BURSTS_PER_DOUBLING = 2
# Once the active fraction falls below this, skip inactive sketches until they receive a message.
RESTING_BELOW = 0.02


def _init_hll_sketches(graph: SimpleGraph) -> DataFrame:
    """Build the initial state, in which each page's sketch contains only that page.

    ``ball`` is a HyperLogLog sketch of the pages known to reach the page (Boldi and Vigna, 2013).
    ``size`` is its maximum ``estimate`` so far, ``gain`` and ``distance`` describe its latest
    increase, and ``harmonic`` is the running sum of gain divided by distance.
    """
    sketches = graph.pages.groupBy("id").agg(
        hll_sketch_agg("title", BALL_SKETCH_BITS).alias("ball")
    )
    counts = dict.fromkeys(("estimate", "size", "gain"), lit(1).cast("long"))
    sums = dict.fromkeys(("distance", "harmonic"), lit(0.0))
    return sketches.withColumns({**counts, **sums, "active": lit(True)})


@contextmanager
def _growing_balls(
    edges: DataFrame, ids: DataFrame, n_rows: int, work: Workspace
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Yield a function that iteratively propagates changed sketches along edges with a ``length``.

    With unit-length edges, all messages in an iteration have the same distance. With shortcuts,
    the distance is approximated by a weighted harmonic mean of the incoming distances, favouring
    large gains and especially long edges.

    An iteration sends up to one sketch per edge, so its shuffle files and the previous state are
    released before the next one starts. The returned state has ``active`` and ``pairs`` metrics.
    """
    is_self = col("own")
    state_cols = ("estimate", "size", "distance", "harmonic")
    state_aggs = [F.max(when(is_self, col(name))).alias(name) for name in state_cols]
    weight = when(~is_self, greatest("gain", lit(1)) * F.pow("length", 4))
    mean_distance = F.sum(weight) / F.sum(weight / (col("distance") + col("length")))
    sketch = hll_union_agg("ball")
    sketch_aggs = [
        sketch.alias("ball"),
        hll_sketch_estimate(sketch).alias("fresh"),
        mean_distance.alias("far"),
    ]
    has_changed = col("fresh") != col("estimate")
    size = greatest("fresh", "size")
    gain = size - col("size")
    updates = {
        "active": has_changed,
        "harmonic": col("harmonic") + ratio_or_zero(gain, col("far")),
        "distance": coalesce(when(has_changed, col("far")), "distance"),
        "estimate": col("fresh"),
        "size": size,
        "gain": gain,
    }
    should_send = is_self | col("active")
    metrics = {"active": count_if("active"), "pairs": F.sum(col("size") - 1.0)}
    settings = MERGE_SETTINGS | PROMPT_CLEANUP
    with messaging(edges, ids, SKETCH_ROW_WEIGHT * n_rows, work, settings) as routes:

        def step(state: DataFrame) -> DataFrame:
            messages = routes.join(state).filter(should_send).groupBy(receiver())
            return work.cut(
                messages.agg(*sketch_aggs, *state_aggs).withColumns(updates), **metrics
            )

        def add_inactive_receivers(state: DataFrame, inactive: DataFrame) -> DataFrame:
            receiver_ids = (
                routes.join(state.filter("active")).select(receiver()).distinct()
            )
            receiver_ids = receiver_ids.join(state, "id", "anti").hint("shuffle_hash")
            return state.union(inactive.join(receiver_ids, "id", "semi")).repartition(
                "id"
            )

        def propagate(state: DataFrame, n_steps: int) -> DataFrame:
            inactive = None
            for n_remaining in reversed(range(n_steps)):
                working_set = (
                    state
                    if inactive is None
                    else add_inactive_receivers(state, inactive)
                )
                previous_state, state = state, step(working_set)
                work.release(previous_state)
                n_active = work.measure(state, "active")
                if not (n_active and n_remaining):
                    break
                if inactive is None and n_active < RESTING_BELOW * work.count(state):
                    inactive, state = state, state.filter("active")
            if inactive is None:
                return state
            unchanged = inactive.join(state.hint("shuffle_hash"), "id", "anti")
            full_state = work.save(state.union(unchanged), **metrics)
            work.release(state, inactive)
            return full_state

        yield propagate


def _unit_length_edges(graph: SimpleGraph) -> DataFrame:
    return graph.edges.withColumn("length", lit(1).cast("long"))


def distance_profile(
    graph: SimpleGraph, work: Workspace, max_hops: int = 10
) -> DataFrame:
    """Estimate the number of ordered page pairs (``approx_pairs``) within 1 to ``max_hops`` hops."""
    pair_counts, state = [], _init_hll_sketches(graph)
    with _growing_balls(
        _unit_length_edges(graph), graph.pages, graph.n_edges + graph.n_pages, work
    ) as propagate:
        for _ in range(max_hops):
            state = propagate(state, 1)
            pair_counts.append(work.measure(state, "pairs") or 0.0)
    return work.spark.range(max_hops, numPartitions=1).select(
        (col("id") + 1).cast("int").alias("hops"),
        lit(pair_counts)[col("id").cast("int")].alias("approx_pairs"),
        lit(graph.n_pages).cast("long").alias("n_pages"),
    )


def _finish_along_chains(
    graph: SimpleGraph, state: DataFrame, work: Workspace
) -> DataFrame:
    """Run to convergence using shortcut edges, skipping pages unreachable from any active page."""
    active_pages = state.filter("active").withColumn("value", lit(0))
    routes = graph.edges.withColumn("length", lit(0))
    reachable = least_values(
        routes, active_pages, graph.n_edges, work, shortcuts_after=1
    )
    reachable = work.save(reachable.select("id"))
    converged = work.save(state.select("id", "harmonic").join(reachable, "id", "anti"))
    state = state.join(reachable, "id", "semi")
    edges = work.save(
        skew_lookup_join(
            _unit_length_edges(graph), reachable.toDF("src"), "src", "semi"
        )
    )
    shortcuts = doubled(edges, work)
    while True:
        if work.count(shortcuts):
            shortcuts = doubled(shortcuts, work)
            previous_edges = edges
            edges = work.save(edges.unionByName(shortcuts))
            work.release(previous_edges)
        with _growing_balls(
            edges, reachable, work.count(edges) + work.count(reachable), work
        ) as propagate:
            state = propagate(state, BURSTS_PER_DOUBLING * STEPS_PER_BURST)
        if not work.measure(state, "active"):
            return converged.union(state.select("id", "harmonic"))


def harmonic_centrality(graph: SimpleGraph, work: Workspace) -> DataFrame:
    """Estimate each page's ``approx_centrality``: the sum of 1/distance over pages reaching it."""
    with _growing_balls(
        _unit_length_edges(graph), graph.pages, graph.n_edges + graph.n_pages, work
    ) as propagate:
        state = propagate(
            _init_hll_sketches(graph), BURSTS_OF_SINGLE_CLICKS * STEPS_PER_BURST
        )
    if work.measure(state, "active"):
        state = _finish_along_chains(graph, state, work)
    pages = with_occurrence_count(graph.pages, graph.edges.select("dst"), "in_pages")
    # The exact in-degree provides a lower bound for the estimate.
    centrality = greatest("harmonic", "in_pages").alias("approx_centrality")
    return pages.join(state.select("id", "harmonic"), "id").select(
        "title", "in_pages", centrality
    )
