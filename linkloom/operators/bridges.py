"""Betweenness centrality: how many shortest paths pass through each page.

A *visit* is a page ``src`` within one ``search``. Visits are stored and shuffled *packed*: one row
per page, with an array of ``searches`` and parallel arrays of their values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sqrt,
    when,
    xxhash64,
)

from linkloom.operators.components import weak_components
from linkloom.operators.edges import (
    SimpleGraph,
    reverse_edges,
    join_endpoint_attributes,
)
from linkloom.operators.traversal import layered, least_values, sums_along
from linkloom.runtime.frames import empty_frame
from linkloom.runtime.ordering import with_position
from linkloom.runtime.skew import PartitionedJoinSide, HotKeySalts, skew_lookup_join
from linkloom.runtime.workspace import FULL_PARTITION_ROWS, PROMPT_CLEANUP, Workspace

ERROR = 0.05
CONFIDENCE = 0.95
FIRST_PIVOTS = 160
# Number of concurrent searches. A bitset records which of them have visited a page.
SEARCHES_PER_BATCH = 256
SEEN = [f"seen_{word}" for word in range(SEARCHES_PER_BATCH // 64)]
# A search sends one value along every edge. To bound disk usage on large graphs, a batch is split
# into sub-batches that send about this many per core. This does not affect the pivots or result.
VALUES_PER_CORE = 200_000_000
MIN_SEARCHES_PER_PART = 16
# Checkpoint interval for the visited bitsets. In between, they are derived from the BFS levels.
LEVELS_PER_CUT = 2
# Searches that go deeper than this are following long chains, so they switch to pointer jumping.
LEVELS_BEFORE_DOUBLING = 32
UNSORTED_GROUPS_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def _search_bit_mask() -> Column:
    return expr("shiftleft(1L, search % 64)")


def _is_unvisited() -> Column:
    """Check that the bit for the row's ``search`` is not set in its SEEN columns."""
    words = [when(expr("search >> 6") == i, col(name)) for i, name in enumerate(SEEN)]
    return coalesce(*words, lit(0)).bitwiseAND(_search_bit_mask()) == 0


def _packed(visits: DataFrame, columns: list[str], *extra_aggs: Column) -> DataFrame:
    arrays = [collect_list(name).alias(name) for name in columns]
    return visits.groupBy("src").agg(
        collect_list("search").alias("searches"), *arrays, *extra_aggs
    )


def _unpacked(pages: DataFrame, name: str) -> DataFrame:
    visits = pages.select("*", posexplode("searches").alias("slot", "search"))
    other_cols = [c for c in pages.columns if c not in ("searches", name)]
    return visits.selectExpr(*other_cols, "search", f"{name}[slot] AS {name}")


def _pack_single_visits(visits: DataFrame, value: Column) -> DataFrame:
    return visits.select("src", array("search"), array(value))


@dataclass(frozen=True)
class _CachedEdges:
    """Cached edges and their ``hubs``: hot keys with too many incoming edges for one task."""

    edges: PartitionedJoinSide
    hubs: HotKeySalts

    @classmethod
    def along(cls, edges: DataFrame, n_edges: int, work: Workspace) -> _CachedEdges:
        hubs = HotKeySalts.find(work.adopt(reverse_edges(edges)), "src", n_edges)
        return cls(PartitionedJoinSide.partition(edges, "src", n_edges, work), hubs)

    def send(self, pages: DataFrame, name: str) -> DataFrame:
        """Send packed values to each edge's destination, pre-aggregating those sent to hubs."""
        messages = self.edges.join(pages).selectExpr("dst AS src", "searches", name)
        if not self.hubs.counts:
            return messages
        hub_messages = _unpacked(messages.filter(self.hubs.is_hot()), name)
        sums = hub_messages.groupBy("src", "search").agg(F.sum(name).alias(name))
        return messages.filter(~self.hubs.is_hot()).union(
            _pack_single_visits(sums, col(name))
        )


def _run_forward_bfs(
    routes: _CachedEdges, sources: DataFrame, work: Workspace
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the packed first visits of each BFS level, with their SEEN bits and ``paths`` counts.

    The second result holds the visited bitsets if the BFS hit LEVELS_BEFORE_DOUBLING, else None.
    """
    word = expr("search div 64")
    paths = F.sum("paths").alias("paths")
    bits = [when(word == i, _search_bit_mask()).otherwise(0) for i in range(len(SEEN))]
    bits = [bit_or(bit).alias(name) for bit, name in zip(bits, SEEN)]
    merged_bits = [bit_or(name).alias(name) for name in SEEN]
    is_unvisited = _is_unvisited()
    new_visits = sources.withColumn("paths", lit(1.0))
    n_visits = F.sum(size("searches"))
    level = work.cut(_packed(new_visits, ["paths"], *bits), visits=n_visits)
    visited = level.select("src", *SEEN)
    levels = []
    last_checkpoint = None
    while work.count(level):
        levels.append(level)
        bitsets = visited.groupBy("src").agg(*merged_bits)
        if len(levels) == LEVELS_BEFORE_DOUBLING:
            bitsets = work.save(bitsets)
            work.release(last_checkpoint)
            return levels, bitsets
        if len(levels) % LEVELS_PER_CUT == 0:
            visited = bitsets = work.cut(bitsets)
            work.release(last_checkpoint)
            last_checkpoint = bitsets
        messages = routes.send(level, "paths").join(
            bitsets.hint("shuffle_hash"), "src", "left"
        )
        new_visits = (
            _unpacked(messages, "paths")
            .filter(is_unvisited)
            .groupBy("src", "search")
            .agg(paths)
        )
        level = work.cut(_packed(new_visits, ["paths"], *bits), visits=n_visits)
        visited = visited.union(level.select("src", *SEEN))
    work.release(last_checkpoint, level)
    return levels, None


def _visit_id(end: str) -> Column:
    """Encode a page id and its search index as a single id."""
    return (col(end) * SEARCHES_PER_BATCH + col("search")).alias(end)


def _remaining_edges(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame, work: Workspace
) -> DataFrame:
    """Return the edges that the searches at ``frontier`` may still traverse, keyed by visit id."""
    searches = lit(
        [search for (search,) in frontier.select("search").distinct().collect()]
    )
    remaining = skew_lookup_join(
        edges, visited.withColumnRenamed("src", "dst"), "dst", "left"
    )
    remaining = remaining.withColumn("search", explode(searches)).filter(
        _is_unvisited()
    )
    page_edges = work.save(
        remaining.select("src", "dst", lit(0).alias("length")).distinct()
    )
    sources = frontier.select(col("src").alias("id"), lit(0).alias("value")).distinct()
    reachable = least_values(
        page_edges, sources, work.count(page_edges), work, shortcuts_after=1
    )
    remaining = skew_lookup_join(
        remaining, work.save(reachable.select(col("id").alias("src"))), "src", "semi"
    )
    return work.save(
        remaining.select(_visit_id("src"), _visit_id("dst"), lit(1).alias("length"))
    )


def _finish_along_chains(
    edges: DataFrame, frontier: DataFrame, distance: int, work: Workspace
) -> DataFrame:
    """Compute ``distance``, ``paths`` and ``onward`` for the frontier and all pages beyond it.

    BFS would take one iteration per edge of a chain. Instead, compute distances first to get the
    shortest-path DAG, then accumulate sums along it. All three double their range each iteration.
    """
    sources = frontier.select(
        _visit_id("src").alias("id"), "paths", lit(distance).alias("value")
    )
    distances = work.save(
        least_values(edges, sources, work.count(edges), work, shortcuts_after=1)
    )
    dag_edges = join_endpoint_attributes(edges, distances, work).filter(
        col("dst_value") == col("src_value") + 1
    )
    dag_edges = work.save(dag_edges.select("src", "dst"))
    visits = distances.toDF("id", "distance")
    initial_paths = (
        visits.join(sources, "id", "left")
        .selectExpr("id", "paths AS value")
        .fillna(0.0)
    )
    visits = visits.join(
        sums_along(dag_edges, initial_paths, work).toDF("id", "paths"), "id"
    )
    per_path = 1 / (col("paths") * col("distance"))
    dependencies = sums_along(
        reverse_edges(dag_edges), visits.withColumn("value", per_path), work
    )
    return work.save(
        visits.join(dependencies, "id").select(
            expr(f"id div {SEARCHES_PER_BATCH}").alias("src"),
            (col("id") % SEARCHES_PER_BATCH).cast("int").alias("search"),
            "distance",
            "paths",
            (col("value") - per_path).alias("onward"),
        )
    )


def _path_credit() -> Column:
    return col("paths") * col("onward") * col("distance")


def _accumulate_backward(
    routes: _CachedEdges, levels: list[DataFrame], last: DataFrame, work: Workspace
) -> list[DataFrame]:
    """Accumulate packed ``credit`` backward from the ``last`` visits, for all levels but the first.

    A visit's ``onward`` is its per-path dependency, summed over its descendants in the
    shortest-path DAG. Each level is released once it has been processed.
    """
    is_own = col("own")
    dependency = col("earned")
    processed = []
    sums = [
        F.sum(when(is_own, dependency)).alias("paths"),
        F.sum(when(is_own, 0.0).otherwise(dependency)).alias("onward"),
    ]
    values = {
        "earned": expr("onward + 1 / (paths * distance)"),
        "credit": _path_credit(),
    }
    successors = _packed(last.withColumns(values), ["earned"])
    in_level = ~_is_unvisited()
    for distance in range(len(levels) - 1, 0, -1):
        level = levels[distance]
        messages = routes.send(successors, "earned").withColumn("own", lit(False))
        messages = messages.union(level.select("src", "searches", "paths", lit(True)))
        messages = messages.join(level.select("src", *SEEN).hint("shuffle_hash"), "src")
        visits = (
            _unpacked(messages, "earned")
            .filter(in_level)
            .groupBy("src", "search")
            .agg(*sums)
        )
        visits = visits.withColumn("distance", lit(distance)).withColumns(values)
        successors = work.cut(_packed(visits, list(values)))
        processed.append(successors)
        work.release(level)
    return processed


def _run_batch(
    totals: DataFrame,
    routes: _CachedEdges,
    back_routes: _CachedEdges,
    pivots: DataFrame,
    work: Workspace,
) -> tuple[DataFrame, int]:
    """Search from and to a batch of pivots. Return the updated totals and the pages-reached count.

    A page's totals are the sum (``credit``) and sum of squares (``square``) of per-pivot credits.
    """
    (*inner, frontier), visited = _run_forward_bfs(
        routes, layered([pivots, pivots], "src"), work
    )
    sizes = [work.measure(level, "visits") for level in (*inner, frontier)]
    visits = _unpacked(frontier.drop(*SEEN), "paths")
    outer = last = visits.withColumns({"onward": lit(0.0), "distance": lit(len(inner))})
    if visited is not None:
        remaining = _remaining_edges(
            routes.edges.rows.select("src", "dst"), visits, visited, work
        )
        outer = _finish_along_chains(remaining, visits, len(inner), work)
        last, sizes[-1] = outer.filter(col("distance") == len(inner)), work.count(outer)
        work.release(visited, remaining)
    processed = _accumulate_backward(back_routes, inner, last, work)
    credits = [level.drop("earned") for level in processed]
    credits = reduce(
        DataFrame.union, credits, _pack_single_visits(outer, _path_credit())
    )
    credits = credits.toDF("src", "searches", "credit").withColumn(
        "id", expr("src div 2")
    )
    credits = _unpacked(credits.repartition("id"), "credit").filter("credit > 0")

    credit = F.sum("credit")
    by_pivot = (
        credits.groupBy("id", "search").agg(credit, credit * credit).drop("search")
    )
    sums = credit.alias("credit"), F.sum("square").alias("square")
    previous = totals
    totals = work.save(totals.union(by_pivot).groupBy("id").agg(*sums))
    work.release(previous, *inner, frontier, outer, *processed)
    return totals, sum(sizes[1:])


def _searches_per_partition(graph: SimpleGraph, work: Workspace) -> int:
    n_values = VALUES_PER_CORE * work.spark.sparkContext.defaultParallelism
    capacity = n_values // max(2 * (graph.n_edges + graph.n_pages), 1)
    return min(max(capacity, MIN_SEARCHES_PER_PART), SEARCHES_PER_BATCH)


def _spread(n_pivots: int) -> Column:
    """Return the sample standard deviation of a page's per-pivot credit."""
    variance = (col("square") - col("credit") ** 2 / max(n_pivots, 1)) / max(
        n_pivots - 1, 1
    )
    return sqrt(greatest(variance, lit(0.0)))


def _starts(pivots: DataFrame, offset: int, n_new: int) -> DataFrame:
    """Select the next ``n_new`` pivots by ``position`` and assign each a ``search`` index."""
    search = col("position") - offset - 1
    batch = pivots.filter(search.between(0, n_new - 1))
    return batch.select(col("id").alias("src"), search.cast("int").alias("search"))


def estimate_betweenness(
    graph: SimpleGraph,
    work: Workspace,
    error: float = ERROR,
    confidence: float = CONFIDENCE,
    first_pivots: int = FIRST_PIVOTS,
    seed: int = 0,
) -> DataFrame:
    """Estimate for each page how many shortest paths between other pages pass through it.

    ``approx_paths`` counts every ordered pair of connected pages once, split evenly over its
    shortest paths. ``path_share`` divides that by the number of such pairs, and ``share_error``
    is the half-width of its confidence interval. For a page on no sampled path, it is the share
    that a sample of this size could have missed, unless the share is known to be exactly 0.

    Paths are counted from and to pivots (Brandes, 2001). Linear scaling weights a page's credit by
    its position along the path, to avoid overestimating a pivot's neighbours (Geisberger, Sanders
    and Schultes, 2008). In a weakly connected component that fits into the first batch of searches,
    every page is a pivot. Elsewhere ``first_pivots`` are sampled at random, and sampling continues
    until the largest margin of error, by the normal approximation at the given ``confidence``, is
    at most ``error`` times the largest share. With an ``error`` of 0 the result is exact.
    """
    components = weak_components(graph, work)
    is_small = col("n_pages") <= min(first_pivots, SEARCHES_PER_BATCH)
    pages = work.save(
        graph.pages.join(components, "title"), n_large=count_if(~is_small)
    )
    n_large = work.measure(pages, "n_large") or 0
    pivots = pages.filter(~is_small).select("id", "title")
    pivots = with_position(pivots, [xxhash64(lit(seed), "title"), "title"], work)
    exact_pivots = pages.filter(is_small & (col("n_pages") > 1))
    exact_pivots = with_position(exact_pivots, ["id"], work, within=["component"])
    exact_pivots = work.save(exact_pivots, largest=F.max("position"))
    edges = layered([graph.edges, reverse_edges(graph.edges)], "src", "dst")
    exact = totals = empty_frame(work.spark, "id BIGINT, credit DOUBLE, square DOUBLE")
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    n_pivots = 0
    n_reached = 0
    n_exact = 0
    n_target = first_pivots if error else n_large
    batch_size = _searches_per_partition(graph, work)
    # A partition's visits fit in memory, so packing need not fall back to sort-based aggregation.
    settings = {
        UNSORTED_GROUPS_SETTING: str(2 * FULL_PARTITION_ROWS // batch_size),
        **PROMPT_CLEANUP,
    }
    with work.looping(2 * graph.n_edges + batch_size * graph.n_pages, settings):
        routes = _CachedEdges.along(edges, 2 * graph.n_edges, work)
        back_routes = _CachedEdges.along(reverse_edges(edges), 2 * graph.n_edges, work)

        def run_searches(
            totals: DataFrame, pool: DataFrame, offset: int, n_new: int
        ) -> tuple[DataFrame, int]:
            n_batches = math.ceil(n_new / batch_size)
            n_visits = 0
            for n_sources in ((n_new + i) // n_batches for i in range(n_batches)):
                sources = _starts(pool, offset, n_sources)
                totals, n_new_visits = _run_batch(
                    totals, routes, back_routes, sources, work
                )
                offset = offset + n_sources
                n_visits = n_visits + n_new_visits
            return totals, n_visits

        if work.count(exact_pivots):
            # Searches in different components never overlap, so they can share a search index.
            exact, n_exact = run_searches(
                exact, exact_pivots, 0, work.measure(exact_pivots, "largest")
            )
        while (
            n_new := min(n_target, n_large, n_pivots + SEARCHES_PER_BATCH) - n_pivots
        ) > 0:
            totals, n_new_visits = run_searches(totals, pivots, n_pivots, n_new)
            n_pivots, n_reached = n_pivots + n_new, n_reached + n_new_visits
            max_stddev, max_credit = totals.agg(
                F.max(_spread(n_pivots)), F.max("credit")
            ).first()
            if error and max_credit:
                n_samples = (
                    z_score * max_stddev / (max_credit / n_pivots) / error
                ) ** 2
                n_target = math.ceil(n_samples / (1 + n_samples / n_large))
                # Even a small batch pays the full iteration overhead, so oversample if one is needed.
                n_target += n_target // 4 if n_target > n_pivots else 0

    weight = n_large / max(n_pivots, 1)
    n_pairs = max((n_reached * weight + n_exact) / 2, 1)
    error_scale = (
        z_score * weight * math.sqrt(n_pivots * (1 - n_pivots / max(n_large, 1)))
    )
    max_missed_share = (
        1 - (1 - confidence) ** (1 / max(n_pivots, 1)) if n_pivots < n_large else 0.0
    )
    transit_pages = (
        graph.edges.select("src").intersect(graph.edges.select("dst")).toDF("id")
    )
    pages = pages.join(transit_pages.withColumn("passable", lit(True)), "id", "left")
    pages = pages.join(exact.selectExpr("id", "credit AS exact"), "id", "left")
    paths = col("credit") * weight + col("exact")
    zero_credit_error = when(
        ~is_small & col("passable") & (col("credit") == 0), max_missed_share
    )
    pages = pages.join(totals, "id", "left").fillna(0.0)
    return pages.select(
        "title",
        paths.alias("approx_paths"),
        (paths / n_pairs).alias("path_share"),
        zero_credit_error.otherwise(_spread(n_pivots) * (error_scale / n_pairs)).alias(
            "share_error"
        ),
    )
