"""Undirected graph density metrics: triangle counts, clustering coefficients and k-cores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    size,
    when,
)

from linkloom.functions.numbers import ratio_or_zero
from linkloom.operators.edges import (
    SimpleGraph,
    rename_for_endpoint,
    symmetrize_edges,
    endpoints,
    undirected_edges,
    join_endpoint_attributes,
    with_occurrence_count,
)
from linkloom.operators.traversal import (
    least_values,
    messaging,
    receiver,
    repeat_while_active,
)
from linkloom.runtime.skew import PartitionedJoinSide, skew_lookup_join
from linkloom.runtime.workspace import MIN_PARTITION_ROWS, PROMPT_CLEANUP, Workspace

TIGHTENING_STEPS = 6
WATCHED_LEVELS = 4
# Decrements that continue after this many batches of iterations may be propagating along chains.
BURSTS_BEFORE_UNRAVELLING = 3
# ``_unravel`` shuffles all edges many times, while a batch shuffles none. Larger graphs therefore
# run extra batches first, up to roughly the same cost.
ROWS_PER_EXTRA_BURST = 150_000
MAX_EXTRA_BURSTS = 128
# Merge pending deltas into the cached snapshot once this fraction of all pages has them.
FILING_SHARE = 0.06


def count_triangles(pages: DataFrame, pairs: DataFrame, work: Workspace) -> DataFrame:
    """Add each page's ``degree``, ``n_triangles`` and ``clustering`` from ``undirected_edges``.

    Edges are oriented from lower to higher degree. No adjacency list then exceeds the square root
    of twice the edge count, and a hub's list is nearly empty. Each triangle appears exactly once,
    in the intersection of two lists.
    """
    pages = work.save(with_occurrence_count(pages, endpoints(pairs), "degree"))
    src_is_lower = col("src_degree") <= col("dst_degree")
    lower = when(src_is_lower, col("src")).otherwise(col("dst"))
    higher = when(src_is_lower, col("dst")).otherwise(col("src"))
    edge_degrees = join_endpoint_attributes(pairs, pages.select("id", "degree"), work)
    adjacency = work.save(
        edge_degrees.groupBy(lower.alias("id")).agg(collect_list(higher).alias("above"))
    )

    oriented_edges = adjacency.withColumn("middle", explode("above"))
    common_neighbours = array_intersect("above", "above_middle").alias("tips")
    edge_triangles = skew_lookup_join(
        oriented_edges, adjacency.toDF("middle", "above_middle"), "middle"
    )
    edge_triangles = edge_triangles.select("id", "middle", common_neighbours)
    triangle_vertices = edge_triangles.select(
        posexplode(concat(array("id", "middle"), "tips")).alias("corner", "id"),
        size("tips").alias("n_tips"),
    )
    contribution = when(col("corner") < 2, col("n_tips")).otherwise(1)
    triangle_counts = triangle_vertices.groupBy("id").agg(
        F.sum(contribution).alias("n_triangles")
    )

    degree = col("degree").cast("double")
    clustering = ratio_or_zero(2.0 * col("n_triangles"), degree * (degree - 1))
    pages_with_counts = pages.join(triangle_counts, "id", "left").fillna(
        0, ["n_triangles"]
    )
    return pages_with_counts.withColumn("clustering", clustering)


def triangle_clustering(graph: SimpleGraph, work: Workspace) -> DataFrame:
    """Compute each page's ``degree``, ``n_triangles`` and ``clustering`` coefficient."""
    return count_triangles(graph.pages, undirected_edges(graph, work), work).drop("id")


def _tighten_bounds(
    edges: DataFrame, bounds: DataFrame, n_rows: int, work: Workspace
) -> DataFrame:
    """Run a few h-index iterations over all neighbours, which can lower bounds by many levels.

    Neighbours are counted per bound before the shuffle, so a hub receives a compact histogram.
    """
    bound = col("bound")
    window = Window.partitionBy("id").orderBy(bound.desc())
    support = F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, 0))
    h_index = F.max(least(bound, "support")).alias("bound")
    with work.looping(n_rows, PROMPT_CLEANUP):
        routes = PartitionedJoinSide.partition(
            edges.withColumnRenamed("src", "id"), "id", n_rows, work
        )
        for _ in range(TIGHTENING_STEPS):
            histogram = routes.join(bounds).groupBy(receiver(), bound).count()
            bounds = histogram.withColumn("support", support).groupBy("id").agg(h_index)
        return work.save(bounds)


def _propagate_bound_decrements(
    edges: DataFrame, bounds: DataFrame, n_rows: int, work: Workspace
) -> DataFrame:
    """Propagate decrements for a limited number of iterations. Only changed pages send messages.

    Each page counts supporting neighbours at its initial bound (``top``) and the next few levels
    below. If none has enough support, the bound stops just below them and is still an upper bound.

    Peeling a near-core can take hundreds of iterations, a few pages at a time. Support counts are
    therefore kept in a cached snapshot, and each iteration shuffles only the unmerged deltas.
    """
    is_self, bound, sent_bound, initial_bound = (
        col(name) for name in ("own", "bound", "told", "top")
    )
    should_send = is_self | col("active")
    zero = lit(0).cast("long")
    aggs = [F.max(when(is_self, bound)).alias("told")]
    supports = {}
    zero_deltas = {}
    for depth in range(WATCHED_LEVELS):
        level = col("dst_bound") - depth
        support_col = f"support_{depth}"
        delta_col = f"change_{depth}"
        delta = (bound >= level).cast("long") - (sent_bound >= level).cast("long")
        aggs.append(
            F.sum(when(is_self, col(delta_col)).otherwise(delta)).alias(delta_col)
        )
        supports[support_col], zero_deltas[delta_col] = (
            col(support_col) + coalesce(delta_col, zero),
            zero,
        )
    decrement = sum(
        (count < initial_bound - depth).cast("long")
        for depth, count in enumerate(supports.values())
    )
    old_bound = coalesce(sent_bound, "filed")
    new_bound = initial_bound - decrement
    state_cols = [
        old_bound.alias("told"),
        new_bound.alias("bound"),
        (new_bound < old_bound).alias("active"),
    ]
    current_bound = coalesce(bound, "filed")
    n_batches = BURSTS_BEFORE_UNRAVELLING + min(
        n_rows // ROWS_PER_EXTRA_BURST, MAX_EXTRA_BURSTS
    )
    merge_threshold = max(FILING_SHARE * work.count(bounds), MIN_PARTITION_ROWS)

    edges = skew_lookup_join(edges, rename_for_endpoint(bounds, "dst"), "dst")
    with messaging(edges, bounds, n_rows, work, PROMPT_CLEANUP) as routes:

        def step(cached_snapshot: PartitionedJoinSide, state: DataFrame) -> DataFrame:
            deltas = (
                routes.join(state).filter(should_send).groupBy(receiver()).agg(*aggs)
            )
            return cached_snapshot.join(deltas).select("id", *zero_deltas, *state_cols)

        snapshot = bounds.toDF("id", "top").withColumns(
            dict.fromkeys(supports, zero) | {"filed": initial_bound}
        )
        cached_snapshot = PartitionedJoinSide.of_aggregate(
            snapshot.repartition("id"), "id", work
        )
        state, last_state = (
            bounds.withColumns({"told": zero, "active": lit(True), **zero_deltas}),
            None,
        )
        for _ in range(n_batches):
            state = repeat_while_active(
                state, partial(step, cached_snapshot), work, pause_after=1
            )
            work.release(last_state)
            last_state = state
            if not work.measure(state, "active"):
                break
            if work.count(state) > merge_threshold:
                merged = cached_snapshot.join(state, "left").withColumns(
                    {**supports, "filed": current_bound}
                )
                previous_snapshot, snapshot = snapshot, work.save(
                    merged.select(snapshot.columns)
                )
                work.release(cached_snapshot.rows, previous_snapshot)
                cached_snapshot = PartitionedJoinSide.of_aggregate(
                    snapshot.repartition("id"), "id", work
                )
                state = state.filter("active").withColumns(zero_deltas)
        pages = cached_snapshot.join(state, "left").select(
            "id", "top", current_bound.alias("bound"), "active"
        )
        pages = work.save(pages, active=count_if("active"))
    work.release(last_state, snapshot)
    return pages


def _unravel(edges: DataFrame, bounds: DataFrame, work: Workspace) -> DataFrame:
    """Decrement bounds along whole chains in O(log n) iterations that read only chain edges.

    A page with no surplus support is decremented as soon as a neighbour with the same bound is.
    The decrement therefore cascades through such pages from any page with insufficient support.
    """
    edge_bounds = join_endpoint_attributes(edges, bounds, work)
    support_edges = work.save(edge_bounds.filter(col("src_bound") >= col("dst_bound")))
    support_counts = with_occurrence_count(
        bounds, support_edges.select("dst"), "support"
    )
    candidates = work.save(support_counts.filter(col("support") <= col("bound")))
    same_bound_edges = support_edges.filter(
        col("src_bound") == col("dst_bound")
    ).select("src", "dst")
    chain_edges = join_endpoint_attributes(
        same_bound_edges, candidates.select("id"), work
    ).withColumn("length", lit(0))
    chain_edges = work.save(chain_edges)
    seeds = candidates.filter(col("support") < col("bound")).withColumn("value", lit(1))
    decrements = least_values(
        chain_edges, seeds, work.count(chain_edges), work, shortcuts_after=1
    )
    joined = bounds.join(decrements, "id", "left")
    return work.save(
        joined.fillna(0).select("id", (col("bound") - col("value")).alias("bound"))
    )


def core_numbers(graph: SimpleGraph, work: Workspace) -> DataFrame:
    """Compute each page's ``degree`` and exact ``core_number`` by k-core decomposition.

    Each page's upper bound starts at its degree and is repeatedly lowered to the largest k such
    that k neighbours have a bound of at least k (Montresor, De Pellegrini and Miorandi, 2013).
    """
    pairs = undirected_edges(graph, work)
    edges = symmetrize_edges(pairs)
    n_rows = 2 * work.count(pairs) + graph.n_pages
    degrees = endpoints(pairs).groupBy("id").count()
    bounds = degrees.toDF("id", "bound")
    while True:
        state = _propagate_bound_decrements(
            edges, _tighten_bounds(edges, bounds, n_rows, work), n_rows, work
        )
        bounds = state.select("id", "bound")
        if work.measure(state, "active"):
            bounds = _unravel(edges, bounds, work)
        elif state.filter(col("top") - col("bound") == WATCHED_LEVELS).isEmpty():
            break
    linked_pages = degrees.toDF("id", "degree").join(bounds, "id")
    pages = graph.pages.join(linked_pages, "id", "left").fillna(0)
    return pages.select(
        "title", "degree", col("bound").cast("int").alias("core_number")
    )
