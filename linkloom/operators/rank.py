"""Standard PageRank, as individual steps and end-to-end pipelines.

A page's rank is split evenly across its link slots, including duplicates and self-links.
Contributions to empty slots and missing pages are lost, as is the rank of dangling pages (pages
without links). Titles are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode_outer,
    row_number,
    size,
    try_divide,
    when,
)

from linkloom.functions import markup
from linkloom.operators.extract import nonempty_lines
from linkloom.operators.flow import (
    DAMPING,
    ITERATIONS,
    RESET,
    ScorePropagator,
    ScoreSpec,
    validate_iterations,
)
from linkloom.operators.numbering import IndexedGraph
from linkloom.runtime.frames import repartition_small_scan
from linkloom.runtime.skew import PartitionedJoinSide
from linkloom.runtime.workspace import Workspace


def init_ranks(graph: DataFrame, n_pages: int) -> DataFrame:
    """Initialize every row's ``rank`` to ``1 / n_pages``."""
    return graph.withColumn("rank", lit(1.0 / max(n_pages, 1)))


def out_degrees(graph: DataFrame) -> DataFrame:
    """Add ``out_degree``, the slot count by which a row's rank is divided."""
    return graph.withColumn("out_degree", size("links"))


def rank_contributions(state: DataFrame) -> DataFrame:
    """Return ``title``, ``link_pos``, ``target`` and undamped ``share`` for each non-empty slot."""
    share = try_divide("rank", size("links")).alias("share")
    # posexplode_outer stops Spark from inferring a filter that would evaluate the array twice.
    slots = posexplode_outer("links").alias("link_pos", "target")
    contributions = state.select("title", "links", share).select(
        "title", slots, "share"
    )
    return contributions.filter(col("target") != "")


def inbound_mass(contributions: DataFrame) -> DataFrame:
    """Aggregate ``n_links`` and total ``mass`` per ``target``, including missing pages."""
    return contributions.groupBy("target").agg(
        count("*").alias("n_links"), F.sum("share").alias("mass")
    )


def merge_duplicate_pages(graph: DataFrame) -> DataFrame:
    """Deduplicate by title, keeping the maximum ``links`` array and the row count as ``n_rows``.

    Non-empty arrays take precedence over empty ones, and the result does not depend on row order.
    """
    return graph.groupBy("title").agg(
        F.max("links").alias("links"), count("*").alias("n_rows")
    )


def attach_mass(graph: DataFrame, mass: DataFrame) -> DataFrame:
    """Add each page's ``mass``, defaulting to 0 for pages with no inbound links."""
    mass_by_title = mass.select(col("target").alias("title"), "mass")
    return graph.join(mass_by_title, "title", "left").withColumn(
        "mass", coalesce("mass", lit(0.0))
    )


def damp_ranks(
    pages: DataFrame, damping: float = DAMPING, reset: float = RESET
) -> DataFrame:
    """Set ``rank`` to ``reset + damping * mass``."""
    return pages.withColumn(
        "rank", ScoreSpec("rank", damping, reset).damped(col("mass"))
    )


def pagerank_step(
    state: DataFrame, damping: float = DAMPING, reset: float = RESET
) -> DataFrame:
    """Run one PageRank iteration and return each new rank with its inbound ``mass``.

    Contributions are computed before rows are deduplicated by title.
    """
    pages = merge_duplicate_pages(state).drop("n_rows")
    return damp_ranks(
        attach_mass(pages, inbound_mass(rank_contributions(state))), damping, reset
    )


def graph_size() -> Column:
    """Return an aggregate that counts the rows plus link slots processed per iteration."""
    return coalesce(F.sum(size("links") + 1), lit(0))


@contextmanager
def merged_pages(graph: DataFrame, work: Workspace) -> Iterator[PartitionedJoinSide]:
    """Configure the session for iterating over ``graph`` and cache its deduplicated pages."""
    with work.looping(work.measure(graph, "size", graph_size())):
        yield PartitionedJoinSide.of_aggregate(
            merge_duplicate_pages(graph).drop("n_rows"), "title", work
        )


def pagerank(
    state: DataFrame,
    work: Workspace,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    reset: float = RESET,
    keep_links: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``pagerank_step`` a fixed number of times, without checking for convergence.

    Returns a ranking, or a full state if ``keep_links`` is set. The result is written by ``store``,
    which defaults to saving in the workspace. ``state`` is scanned twice, or three times if its
    ``size`` is not already known.
    """
    validate_iterations(iterations)
    with merged_pages(state, work) as pages:
        propagator = ScorePropagator(pages, [ScoreSpec("rank", damping, reset)], work)
        ranked = propagator.receive(
            pages.rows, propagator.advance(propagator.send(state), iterations - 1)
        )
        return (store or work.save)(ranked if keep_links else ranked.drop("links"))


def build_dump_state(lines: DataFrame, work: Workspace) -> DataFrame:
    """Build the initial rank state from a dump, counting and parsing its lines in a single pass."""
    line = col("value")
    fields = {"title": markup.page_title(line), "links": markup.link_slots(line)}
    parsed = (
        repartition_small_scan(nonempty_lines(lines)).withColumns(fields).drop("value")
    )
    parsed = work.save(parsed, size=graph_size())
    state = init_ranks(parsed.filter(col("title") != ""), work.count(parsed))
    return work.note(state, size=work.measure(parsed, "size"))


def rank_dump(lines: DataFrame, work: Workspace) -> DataFrame:
    """Run standard PageRank on a dump."""
    return pagerank(build_dump_state(lines.select("value"), work), work)


def rank_from_scratch(
    graph: DataFrame, work: Workspace, keep_links: bool = False
) -> DataFrame:
    """Run standard PageRank on a graph, initializing each of its N rows to 1 / N.

    Iterations shuffle numeric ids instead of titles, unless there are duplicate titles, because
    deduplication compares the link strings to choose which row to keep.
    """
    indexed_graph = IndexedGraph.save(graph, work)

    def init_state(pages: DataFrame) -> DataFrame:
        return work.note(
            init_ranks(pages, indexed_graph.n_pages), size=indexed_graph.size
        )

    def decode_and_save(ranking: DataFrame) -> DataFrame:
        state = indexed_graph.titled(ranking.hint("shuffle_hash"))
        return work.save(state if keep_links else state.drop("links"))

    if not indexed_graph.has_unique_titles():
        return pagerank(
            init_state(indexed_graph.pages.drop("id")), work, keep_links=keep_links
        )
    with work.looping(indexed_graph.size):
        return pagerank(
            init_state(work.hold(indexed_graph.lists(work))),
            work,
            store=decode_and_save,
        )


def rank_versions(
    versions: DataFrame, graph_filters: Mapping[str, Column], work: Workspace
) -> DataFrame:
    """Apply ``rank_from_scratch`` to several graphs that share most of their rows, in one loop.

    ``graph_filters`` maps each graph name to a predicate selecting its rows, at most one per title.
    Returns each row's ``title`` and one rank column per graph, null for rows outside that graph.
    """
    counts = {
        f"n_{name}": count_if(is_member) for name, is_member in graph_filters.items()
    }
    versions = work.save(versions, size=graph_size(), **counts)
    masks = {name: when(is_member, 1.0) for name, is_member in graph_filters.items()}
    score_specs = [
        ScoreSpec(name, DAMPING, mask * RESET) for name, mask in masks.items()
    ]
    initial_ranks = {
        name: mask / max(work.measure(versions, f"n_{name}"), 1)
        for name, mask in masks.items()
    }
    with work.looping(work.measure(versions, "size")):
        pages = PartitionedJoinSide.partition(
            versions, "title", work.count(versions), work
        )
        propagator = ScorePropagator(pages, score_specs, work)
        mass = propagator.advance(
            propagator.send(pages.rows.withColumns(initial_ranks)), ITERATIONS - 1
        )
        return work.cut(
            propagator.receive(pages.rows, mass).select("title", *graph_filters)
        )


def project_ranks(state: DataFrame) -> DataFrame:
    """Select only ``title`` and ``rank``."""
    return state.select("title", "rank")


def ranking_order() -> list[Column]:
    """Return the sort keys for a ranking: rank descending, then title in UTF-8 byte order."""
    return [desc("rank"), asc("title")]


def sort_ranks(ranking: DataFrame) -> DataFrame:
    """Sort a ranking globally, in parallel using range partitioning."""
    return ranking.orderBy(*ranking_order())


def top_ranks(ranking: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its own top ``k``."""
    top_k = sort_ranks(ranking).limit(k)
    return top_k.withColumn(
        "position", row_number().over(Window.orderBy(*ranking_order()))
    )
