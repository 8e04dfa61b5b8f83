"""PageRank variants and related link analysis algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    getbit,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from linkloom.operators.edges import titled_edges
from linkloom.operators.flow import (
    DAMPING,
    ITERATIONS,
    CHECKPOINT_INTERVAL,
    RESET,
    SCORES_PER_LOOP,
    ScorePropagator,
    ScoreSpec,
    validate_iterations,
    propagate_scores,
)
from linkloom.operators.rank import merged_pages
from linkloom.runtime.frames import empty_frame
from linkloom.runtime.ordering import with_position
from linkloom.runtime.skew import PartitionedJoinSide, skew_lookup_join
from linkloom.runtime.workspace import Workspace

DAMPING_PERCENTS = (50, 70, 85, 95)
BASE_PERCENT = 85


def rank_normalized(
    graph: DataFrame, work: Workspace, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute ranks that sum to one by redistributing each iteration's lost mass uniformly."""
    validate_iterations(iterations)
    with merged_pages(graph, work) as pages:
        n_pages = max(pages.rows.count(), 1)
        propagator = ScorePropagator(pages, [ScoreSpec(reset=0.0)], work)
        state, previous = pages.rows.withColumn("rank", lit(1 / n_pages)), None
        for _ in range(iterations):
            received = propagator.receive(
                pages.rows.select("title"), propagator.send(state)
            )
            received = work.cut(received, total=F.sum("rank"))
            work.release(previous)
            lost_mass = 1 - (work.measure(received, "total") or 0.0)
            ranking = received.withColumn("rank", col("rank") + lost_mass / n_pages)
            state, previous = pages.join(ranking), received
    return ranking


def damping_sweep(
    graph: DataFrame,
    work: Workspace,
    percents: Sequence[int] = DAMPING_PERCENTS,
    base_percent: int = BASE_PERCENT,
) -> DataFrame:
    """Compute each page's ``rank`` per ``damping_pct`` and its ``ratio`` to the baseline rank.

    The baseline uses ``base_percent``. All damping factors are evaluated in a single loop.
    """
    scores = {
        percent: ScoreSpec(f"rank_{percent}", percent / 100, (100 - percent) / 100)
        for percent in (*percents, base_percent)
    }
    with merged_pages(graph, work) as pages:
        initial_rank = lit(1 / max(pages.rows.count(), 1))
        propagator = ScorePropagator(pages, list(scores.values()), work)
        mass = propagator.send(
            pages.rows.withColumns(
                {score.name: initial_rank for score in scores.values()}
            )
        )
        mass = propagator.advance(mass, ITERATIONS - 1)
        ranks = work.cut(propagator.receive(pages.rows.select("title"), mass))
    rank_structs = [
        struct(
            lit(percent).alias("damping_pct"), col(scores[percent].name).alias("rank")
        )
        for percent in dict.fromkeys(percents)
    ]
    base_col = scores[base_percent].name
    unpivoted = ranks.select("title", inline(array(*rank_structs)), base_col)
    return unpivoted.withColumn("ratio", col("rank") / col(base_col)).drop(base_col)


def _build_unit_weight_graph(
    graph: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the simple graph's pages and edges in the format ``propagate_scores`` expects."""
    titles, edges = titled_edges(graph, work)
    degrees = edges.groupBy("title").agg(count("*").alias("out_weight"))
    return titles.join(degrees, "title", "left"), edges


def rank_by_topic(graph: DataFrame, seeds: DataFrame, work: Workspace) -> DataFrame:
    """Compute personalized PageRank per ``topic``, resetting only to its titles in ``seeds``.

    Pages with zero rank for a topic are omitted.
    """
    pages, edges = _build_unit_weight_graph(graph, work)
    distinct_seeds = (
        seeds.filter(col("topic").isNotNull()).select("topic", "title").distinct()
    )
    seeds = work.save(
        skew_lookup_join(distinct_seeds, pages.select("title"), "title", "semi")
    )
    topics = with_position(seeds.groupBy("topic").count(), ["topic"], work)
    topics = work.save(
        topics.withColumn("lane", (col("position") - 1) % SCORES_PER_LOOP)
    )

    rankings = [empty_frame(work.spark, "topic STRING, title STRING, rank DOUBLE")]
    for offset in range(0, work.count(topics), SCORES_PER_LOOP):
        batch_size = min(SCORES_PER_LOOP, work.count(topics) - offset)
        topic_batch = topics.filter(
            col("position").between(offset + 1, offset + batch_size)
        )
        seed_masks = skew_lookup_join(seeds, topic_batch, "topic").groupBy("title")
        seed_masks = seed_masks.agg(
            bit_or(expr("shiftleft(1, int(lane))")).alias("enters")
        )
        seed_bits = [
            getbit(coalesce("enters", lit(0)), lit(i)) for i in range(batch_size)
        ]
        scores = [
            ScoreSpec(f"rank_{i}", DAMPING, bit * RESET)
            for i, bit in enumerate(seed_bits)
        ]
        state = pages.join(seed_masks, "title", "left")
        state = state.withColumns(
            {score.name: bit for score, bit in zip(scores, seed_bits)}
        )
        scored = propagate_scores(work.save(state), edges, scores, work)
        exploded = posexplode(array(*(score.name for score in scores))).alias(
            "lane", "rank"
        )
        positive_ranks = scored.select("title", exploded).filter(col("rank") > 0)
        # At most SCORES_PER_LOOP rows are broadcast.
        topic_ranks = positive_ranks.join(broadcast(topic_batch), "lane")
        rankings.append(
            topic_ranks.select("topic", "title", col("rank") / col("count"))
        )
    return reduce(DataFrame.union, rankings)


def spam_mass(graph: DataFrame, trusted: DataFrame, work: Workspace) -> DataFrame:
    """Compute each page's ``rank``, the part originating outside ``trusted``, and their ratio."""
    pages, edges = _build_unit_weight_graph(graph, work)
    trusted_titles = (
        trusted.select("title").distinct().withColumn("is_trusted", lit(True))
    )
    pages = pages.join(trusted_titles, "title", "left").fillna(False, ["is_trusted"])
    untrusted_reset = when(col("is_trusted"), 0.0).otherwise(RESET)
    scores = [ScoreSpec("rank"), ScoreSpec("untrusted_rank", reset=untrusted_reset)]
    initial_state = pages.withColumns(
        {score.name: lit(score.reset) for score in scores}
    )
    untrusted_ratio = (col("untrusted_rank") / col("rank")).alias("spam_mass")
    scored = propagate_scores(work.save(initial_state), edges, scores, work)
    return scored.select(
        "title", "is_trusted", "rank", "untrusted_rank", untrusted_ratio
    )


def hubs_and_authorities(
    graph: DataFrame, work: Workspace, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute HITS ``hub`` and ``authority`` scores (Kleinberg, 1999), each summing to one.

    Normalization commutes with summation, so it is applied only where the lineage is truncated
    anyway.
    """
    validate_iterations(iterations)
    titles, edges = titled_edges(graph, work)
    n_edges = work.count(edges)
    total = F.sum("score").alias("score")

    def checkpoint_and_normalize(scores: DataFrame) -> DataFrame:
        scores = work.cut(scores, total=F.sum("score"))
        return scores.withColumn(
            "score", col("score") / (work.measure(scores, "total") or 1.0)
        )

    with work.looping(n_edges):
        by_source = PartitionedJoinSide.partition(edges, "title", n_edges, work)
        by_target = PartitionedJoinSide.partition(edges, "target", n_edges, work)
        hubs = titles.withColumn("score", lit(1.0))
        for iteration in range(1, iterations + 1):
            authorities = by_source.join(hubs).groupBy("target").agg(total)
            if iteration == iterations or iteration % CHECKPOINT_INTERVAL == 0:
                authorities = checkpoint_and_normalize(authorities)
            hubs = by_target.join(authorities).groupBy("title").agg(total)
        hubs = checkpoint_and_normalize(hubs)
    scored = titles.join(hubs.toDF("title", "hub"), "title", "left")
    return scored.join(authorities.toDF("title", "authority"), "title", "left").fillna(
        0.0
    )
