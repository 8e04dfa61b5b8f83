"""Diagnostic reports on the sources, distribution and loss of rank."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    size,
    trim,
    when,
)

from linkloom.functions import markup
from linkloom.functions.numbers import rounded_sort_key
from linkloom.operators.edges import explode_links
from linkloom.operators.flow import (
    DAMPING,
    ITERATIONS,
    ScorePropagator,
    ScoreSpec,
    validate_iterations,
)
from linkloom.operators.rank import (
    ranking_order,
    inbound_mass,
    merged_pages,
    pagerank,
    rank_contributions,
)
from linkloom.operators.redirects import split_link_markup
from linkloom.runtime.ordering import top_per_group, with_position
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace


def _penultimate_state(state: DataFrame, work: Workspace) -> DataFrame:
    return pagerank(state, work, ITERATIONS - 1, keep_links=True)


def rank_mass_audit(
    state: DataFrame, work: Workspace, iterations: int = ITERATIONS
) -> DataFrame:
    """Report the rank mass delivered and lost, and the maximum rank change, for each iteration."""
    validate_iterations(iterations)
    score_spec = ScoreSpec()
    title = col("title")
    rank = col("rank")
    # Route the rank of dangling pages to a null target, so that every loss is recorded as mass.
    links_or_sink = when(size("links") > 0, col("links")).otherwise(array(lit(None)))
    snapshots = []
    with merged_pages(state, work) as pages:
        propagator = ScorePropagator(pages, [score_spec], work)
        ranks = pages.rows.select(title, lit(None).cast("double").alias("rank"))
        for iteration in range(1, iterations + 1):
            mass = propagator.send(state.withColumn("links", links_or_sink))
            prev_ranks = ranks.select(
                title, rank.alias("old_rank"), lit(True).alias("is_page")
            )
            by_title = mass.unionByName(prev_ranks, allowMissingColumns=True).groupBy(
                title
            )
            snapshot = by_title.agg(
                *(
                    F.max(name).alias(name)
                    for name in (score_spec.mass, "old_rank", "is_page")
                )
            )
            new_rank = when(col("is_page"), score_spec.damped(col(score_spec.mass)))
            snapshot = work.cut(snapshot.withColumn("rank", new_rank))
            snapshots.append(snapshot.withColumn("round_no", lit(iteration)))
            ranks = snapshot.filter("is_page").select(title, rank)
            state = pages.join(ranks)

    mass_categories = {
        "delivered": rank.isNotNull(),
        "lost_missing": rank.isNull() & (title != ""),
        "lost_empty": title == "",
        "lost_linkless": title.isNull(),
    }
    mass_totals = [
        F.sum(
            when(condition, coalesce(score_spec.mass, lit(0.0))).otherwise(0.0)
        ).alias(name)
        for name, condition in mass_categories.items()
    ]
    max_change = F.max(F.abs(rank - col("old_rank"))).alias("max_change")
    by_iteration = reduce(DataFrame.union, snapshots).groupBy("round_no")
    return by_iteration.agg(*mass_totals, F.sum(rank).alias("total_rank"), max_change)


def rank_sources(state: DataFrame, work: Workspace, k: int = 3) -> DataFrame:
    """Return each page's top ``k`` referrers by contribution (``gift``) in the last iteration."""
    prev_state = _penultimate_state(state, work)
    contribution = (count("*") * F.max("share") * DAMPING).alias("gift")
    contributions = (
        rank_contributions(prev_state).groupBy("title", "target").agg(contribution)
    )
    contributions = work.save(contributions.toDF("sender", "title", "gift"))
    totals = contributions.groupBy("title").agg(
        ScoreSpec(damping=1.0).damped(F.sum("gift")).alias("rank"),
        count("*").alias("n_senders"),
    )
    top_sources = top_per_group(
        contributions, ["title"], [rounded_sort_key(col("gift")).desc(), "sender"], k
    )
    with_totals = top_sources.join(totals, "title").join(
        prev_state.select("title"), "title", "semi"
    )
    portion = (col("gift") / col("rank")).alias("portion")
    return with_totals.select("title", "place", "sender", "gift", portion, "n_senders")


def wanted_pages(state: DataFrame, work: Workspace) -> DataFrame:
    """Return missing targets with inbound link counts and the rank lost in the last iteration."""
    inbound_counts = (
        explode_links(state.select("title", "links"))
        .groupBy("target")
        .agg(count("*").alias("n_links"), count_distinct("title").alias("n_referrers"))
    )
    prev_state = _penultimate_state(state, work)
    missing_targets = inbound_counts.join(
        prev_state.select("title").toDF("target"), "target", "anti"
    )
    mass = inbound_mass(rank_contributions(prev_state)).select("target", "mass")
    return missing_targets.join(
        mass.toDF("target", "lost_rank"), "target", "left"
    ).fillna(0.0)


def namespace_rank_share(
    ranking: DataFrame, namespaces: Sequence[str] = markup.NAMESPACES
) -> DataFrame:
    """Aggregate page count and rank per namespace, as totals and as shares of the grand total."""
    totals = ranking.groupBy(
        markup.namespace(col("title"), namespaces).alias("namespace")
    ).agg(
        count("*").alias("n_pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )
    global_window = Window.partitionBy()
    return totals.withColumns(
        {
            "page_share": col("n_pages") / F.sum("n_pages").over(global_window),
            "rank_share": col("total_rank") / F.sum("total_rank").over(global_window),
        }
    )


def rank_concentration(
    ranking: DataFrame, work: Workspace, n_buckets: int = 100
) -> DataFrame:
    """Split pages into equal-sized buckets by descending rank and compute their rank shares."""
    n_pages = max(work.count(ranking), 1)
    bucket = expr(f"int((position - 1) * {n_buckets} div {n_pages} + 1)").alias(
        "bucket"
    )
    buckets = (
        with_position(ranking, ranking_order(), work)
        .groupBy(bucket)
        .agg(
            count("*").alias("n_pages"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
            F.sum("rank").alias("total"),
        )
    )
    cumulative_window = Window.orderBy("bucket")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grand_total = F.sum("total").over(global_window)
    shares = {
        "rank_share": col("total") / grand_total,
        "cumulative_share": F.sum("total").over(cumulative_window) / grand_total,
    }
    return buckets.withColumns(shares).drop("total")


def anchor_text_index(
    graph: DataFrame, ranking: DataFrame, work: Workspace
) -> DataFrame:
    """Aggregate the anchor texts of links to each existing page, weighted by referrer rank.

    ``anchor_share`` is the fraction of an anchor text's links that point to this page.
    """
    labelled_links = explode_links(graph.select("title", "links")).filter(
        col("target").contains("|")
    )
    links = split_link_markup(labelled_links).withColumn("anchor", trim("label"))
    anchor_counts = (
        links.filter(col("anchor") != "").groupBy("title", "page", "anchor").count()
    )
    ranked = skew_lookup_join(
        anchor_counts, ranking.select("title", "rank"), "title", save_in=work
    )
    anchors = ranked.groupBy("page", "anchor").agg(
        F.sum("count").alias("n_links"),
        count("*").alias("n_referrers"),
        F.sum("rank").alias("referrer_rank"),
    )
    pages = ranking.select("title").toDF("page")
    anchors = work.save(skew_lookup_join(anchors, pages, "page", "semi", save_in=work))
    totals = anchors.groupBy("anchor").agg(F.sum("n_links").alias("total"))
    share = (col("n_links") / col("total")).alias("anchor_share")
    return skew_lookup_join(anchors, totals, "anchor").select(*anchors.columns, share)
