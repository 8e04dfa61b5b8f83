"""Link target resolution: parsing link markup and following redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from linkloom.functions import markup
from linkloom.operators.extract import extract_links, extract_titles
from linkloom.operators.rank import out_degrees, rank_from_scratch
from linkloom.runtime.frames import repartition_small_scan
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace


def split_link_markup(links: DataFrame) -> DataFrame:
    """Replace each non-empty ``target`` with its resolved ``page``, ``section`` and ``label``."""
    target = col("target")
    fields = {
        "page": markup.resolve_link_title(target, col("title")),
        "section": markup.get_link_section(target),
        "label": markup.get_link_label(target),
    }
    return links.filter(target != "").withColumns(fields).drop("target")


def clean_link_targets(lines: DataFrame, work: Workspace) -> DataFrame:
    """Parse every non-empty link in a dump into its components and add a ``page_exists`` flag."""
    titles = work.save(
        extract_titles(lines).select(col("title").alias("page")).distinct()
    )
    links = split_link_markup(extract_links(repartition_small_scan(lines))).drop(
        "title"
    )
    known_pages = titles.withColumn("page_exists", lit(True))
    flagged_links = skew_lookup_join(
        links, known_pages, "page", "left", save_in=work
    ).fillna(False, ["page_exists"])
    return flagged_links.select(
        "line_id", "link_pos", "page", "section", "label", "page_exists"
    )


def latest_versions(lines: DataFrame, work: Workspace) -> DataFrame:
    """Return ``links`` and any redirect target (``points_to``) from each title's last line."""
    line = col("value")
    version = struct(
        "line_id",
        markup.has_redirect_mark(line).alias("marked"),
        array_remove(markup.link_targets(line), "").alias("links"),
    )
    versions = extract_titles(repartition_small_scan(lines)).select(
        "title", version.alias("version")
    )
    latest = versions.groupBy("title").agg(F.max("version").alias("version"))
    first_link = try_element_at("version.links", lit(1))
    points_to = when(
        col("version.marked"), markup.resolve_link_title(first_link, col("title"))
    )
    return work.save(
        latest.select("title", "version.links", points_to.alias("points_to"))
    )


def resolve_redirects(versions: DataFrame, work: Workspace) -> DataFrame:
    """Return each redirect's ``status`` (ok, broken or loop), ``final_title`` and ``hops``.

    Uses pointer jumping: each pass replaces a pointer with its target's pointer, doubling the
    distance covered. A terminating chain has a redirect at every distance from its end, so once a
    pass resolves no new redirects, all remaining ones are in or lead into a cycle.
    """
    points_to = col("points_to")
    status = col("status")
    redirects = versions.filter(points_to.isNotNull()).select("title", "points_to")
    target_statuses = versions.select(
        "title", when(points_to.isNull(), "ok").otherwise("loop")
    )
    chains = skew_lookup_join(
        redirects, target_statuses.toDF("points_to", "status"), "points_to", "left"
    )
    chains = chains.fillna("broken", ["status"]).withColumn("hops", lit(1).cast("long"))
    is_unresolved = status == "loop"
    prev_n_unresolved = None
    prev_chains = None
    while True:
        chains = chains.select("title", "status", "points_to", "hops")
        chains = work.save(chains, unfinished=count_if(is_unresolved))
        work.release(prev_chains)
        n_unresolved = work.measure(chains, "unfinished")
        if n_unresolved in (0, prev_n_unresolved):
            break
        successors = chains.toDF("points_to", "next_status", "next_name", "next_hops")
        extended = skew_lookup_join(
            chains.filter(is_unresolved), successors, "points_to"
        ).select("title", "next_status", "next_name", col("hops") + col("next_hops"))
        prev_chains = chains
        prev_n_unresolved = n_unresolved
        chains = chains.filter(~is_unresolved).union(extended)
    return chains.select(
        "title",
        "status",
        when(~is_unresolved, points_to).alias("final_title"),
        when(~is_unresolved, col("hops").cast("int")).alias("hops"),
    )


def build_resolved_graph(versions: DataFrame, work: Workspace) -> DataFrame:
    """Build the graph of non-redirect pages, with each link resolved to its final target.

    Links that cannot be resolved are dropped.
    """
    pages = versions.filter(col("points_to").isNull()).select("title", "links")
    valid_redirects = resolve_redirects(versions, work).filter(col("status") == "ok")
    title_lookup = pages.select("title", "title").union(
        valid_redirects.select("title", "final_title")
    )
    slots = pages.select("title", posexplode("links").alias("link_pos", "target"))
    parsed_links = split_link_markup(slots).select("title", "link_pos", "page")
    resolved_links = skew_lookup_join(
        parsed_links, title_lookup.toDF("page", "meant"), "page"
    )
    ordered_targets = sort_array(collect_list(struct("link_pos", "meant")))["meant"]
    adjacency = resolved_links.groupBy("title").agg(ordered_targets.alias("links"))
    graph = pages.select("title").join(adjacency, "title", "left")
    return graph.withColumn("links", coalesce("links", array()))


def rank_resolved_links(lines: DataFrame, work: Workspace) -> DataFrame:
    """Run standard PageRank on a dump's resolved graph and add each page's ``out_degree``."""
    ranked = rank_from_scratch(
        build_resolved_graph(latest_versions(lines, work), work), work, keep_links=True
    )
    return out_degrees(ranked).select("title", "out_degree", "rank")
