"""Rank crawl data: an edge list with repeated page fetches and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, posexplode, when

from linkloom.functions.markup import extract_host
from linkloom.operators.flow import ScoreSpec, propagate_scores
from linkloom.operators.rank import init_ranks
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Drop rows with a null or empty source or target."""
    return observations.filter((col("source") != "") & (col("target") != ""))


def get_latest_links(observations: DataFrame, work: Workspace) -> DataFrame:
    """Return ``source``, ``target``, ``n_links`` and ``weight`` from each page's latest fetch.

    Redelivered rows are deduplicated. Null and negative weights are treated as 0.
    """
    fetch_key = ["source", "seen_at"]
    valid_rows = filter_valid_observations(observations)
    latest_fetches = valid_rows.groupBy("source").agg(F.max("seen_at").alias("seen_at"))
    latest_rows = skew_lookup_join(
        valid_rows.select("link_id", *fetch_key, "target", "weight"),
        latest_fetches,
        fetch_key,
        "semi",
    )
    links = (
        latest_rows.distinct()
        .groupBy(*fetch_key, "target")
        .agg(
            count("*").alias("n_links"),
            F.sum(greatest("weight", lit(0))).alias("weight"),
        )
    )
    return work.save(links.drop("seen_at"))


def _link_endpoints(links: DataFrame, weight: Column) -> DataFrame:
    """Return every source and target as ``title``, with its ``out_weight`` and ``in_weight``."""
    endpoints = posexplode(array("source", "target")).alias("incoming", "title")
    incoming = col("incoming")
    return (
        links.select(endpoints, weight.alias("weight"))
        .groupBy("title")
        .agg(
            F.sum(col("weight") * (1 - incoming)).alias("out_weight"),
            F.sum(col("weight") * incoming).alias("in_weight"),
        )
    )


def _rank(pages: DataFrame, edges: DataFrame, work: Workspace) -> DataFrame:
    pages = work.save(pages)
    return propagate_scores(
        init_ranks(pages, work.count(pages)), edges, [ScoreSpec()], work
    )


def _rank_pages(links: DataFrame, weight_col: str, work: Workspace) -> DataFrame:
    edges = links.select("source", "target", weight_col).toDF(
        "title", "target", "weight"
    )
    ranked = _rank(
        _link_endpoints(links, col(weight_col)).drop("in_weight"), edges, work
    )
    return ranked.select("title", "out_weight", "rank")


def rank_edge_list(links: DataFrame, work: Workspace) -> DataFrame:
    """Rank every source and target from ``get_latest_links``, weighting all links equally."""
    return _rank_pages(links, "n_links", work).toDF("page", "out_degree", "rank")


def rank_weighted(links: DataFrame, work: Workspace) -> DataFrame:
    """Rank every source and target from ``get_latest_links``, distributing rank by link weight."""
    return _rank_pages(links, "weight", work).toDF("page", "out_weight", "rank")


def rank_sites(links: DataFrame, work: Workspace) -> DataFrame:
    """Rank the hosts from ``get_latest_links`` using only cross-host links."""
    source_host = extract_host(col("source"))
    target_host = extract_host(col("target"))
    cross_host_weight = when(source_host != target_host, col("n_links")).otherwise(0)
    sites = (
        _link_endpoints(links, cross_host_weight)
        .groupBy(extract_host(col("title")).alias("title"))
        .agg(
            count("*").alias("n_pages"),
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_weight").alias("in_weight"),
        )
    )
    by_host_pair = links.filter(source_host != target_host).groupBy(
        source_host.alias("title"), target_host.alias("target")
    )
    ranked = _rank(
        sites, work.save(by_host_pair.agg(F.sum("n_links").alias("weight"))), work
    )
    ranked = ranked.select("title", "n_pages", "out_weight", "in_weight", "rank")
    return ranked.toDF("site", "n_pages", "out_links", "in_links", "rank")
