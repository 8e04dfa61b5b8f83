"""Convert a link graph to a simple graph, without duplicate edges, self-loops or broken links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
)

from linkloom.runtime.ordering import with_ordered_id, with_position
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace


@dataclass(frozen=True)
class SimpleGraph:
    """A directed graph of ``pages`` (``id``, ``title``) and ``edges`` (``src``, ``dst``).

    Ids follow title order, so the minimum id in a group identifies its minimum title.
    """

    pages: DataFrame
    edges: DataFrame
    n_pages: int
    n_edges: int


def explode_links(graph: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per non-empty ``target``."""
    # explode_outer stops Spark from inferring a filter that would evaluate the array twice.
    exploded = graph.withColumn("target", explode_outer("links")).drop("links")
    return exploded.filter(col("target") != "")


def distinct_link_pairs(graph: DataFrame) -> DataFrame:
    """Return the distinct (``title``, ``target``) pairs, excluding self-loops."""
    pairs = explode_links(graph.select("title", "links"))
    return pairs.filter(col("target") != col("title")).distinct()


def titled_edges(graph: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the distinct titles and the (``title``, ``target``) edges between them."""
    titles = work.save(graph.select("title").distinct())
    edges = skew_lookup_join(
        distinct_link_pairs(graph),
        titles.toDF("target"),
        "target",
        "semi",
        save_in=work,
    )
    return titles, work.save(edges.select("title", "target"))


def build_simple_graph(
    graph: DataFrame, work: Workspace, stable_ids: bool = False
) -> SimpleGraph:
    """Assign page ids so that iterative algorithms compare and shuffle integers instead of titles.

    ``stable_ids`` makes the ids deterministic across runs, at the cost of another pass over the
    titles. This matters wherever random choices are derived from the ids.
    """
    titles = graph.select("title").distinct()
    if stable_ids:
        indexed = work.save(with_position(titles, ["title"], work).toDF("title", "id"))
    else:
        indexed = with_ordered_id(titles, ["title"], work)
    pages = indexed.select("id", "title")
    edges = skew_lookup_join(
        distinct_link_pairs(graph), pages.toDF("dst", "target"), "target", save_in=work
    )
    edges = skew_lookup_join(
        edges.drop("target"), pages.toDF("src", "title"), "title", save_in=work
    )
    edges = work.save(edges.select("src", "dst"))
    return SimpleGraph(pages, edges, work.count(indexed), work.count(edges))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    return edges.unionByName(reverse_edges(edges))


def canonicalize_pairs(
    df: DataFrame, left_col: str = "src", right_col: str = "dst"
) -> DataFrame:
    """Keep rows where the two columns differ, with the minimum as ``src`` and maximum as ``dst``."""
    endpoint_cols = {
        "src": least(left_col, right_col),
        "dst": greatest(left_col, right_col),
    }
    return df.filter(col(left_col) != col(right_col)).withColumns(endpoint_cols)


def undirected_edges(graph: SimpleGraph, work: Workspace) -> DataFrame:
    """Return the distinct undirected edges, with ``src`` less than ``dst``."""
    return work.save(canonicalize_pairs(graph.edges).distinct())


def endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges.select(explode(array("src", "dst")).alias("id"))


def with_occurrence_count(
    pages: DataFrame, ids: DataFrame, count_col: str
) -> DataFrame:
    """Add ``count_col``, counting each page id's occurrences in the single-column ``ids``."""
    counts = ids.toDF("id").groupBy("id").agg(count("*").alias(count_col))
    return pages.join(counts, "id", "left").fillna(0, [count_col])


def rename_for_endpoint(attributes: DataFrame, endpoint: str) -> DataFrame:
    """Rename ``id`` to the join key ``endpoint`` and prefix other columns with ``{endpoint}_``."""
    return attributes.toDF(
        *(
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in attributes.columns
        )
    )


def join_endpoint_attributes(
    edges: DataFrame, attributes: DataFrame, work: Workspace
) -> DataFrame:
    """Join each page attribute ``x`` as ``src_x`` and ``dst_x``, dropping unmatched edges."""
    with_src = skew_lookup_join(edges, rename_for_endpoint(attributes, "src"), "src")
    return skew_lookup_join(
        with_src, rename_for_endpoint(attributes, "dst"), "dst", save_in=work
    )
