"""Connected components of the document link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to the lowest id in its connected component.

    Large-star and small-star steps (Kiveris et al., 2014) contract each component into a star
    centered on its ``component_id``. They never increase the edge count and converge in a
    logarithmic number of iterations. The partition count scales with the number of edges.
    """
    src, dst = links.columns
    endpoints = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    edges = workspace.save(
        links.select(*endpoints).filter("child != parent").distinct()
    )
    with workspace.looping(2 * workspace.count(edges)):
        return _contract_to_stars(edges, workspace)


def _contract_to_stars(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Contract materialized, distinct edges (``child`` to a lower ``parent``) into stars."""
    child = col("child")
    parent = col("parent")
    min_id = col("least")
    while True:
        endpoints = edges.select(explode(array(child, parent)).alias("doc_id"), parent)
        nodes = endpoints.groupBy("doc_id").agg(
            F.min(parent).alias("least"), count("*").alias("n")
        )
        nodes = workspace.save(
            nodes, inner=count_if((min_id < col("doc_id")) & (col("n") > 1))
        )
        if not workspace.measure(nodes, "inner"):
            return nodes.select("doc_id", min_id.alias("component_id"))

        min_neighbors = nodes.select(col("doc_id").alias("parent"), min_id)
        large_star = skew_lookup_join(
            edges, min_neighbors, "parent", save_in=workspace
        ).select(child, min_id.alias("parent"))
        large_star = workspace.save(large_star.distinct())
        min_neighbors = large_star.groupBy(child).agg(F.min(parent).alias("least"))
        joined = skew_lookup_join(large_star, min_neighbors, "child", save_in=workspace)
        small_star = joined.select(
            when(parent == min_id, child).otherwise(parent), min_id
        )
        prev_edges = edges
        edges = workspace.save(small_star.toDF("child", "parent").distinct())
        workspace.release(prev_edges, nodes, large_star)
