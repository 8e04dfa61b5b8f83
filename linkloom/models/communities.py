"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from linkloom.functions.numbers import uniform_hash
from linkloom.operators.edges import (
    SimpleGraph,
    rename_for_endpoint,
    symmetrize_edges,
    endpoints,
    undirected_edges,
    canonicalize_pairs,
    join_endpoint_attributes,
    with_occurrence_count,
)
from linkloom.operators.traversal import messaging, receiver
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

SWEEPS_PER_LEVEL = 5
# If all nodes moved at once, neighbours would swap communities indefinitely.
MOVING_SHARE = 0.7
MIN_LEVEL_GAIN = 0.05
# Nodes above this degree receive too many messages for a single task.
HUB_DEGREE = 10_000


def _move_nodes(
    nodes: DataFrame, pairs: DataFrame, total_degree: int, seed: int, work: Workspace
) -> DataFrame:
    """Iteratively move nodes to the neighbouring ``community`` with the highest modularity gain.

    A community's ``volume`` is the sum of its members' degrees. ``draw`` is the random state that
    selects the nodes allowed to move in a sweep; only those receive messages from their neighbours.

    Messages are partitioned by receiving node and aggregated in a single shuffle. To avoid skew,
    messages to hubs are first pre-aggregated per community across many tasks.
    """
    is_own = col("own")
    community = col("community")
    degree = col("degree")
    candidate_aggs = [
        coalesce(F.sum("weight"), lit(0)).alias("weight"),
        F.max(is_own).alias("own"),
        F.max(degree).alias("degree"),
        F.max("volume").alias("volume"),
        F.max("draw").alias("draw"),
    ]
    volume_without_node = col("volume") - when(is_own, degree).otherwise(0)
    gain = col("weight") - volume_without_node / total_degree * degree
    should_send = is_own | (uniform_hash(col("draw"), col("dst")) < MOVING_SHARE)
    node_aggs = [
        max_by(community, struct(gain, is_own, xxhash64(community))).alias("community"),
        F.max(degree).alias("degree"),
        xxhash64(F.max("draw")).alias("draw"),
    ]

    receiver_degree = when(is_own, degree).otherwise(col("dst_degree")).alias("degree")
    message_columns = [
        receiver(),
        community,
        "volume",
        receiver_degree,
        "weight",
        is_own,
        "draw",
    ]
    has_hubs = not nodes.filter(degree > HUB_DEGREE).isEmpty()

    def select_best_community(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("id", community)
            .agg(*candidate_aggs)
            .groupBy("id")
            .agg(*node_aggs)
        )

    edges = skew_lookup_join(
        symmetrize_edges(pairs), rename_for_endpoint(nodes, "dst"), "dst"
    )
    initial_columns = {
        "community": col("id"),
        "volume": degree,
        "draw": lit(seed).cast("long"),
    }
    senders = nodes.withColumns(initial_columns)
    state = None
    with messaging(
        edges, nodes, 2 * work.count(pairs) + work.count(nodes), work
    ) as routes:
        for _ in range(SWEEPS_PER_LEVEL):
            if state is not None:
                volumes = state.groupBy(community).agg(F.sum(degree).alias("volume"))
                senders = skew_lookup_join(state, volumes, "community", save_in=work)
            messages = routes.join(senders).filter(should_send).select(*message_columns)
            next_state = select_best_community(
                messages.filter(degree <= HUB_DEGREE).repartition("id")
            )
            if has_hubs:
                next_state = next_state.union(
                    select_best_community(messages.filter(degree > HUB_DEGREE))
                )
            previous_state, state = state, work.cut(next_state)
            work.release(previous_state)
    return work.save(state.drop("draw"))


def detect_communities(graph: SimpleGraph, work: Workspace, seed: int = 0) -> DataFrame:
    """Return each page's ``community``, along with ``n_pages`` and the overall ``modularity``.

    A community is named after its lexicographically smallest title. Each level moves nodes between
    communities and then contracts every community to one node, until the modularity gain falls
    below MIN_LEVEL_GAIN. With stable ids, the result is deterministic for a given graph.
    """
    pairs = undirected_edges(graph, work)
    total_degree = 2 * work.count(pairs)
    nodes = work.save(
        with_occurrence_count(graph.pages.select("id"), endpoints(pairs), "degree")
    )
    pairs = pairs.withColumn("weight", lit(1).cast("long"))
    members, modularity, level = graph.pages, 0.0, 0
    while work.count(pairs):
        moved_nodes = _move_nodes(nodes, pairs, total_degree, seed + level, work)
        assignments = moved_nodes.drop("degree")
        community_id = col("community").alias("id")
        members = work.save(
            skew_lookup_join(members, assignments, "id").select(community_id, "title")
        )

        supernodes = moved_nodes.groupBy(community_id).agg(
            F.sum("degree").alias("degree")
        )
        nodes = work.save(
            supernodes, by_chance=F.sum((col("degree") / total_degree) ** 2)
        )
        cross_edges = canonicalize_pairs(
            join_endpoint_attributes(pairs, assignments, work),
            "src_community",
            "dst_community",
        )
        cross_edges = cross_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        pairs = work.save(cross_edges, crossing=F.sum("weight"))

        internal_fraction = (
            1 - 2 * (work.measure(pairs, "crossing") or 0) / total_degree
        )
        previous_modularity = modularity
        modularity = internal_fraction - work.measure(nodes, "by_chance")
        if level and modularity - previous_modularity < MIN_LEVEL_GAIN:
            break
        level += 1

    communities = members.groupBy("id").agg(
        F.min("title").alias("community"), count("*").alias("n_pages")
    )
    page_communities = skew_lookup_join(members, communities, "id")
    return page_communities.select(
        "title", "community", "n_pages", lit(modularity).alias("modularity")
    )
