"""Page embeddings by iterative random projection (Chen, Sultan, Tian, Chen and Skiena, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
)

from linkloom.functions.numbers import uniform_hash
from linkloom.operators.edges import (
    SimpleGraph,
    symmetrize_edges,
    endpoints,
    undirected_edges,
    with_occurrence_count,
)
from linkloom.runtime.skew import PartitionedJoinSide, skew_lookup_join
from linkloom.runtime.workspace import Workspace, loop_partitions

DIMENSIONS = 32
SMOOTHING_STEPS = 4
# Neighbours are weighted by their degree to this power, so hubs do not dominate every embedding.
DEGREE_EXPONENT = -0.25
# For partition sizing, this many vector components are roughly the size of one ordinary row.
NUMBERS_PER_ROW = 8
MIN_HUB_DEGREE = 32


def _build_routing_table(
    edges: DataFrame, degrees: DataFrame, n_partitions: int
) -> DataFrame:
    """For each page ``id`` and partition ``part``, list the ``receivers`` of the page's vector.

    A page's incoming vectors are normally summed in its own partition. For hubs, they are
    pre-aggregated in the senders' partitions instead, which reduces replication and avoids skew.
    """
    hubs = degrees.filter(col("degree") >= max(MIN_HUB_DEGREE, 2 * n_partitions))
    hubs = hubs.selectExpr("id AS dst", "true AS is_hub")
    self_loops = degrees.selectExpr("id AS src", "id AS dst", "false AS is_hub")
    routes = skew_lookup_join(edges, hubs, "dst", "left").unionByName(self_loops)
    partition_key = when(col("is_hub"), col("src")).otherwise(col("dst"))
    partition_id = pmod(F.hash(partition_key), lit(n_partitions)).alias("part")
    routes = routes.select(col("src").alias("id"), partition_id, "dst").repartition(
        "id", "part"
    )
    return routes.groupBy("id", "part").agg(collect_list("dst").alias("receivers"))


def _to_float_vector(components: list[Column]) -> Column:
    return array(*(component.cast("float") for component in components)).alias("vector")


def page_embeddings(
    graph: SimpleGraph, work: Workspace, dimensions: int = DIMENSIONS, seed: int = 0
) -> DataFrame:
    """Return each page's ``degree`` and unit-length ``embedding`` (all zeros for isolated pages).

    Vectors are initialized randomly and repeatedly smoothed over their neighbours, so pages with
    similar neighbourhoods get similar embeddings.

    Pages are split into a few large partitions, and each vector is shuffled once per partition that
    needs it rather than once per edge. Vectors are shuffled as floats and summed as doubles.
    """
    pairs = undirected_edges(graph, work)
    component_names = [f"x{axis}" for axis in range(dimensions)]
    degree, length = col("degree"), col("length")
    random_components = {
        name: uniform_hash(lit(seed), lit(axis), col("id")) - 0.5
        for axis, name in enumerate(component_names)
    }
    l2_norm = sqrt(sum(col(name) * col(name) for name in component_names))
    weight = F.pow(greatest(degree, lit(1)), DEGREE_EXPONENT) / l2_norm
    weighted_vector = _to_float_vector(
        [col(name) * col("pull") for name in component_names]
    )
    partial_vector = _to_float_vector([col(name) for name in component_names])
    sums = [
        F.sum(col("vector")[axis]).alias(name)
        for axis, name in enumerate(component_names)
    ]
    n_messages = count("*").alias("n")
    n_neighbours = (F.sum("n") - 1).alias("degree")

    degrees = work.save(
        with_occurrence_count(graph.pages.select("id"), endpoints(pairs), "degree")
    )
    n_rows = dimensions * graph.n_pages // NUMBERS_PER_ROW
    n_partitions = loop_partitions(n_rows, work.spark.sparkContext.defaultParallelism)

    def apply_weights(replicas: DataFrame) -> DataFrame:
        return replicas.withColumn("pull", weight).select(
            "part", "receivers", weighted_vector
        )

    def sum_by_receiver(replicas: DataFrame) -> DataFrame:
        messages = replicas.select("part", explode("receivers").alias("id"), "vector")
        partial_sums = (
            messages.groupBy("part", "id")
            .agg(n_messages, *sums)
            .select("id", "n", partial_vector)
        )
        return partial_sums.repartition("id").groupBy("id").agg(n_neighbours, *sums)

    with work.looping(2 * work.count(pairs) + n_rows):
        routes = _build_routing_table(
            work.adopt(symmetrize_edges(pairs)), degrees, n_partitions
        )
        routes = PartitionedJoinSide.of_aggregate(routes.repartition("id"), "id", work)
        # Initial vectors are derived from the ids, so they can be generated after the shuffle.
        initial_routes = routes.join(degrees).repartitionById(n_partitions, "part")
        state = sum_by_receiver(
            apply_weights(initial_routes.withColumns(random_components))
        )
        for _ in range(SMOOTHING_STEPS - 1):
            state = sum_by_receiver(
                apply_weights(routes.join(state)).repartitionById(n_partitions, "part")
            )
        unit_vector = array(
            *(
                when(degree > 0, col(name) / length).otherwise(0.0)
                for name in component_names
            )
        )
        state_with_norm = state.withColumn("length", l2_norm)
        embeddings = state_with_norm.select(
            "id", degree, unit_vector.alias("embedding")
        )
        with_titles = embeddings.join(graph.pages.hint("shuffle_hash"), "id")
        return work.cut(with_titles.select("title", "degree", "embedding"))
