"""Non-iterative degree statistics and indexes for a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linkloom.operators.edges import distinct_link_pairs, explode_links
from linkloom.runtime.ordering import with_position
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

BACKLINKS_PER_CHUNK = 500
MISSING_PAGE_ID = -1


def page_degrees(graph: DataFrame, work: Workspace) -> DataFrame:
    """Count distinct in/out neighbours and missing targets per title, excluding self-links."""
    titles = work.save(graph.select("title").distinct())
    known_targets = titles.select(
        col("title").alias("target"), lit(True).alias("known")
    )
    pairs = work.save(
        skew_lookup_join(
            distinct_link_pairs(graph), known_targets, "target", "left", save_in=work
        )
    )
    outgoing = pairs.groupBy("title").agg(
        count("known").alias("out_pages"),
        count_if(col("known").isNull()).alias("missing_targets"),
    )
    incoming = pairs.filter("known").groupBy("target").count().toDF("title", "in_pages")
    counts = (
        titles.join(outgoing, "title", "left").join(incoming, "title", "left").fillna(0)
    )
    return counts.select(
        "title",
        "out_pages",
        "in_pages",
        "missing_targets",
        (col("in_pages") == 0).alias("is_orphan"),
        (col("out_pages") == 0).alias("is_dead_end"),
    )


def degree_distribution(pages: DataFrame) -> DataFrame:
    """Count deduplicated pages by ``direction`` and ``degree``, measured in link slots.

    The final window has one row per distinct degree, so its size is bounded by roughly the square
    root of the total slot count.
    """
    incoming = (
        explode_links(pages.select("links"))
        .groupBy("target")
        .count()
        .toDF("title", "in")
    )
    outgoing = pages.select("title", size("links").cast("long").alias("out"))
    degrees = outgoing.join(incoming, "title", "left").fillna(0)
    by_degree = degrees.unpivot([], ["in", "out"], "direction", "degree").groupBy(
        "direction", "degree"
    )
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("n_pages").over(direction_window.orderBy(desc("degree")))
    share = cumulative_count / F.sum("n_pages").over(direction_window)
    return by_degree.agg(count("*").alias("n_pages")).withColumn(
        "share_at_least", share
    )


def backlink_index(
    graph: DataFrame, work: Workspace, chunk_size: int = BACKLINKS_PER_CHUNK
) -> DataFrame:
    """Return each target's sorted ``referrers`` in numbered chunks.

    The sort for a high-degree target is distributed across multiple tasks.
    """
    pairs = work.save(explode_links(graph.select("title", "links")).distinct())
    numbered = with_position(pairs, ["title"], work, within=["target"])
    chunk_no = ceil(col("position") / chunk_size).cast("int").alias("chunk_no")
    referrers = sort_array(collect_list("title")).alias("referrers")
    chunks = numbered.groupBy("target", chunk_no).agg(referrers)
    totals = pairs.groupBy("target").agg(count("*").alias("n_referrers"))
    chunk_numbers = sequence(lit(1), ceil(col("n_referrers") / chunk_size).cast("int"))
    totals_per_chunk = totals.withColumn("chunk_no", explode(chunk_numbers))
    return chunks.join(totals_per_chunk, ["target", "chunk_no"])


def encode_graph_ids(pages: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive ids to deduplicated pages in title order.

    Returns the dictionary (``title``, ``page_no``) and the encoded graph (``page_no``,
    ``link_nos``). Slots that match no page are encoded as -1 to preserve list lengths.
    """
    numbered = with_position(pages.select("title", "links"), ["title"], work)
    numbered = work.save(
        numbered.withColumn("page_no", col("position") - 1).drop("position")
    )
    dictionary = numbered.select("title", "page_no")
    slots = numbered.select(
        "page_no", posexplode_outer("links").alias("link_pos", "title")
    )
    encoded_slots = skew_lookup_join(
        slots, dictionary.toDF("title", "link_no"), "title", "left"
    )
    entry = struct(
        "link_pos", coalesce("link_no", lit(MISSING_PAGE_ID)).alias("link_no")
    )
    entries = sort_array(collect_list(when(col("link_pos").isNotNull(), entry)))
    return dictionary, encoded_slots.groupBy("page_no").agg(
        entries["link_no"].alias("link_nos")
    )


def mutual_links(pages: DataFrame) -> DataFrame:
    """Return pairs of deduplicated pages that link to each other, with link counts per direction.

    Both directions share a grouping key, which avoids a self-join.
    """
    title, target = col("title"), col("target")
    pair_key = least(title, target).alias("title_a"), greatest(title, target).alias(
        "title_b"
    )
    slots = explode_links(pages.select("title", "links")).filter(title != target)
    counts = slots.groupBy(*pair_key).agg(
        count_if(title < target).alias("links_ab"),
        count_if(title > target).alias("links_ba"),
    )
    return counts.filter((col("links_ab") > 0) & (col("links_ba") > 0))
