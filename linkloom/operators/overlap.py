"""Exact set-similarity joins on the link sets and referrer sets of pages.

Both joins operate on *memberships*: one row per ``item`` in the set of page ``id``. Sets are never
collected into a single row, so they can be of any size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from linkloom.functions.sets import set_fingerprint
from linkloom.operators.edges import (
    SimpleGraph,
    rename_for_endpoint,
    symmetrize_edges,
    canonicalize_pairs,
    join_endpoint_attributes,
    with_occurrence_count,
)
from linkloom.runtime.frames import repartition_small_scan
from linkloom.runtime.ordering import top_per_group, with_position
from linkloom.runtime.skew import skew_lookup_join, skew_many_to_many_join
from linkloom.runtime.workspace import Workspace

# Link lists up to this length are expanded directly into all pairs of targets.
SHORT_LIST = 200
# Likely matches sampled per top-k position to bound the overlap. This does not affect the result.
TRIALS_PER_PLACE = 4

PAIR = ["src", "dst"]
SIZED_PAIR = [*PAIR, "src_size", "dst_size"]


def _rename_for_endpoint(memberships: DataFrame, end: str) -> DataFrame:
    """Rename membership columns for one side of a self-join, keeping ``item`` as the join key."""
    return rename_for_endpoint(memberships, end).withColumnRenamed(
        f"{end}_item", "item"
    )


def _sets(memberships: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and any extra ``aggregates`` of each page's set."""
    fingerprint = set_fingerprint("item").alias("fingerprint")
    return memberships.groupBy("id").agg(
        count("*").alias("size"), fingerprint, *aggregates
    )


def _with_representative(sets: DataFrame, work: Workspace) -> DataFrame:
    """Add ``leader``, the representative (lowest id) of all pages with an identical set."""
    leaders = sets.groupBy("fingerprint").agg(F.min("id").alias("leader"))
    return work.save(skew_lookup_join(sets, leaders, "fingerprint").drop("fingerprint"))


def _count_shared_items(
    pairs: DataFrame, memberships: DataFrame, work: Workspace
) -> DataFrame:
    """Compute ``n_shared`` for each overlapping pair by probing the larger set with the smaller.

    ``pairs`` must have ``src``, ``dst``, ``src_size`` and ``dst_size``.
    """
    src_is_smaller = col("src_size") <= col("dst_size")
    smaller = when(src_is_smaller, col("src")).otherwise(col("dst"))
    larger = when(src_is_smaller, col("dst")).otherwise(col("src"))
    oriented_pairs = pairs.select(*PAIR, smaller.alias("id"), larger.alias("larger"))
    probes = skew_many_to_many_join(oriented_pairs, memberships, "id")
    probes = probes.select(*PAIR, col("larger").alias("id"), "item")
    shared_items = skew_lookup_join(
        probes, memberships, ["id", "item"], "semi", save_in=work
    )
    return shared_items.groupBy(*PAIR).agg(count("*").alias("n_shared"))


def _with_overlap_lower_bound(
    leaders: DataFrame, listed: DataFrame, k: int, work: Workspace
) -> DataFrame:
    """Add ``bar``, a lower bound (at least 2) on the overlap of each set's top ``k`` matches.

    The bound comes from neighbouring sets in signature order, which tend to be similar.
    """
    ordered = with_position(leaders, ["signature", "id"], work).select(
        "id", "size", "position"
    )
    position = col("src_position")
    next_positions = explode(sequence(position + 1, position + TRIALS_PER_PLACE * k))
    sample_pairs = rename_for_endpoint(ordered, "src").withColumn(
        "dst_position", next_positions
    )
    sample_pairs = work.save(
        sample_pairs.join(rename_for_endpoint(ordered, "dst"), "dst_position").select(
            *SIZED_PAIR
        )
    )
    overlaps = symmetrize_edges(
        work.save(_count_shared_items(sample_pairs, listed, work))
    )
    kth_match = top_per_group(overlaps, ["src"], [desc("n_shared")], k).filter(
        col("place") == k
    )
    bounds = leaders.join(
        kth_match.select(col("src").alias("id"), "n_shared"), "id", "left"
    )
    return work.save(
        bounds.withColumn("bar", greatest("n_shared", lit(2))).drop("n_shared")
    )


def _contenders(
    leaders: DataFrame, listed: DataFrame, k: int, work: Workspace
) -> DataFrame:
    """Return candidate set pairs, including self-pairs, whose overlap could reach ``bar``.

    Uses prefix filtering, with link lists ordered shortest first. Two sets that share ``bar`` lists
    both have at least that many remaining (``room``) at their first common list, so the longest
    lists are excluded from the join. Each differing ``signature`` bit implies a list that belongs
    to only one of the sets, which prunes most other pairs.
    """
    entries = skew_lookup_join(
        listed, _with_overlap_lower_bound(leaders, listed.drop("length"), k, work), "id"
    )
    entries = with_position(entries, ["length", "item"], work, within=["id"])
    suffix_length = (col("size") - col("position") + 1).alias("room")
    entries = entries.select(
        "item", "id", "size", "signature", "bar", suffix_length
    ).filter("room > 1")
    entries = work.save(entries.repartition("id"))
    pairs = skew_many_to_many_join(
        _rename_for_endpoint(entries.filter("room >= bar"), "src"),
        _rename_for_endpoint(entries, "dst"),
        "item",
    )
    hamming_distance = bit_count(col("src_signature").bitwiseXOR(col("dst_signature")))
    max_overlap = least(
        "dst_room", (col("src_size") + col("dst_size") - hamming_distance) / 2
    )
    endpoints = [
        struct(col(end).alias("id"), col(f"{end}_size").alias("size")) for end in PAIR
    ]
    low = least(*endpoints)
    high = greatest(*endpoints)
    pairs = pairs.filter(max_overlap >= col("src_bar")).select(
        low.id, high.id, low["size"], high["size"]
    )
    return work.save(pairs.toDF(*SIZED_PAIR).distinct())


def _long_list_candidates(
    listed: DataFrame, sets: DataFrame, k: int, work: Workspace
) -> DataFrame:
    """Return candidate pairs covering each page's top ``k`` matches, based on long lists only.

    Pages on the same long lists differ only by title, so only one representative is compared and
    only the first few pages of each group can reach a top ``k``.
    """
    sets = _with_representative(sets.filter(col("size") > 1), work)
    leaders = sets.filter(col("id") == col("leader")).drop("leader")
    candidates = _contenders(leaders, listed, k, work)
    listed = listed.drop("length")
    overlaps = _count_shared_items(candidates, listed, work).filter(col("n_shared") > 1)
    overlaps = work.save(symmetrize_edges(overlaps).distinct())

    # Keep k + 1, because a page can appear among the top matches of its own group.
    top_members = top_per_group(sets, ["leader"], ["id"], k + 1).select("leader", "id")
    matches = skew_lookup_join(overlaps, top_members.toDF("dst", "partner"), "dst")
    top_matches = top_per_group(matches, ["src"], [desc("n_shared"), "partner"], k + 1)
    pairs = skew_lookup_join(
        sets,
        work.save(top_matches.select(col("src").alias("leader"), "partner")),
        "leader",
    )
    return canonicalize_pairs(pairs, "id", "partner").select(*PAIR)


def _count_shared_referrers(
    memberships: DataFrame, k: int, short_list_limit: int, work: Workspace
) -> DataFrame:
    """Compute the exact ``n_shared`` for every pair that could be in a page's top ``k``."""
    lengths = memberships.groupBy("item").agg(count("*").alias("length"))
    # The 64 longest lists generate the most pairs, so each gets a different signature bit.
    lengths = work.save(with_position(lengths, [desc("length"), "item"], work))
    memberships = work.save(skew_lookup_join(memberships, lengths, "item"))
    is_long = col("length") > short_list_limit
    long_entries = memberships.filter(is_long).select("id", "item", "length")
    signature = bit_or(expr("shiftleft(1L, int(position % 64))")).alias("signature")
    long_sets = work.save(
        _sets(memberships.filter(is_long), signature), most=F.max("size")
    )
    long_sizes = long_sets.select("id", "size")

    short_entries = skew_lookup_join(
        memberships.filter(~is_long), long_sizes, "id", "left"
    ).fillna(0)
    short_entries = work.save(short_entries.select("item", "id", "size"))
    pairs = repartition_small_scan(_rename_for_endpoint(short_entries, "src")).join(
        _rename_for_endpoint(short_entries, "dst"), "item"
    )
    pairs = pairs.filter(col("src") < col("dst")).select(
        *SIZED_PAIR, lit(1).alias("vote")
    )
    if (work.measure(long_sets, "most") or 0) > 1:
        candidates = work.save(_long_list_candidates(long_entries, long_sets, k, work))
        candidates = join_endpoint_attributes(candidates, long_sizes, work)
        pairs = pairs.union(candidates.select(*SIZED_PAIR, lit(0)))

    both_on_long_lists = (col("src_size") > 0) & (col("dst_size") > 0)
    short_counts = pairs.groupBy(*SIZED_PAIR).agg(F.sum("vote").alias("n_shared"))
    short_counts = work.save(
        short_counts.filter((col("n_shared") > 1) | both_on_long_lists)
    )
    long_counts = _count_shared_items(
        short_counts.filter(both_on_long_lists), long_entries.drop("length"), work
    )
    partial_counts = short_counts.select(*PAIR, "n_shared").union(long_counts)
    return partial_counts.groupBy(*PAIR).agg(F.sum("n_shared").alias("n_shared"))


def cocited_pages(
    graph: SimpleGraph, work: Workspace, k: int = 10, short_list_limit: int = SHORT_LIST
) -> DataFrame:
    """Return each page's top ``k`` co-cited pages, requiring at least two shared referrers.

    The result is exact. Short link lists are expanded into pairs, producing at most
    ``short_list_limit`` rows per link. Expanding longer lists would be quadratic, so they generate
    only candidates that can reach a top ``k``, and their part of each count is then looked up.
    """
    pages = work.save(
        with_occurrence_count(graph.pages, graph.edges.select("dst"), "n_referrers")
    )
    eligible_pages = pages.filter(col("n_referrers") > 1).select("id")
    memberships = skew_lookup_join(graph.edges.toDF("item", "id"), eligible_pages, "id")
    overlaps = _count_shared_referrers(
        work.save(memberships), k, short_list_limit, work
    )

    matches = symmetrize_edges(overlaps.filter(col("n_shared") > 1))
    top_matches = work.save(
        top_per_group(matches, ["src"], [desc("n_shared"), "dst"], k)
    )
    union_size = col("src_n_referrers") + col("dst_n_referrers") - col("n_shared")
    return join_endpoint_attributes(top_matches, pages, work).select(
        col("src_title").alias("title"),
        col("dst_title").alias("related"),
        "place",
        "n_shared",
        (col("n_shared") / union_size).alias("similarity"),
    )


def similar_link_lists(
    graph: SimpleGraph,
    work: Workspace,
    threshold: Fraction = Fraction(4, 5),
    min_links: int = 5,
) -> DataFrame:
    """Return all page pairs whose link sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): each set is ordered
    by ascending target frequency, and two sets can only match if their prefixes overlap. Hubs sort
    last and so stay out of the join. Identical sets are deduplicated before the search and expanded
    only in the output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    size = col("size")
    src_size = col("src_size")
    dst_size = col("dst_size")
    memberships = graph.edges.toDF("id", "item")
    sets = _with_representative(
        work.save(_sets(memberships).filter(size >= min_links)), work
    )
    leaders = sets.filter(col("id") == col("leader")).select("id", "size")

    leader_items = work.save(skew_lookup_join(memberships, leaders, "id"))
    with_frequency = skew_lookup_join(
        leader_items, leader_items.groupBy("item").count(), "item"
    )
    ordered = with_position(with_frequency, ["count", "item"], work, within=["id"])
    # ``room`` is an upper bound on the overlap with any set whose first common target is this one.
    ordered = ordered.select(
        "item", "id", "size", (size - col("position") + 1).alias("room")
    )
    probe_prefixes = work.save(
        ordered.filter(col("room") * denominator >= size * numerator)
    )
    index_prefixes = probe_prefixes.filter(meets_threshold(col("room"), size, size))
    pairs = skew_many_to_many_join(
        _rename_for_endpoint(probe_prefixes, "dst"),
        _rename_for_endpoint(index_prefixes, "src"),
        "item",
    )
    src_is_smaller = array(src_size, "src") < array(dst_size, "dst")
    max_overlap = least("src_room", "dst_room")
    filtered_pairs = pairs.filter(
        src_is_smaller & meets_threshold(max_overlap, src_size, dst_size)
    )
    candidates = work.save(filtered_pairs.select(*SIZED_PAIR).distinct())

    overlaps = candidates.join(
        _count_shared_items(candidates, leader_items.drop("size"), work), PAIR
    )
    similar_pairs = overlaps.filter(
        meets_threshold(col("n_shared"), src_size, dst_size)
    )
    union_size = src_size + dst_size - col("n_shared")
    similar_pairs = similar_pairs.select(
        *PAIR, "n_shared", (col("n_shared") / union_size).alias("similarity")
    )
    duplicate_sets = (
        sets.filter(col("id") != col("leader")).select("leader", "size").distinct()
    )
    matches = work.save(
        similar_pairs.union(duplicate_sets.select("leader", "leader", "size", lit(1.0)))
    )
    return _expand_representative_pairs(
        matches, sets.join(graph.pages, "id").select("leader", "title"), work
    )


def _expand_representative_pairs(
    matches: DataFrame, members: DataFrame, work: Workspace
) -> DataFrame:
    """Expand matching pairs of representatives into the title pairs of their group members."""
    members = work.save(members)
    left_expanded = skew_many_to_many_join(
        members.toDF("src", "left"), matches, "src"
    ).repartition("left")
    pairs = skew_many_to_many_join(
        work.save(left_expanded), members.toDF("dst", "right"), "dst"
    )
    return pairs.filter(
        (col("src") != col("dst")) | (col("left") < col("right"))
    ).select(
        least("left", "right").alias("title_a"),
        greatest("left", "right").alias("title_b"),
        "n_shared",
        "similarity",
    )
