"""Page rankings aggregated by wiki category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkloom.functions import markup
from linkloom.functions.numbers import rounded_sort_key
from linkloom.functions.sets import set_fingerprint
from linkloom.operators.edges import explode_links
from linkloom.operators.traversal import (
    BURSTS_BEFORE_SHORTCUTS,
    doubled,
    messaging,
    receiver,
    repeat_while_active,
)
from linkloom.runtime.ordering import top_per_group, with_position
from linkloom.runtime.skew import skew_lookup_join, skew_many_to_many_join
from linkloom.runtime.workspace import Workspace

# For sizing partitions: the estimated bitset words sent from a category to a parent per iteration.
WORDS_PER_EDGE = 16


def ranked_members(graph: DataFrame, ranking: DataFrame, work: Workspace) -> DataFrame:
    """Return distinct pairs of ``category`` and member ``title``, with the member's ``rank``."""
    target = col("target")
    category_links = explode_links(graph.select("title", "links")).filter(
        target.startswith(markup.CATEGORY_PREFIX)
    )
    members = category_links.select(
        markup.strip_link_label(target).alias("category"), "title"
    ).distinct()
    return work.save(
        skew_lookup_join(
            members, ranking.select("title", "rank"), "title", save_in=work
        )
    )


def top_pages_per_category(members: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top ``k`` members, with their ``place`` and total ``n_members``."""
    sizes = members.groupBy("category").agg(count("*").alias("n_members"))
    order = [rounded_sort_key(col("rank")).desc(), "title"]
    top_k = top_per_group(members, ["category"], order, k).join(sizes, "category")
    return top_k.select("category", "place", "title", "rank", "n_members")


def _bundle_bit_mask() -> Column:
    return expr("shiftleft(1L, int(bundle % 64))")


def _bundle_word_index() -> Column:
    return expr("bundle div 64").alias("word")


def _packed(pairs: DataFrame) -> DataFrame:
    """Pack rows of category ``id``, ``bundle`` and ``depth`` into 64-bit bitset words."""
    aggs = bit_or(_bundle_bit_mask()).alias("under"), F.max("depth").alias("depth")
    return pairs.groupBy("id", _bundle_word_index()).agg(*aggs)


def _propagate_to_ancestors(
    memberships: DataFrame, parents: DataFrame, n_rows: int, work: Workspace
) -> DataFrame:
    """Propagate each category's bundle bitset, ``under``, to its ancestors word by word.

    Only words with newly set (``fresh``) bits are sent. ``depth`` is the step of the last update.
    """
    is_own, bitset = col("own"), col("under")
    new_bits = bit_or(bitset).bitwiseXOR(bit_or(when(is_own, bitset).otherwise(0)))
    own_depth, incoming_depth = (
        F.max(when(cond, col("depth"))) for cond in (is_own, ~is_own)
    )
    aggs = {
        "under": bit_or(bitset),
        "fresh": new_bits,
        "active": new_bits != 0,
        "depth": when(new_bits != 0, incoming_depth + 1).otherwise(own_depth),
    }
    with messaging(parents, memberships.select("id").distinct(), n_rows, work) as edges:

        def run_superstep(state: DataFrame) -> DataFrame:
            messages = (
                edges.join(state)
                .filter(is_own | col("active"))
                .groupBy(receiver(), "word")
            )
            return messages.agg(*(value.alias(name) for name, value in aggs.items()))

        initial_state = _packed(memberships).withColumn("active", lit(True))
        return repeat_while_active(
            initial_state, run_superstep, work, BURSTS_BEFORE_SHORTCUTS
        )


def _propagate_by_pointer_jumping(
    state: DataFrame, parents: DataFrame, work: Workspace
) -> DataFrame:
    """Finish propagation in deep hierarchies using shortcuts that double in length each iteration.

    Shortcuts deliver bundles out of depth order, so ``depth`` is tracked per (category, bundle)
    pair from here on. Only pairs whose depth just decreased are sent along the direct edges.
    """
    bundle = explode(sequence(col("word") * 64, col("word") * 64 + 63)).alias("bundle")
    frontier = state.filter("active").select("id", bundle, "depth", "fresh")
    frontier = frontier.filter(col("fresh").bitwiseAND(_bundle_bit_mask()) != 0).drop(
        "fresh"
    )
    depths = work.save(frontier.withColumn("active", lit(True)))
    visited = state.select("id", "word", "under")
    shortcuts = parents
    start_depth = state.agg(F.max("depth")).first()[0]
    min_depth = F.min("depth")
    improved = ~min_depth.eqNullSafe(F.min(when(~col("active"), col("depth"))))

    def propagate(pairs: DataFrame, edges: DataFrame) -> DataFrame:
        joined = skew_many_to_many_join(
            pairs, edges.withColumnRenamed("src", "id"), "id"
        )
        depth = (col("depth") + col("length")).alias("depth")
        return joined.select(receiver(), "bundle", depth, _bundle_word_index())

    while True:
        shortcuts = doubled(shortcuts, work)
        candidates = propagate(depths.filter("active"), parents).union(
            propagate(depths, shortcuts)
        )
        candidates = candidates.join(visited, ["id", "word"], "left").fillna(
            0, ["under"]
        )
        candidates = candidates.filter(col("under").bitwiseAND(_bundle_bit_mask()) == 0)
        pairs = depths.withColumn("active", lit(False))
        pairs = pairs.union(candidates.select("id", "bundle", "depth", lit(True)))
        updated = pairs.groupBy("id", "bundle").agg(
            min_depth.alias("depth"), improved.alias("active")
        )
        previous = depths
        depths = work.save(updated, active=count_if("active"))
        work.release(previous)
        if not work.measure(depths, "active"):
            return _packed(depths.filter(col("depth") > start_depth))


def category_tree_rank(members: DataFrame, work: Workspace) -> DataFrame:
    """Roll up title counts and ranks to every ancestor category, counting each title once.

    Titles with the same set of categories are pre-aggregated and propagated as one *bundle*. Each
    category tracks its descendant bundles in a bitset, so cycles and multiple parents cost one bit
    per pair. Bundles are numbered so that those of one category have nearby ids.
    """
    category_sets = members.groupBy("title").agg(
        set_fingerprint("category").alias("filing"),
        F.min(xxhash64("category")).alias("near"),
        F.max("rank").alias("rank"),
    )
    bundles = category_sets.groupBy("filing", "near").agg(
        F.min("title").alias("title"),
        count("*").alias("n_titles"),
        F.sum("rank").alias("rank"),
    )
    bundles = with_position(bundles.drop("filing"), ["near", "title"], work)
    bundles = work.save(bundles.withColumnRenamed("position", "bundle"))
    memberships = skew_lookup_join(
        members.select("title", "category"), bundles.select("title", "bundle"), "title"
    )
    memberships = work.save(
        memberships.select("category", "bundle", lit(1)).toDF("id", "bundle", "depth")
    )
    categories = work.save(
        members.groupBy("category").agg(count("*").alias("n_members"))
    )
    subcategories = members.filter(col("title").startswith(markup.CATEGORY_PREFIX))
    parents = work.save(
        subcategories.select("title", "category", lit(1)).toDF("src", "dst", "length")
    )

    state = _propagate_to_ancestors(
        memberships,
        parents,
        work.count(memberships) + WORDS_PER_EDGE * work.count(parents),
        work,
    )
    words = state.select("id", "word", "under", "depth")
    if work.measure(state, "active"):
        words = words.union(_propagate_by_pointer_jumping(state, parents, work))

    entry = struct(_bundle_bit_mask().alias("bit"), "n_titles", "rank")
    bundles_by_word = bundles.groupBy(_bundle_word_index()).agg(
        collect_list(entry).alias("bundles")
    )
    rows = skew_lookup_join(words, work.save(bundles_by_word), "word").select(
        "*", inline("bundles")
    )
    descendants = rows.filter(col("under").bitwiseAND(col("bit")) != 0)
    totals = descendants.groupBy(col("id").alias("category")).agg(
        F.sum("n_titles").alias("n_under"),
        F.sum("rank").alias("total_rank"),
        F.max("depth").alias("depth"),
    )
    return categories.join(totals, "category")
