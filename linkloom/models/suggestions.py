"""Link prediction: the exact top k missing links per page, scored over all edges.

Ignoring direction, each common neighbour of two pages contributes the inverse of its degree (the
resource allocation index; Zhou, Lü and Zhang, 2009). The suggested page gets a bonus if it links
back, plus its ``appeal``: the square root of the fraction of all pages that link to it.

Hubs are not expanded into pairs. Each adjacency list, and the global list of all pages, is scanned
by descending appeal until no later entry can reach the top k (the threshold algorithm; Fagin,
Lotem and Naor, 2003). Scores are fixed-point integers, so summation order cannot affect ties.

Lists are joined to their source pages as arrays. Pairs are generated, scored and pruned in the
source page's task, so only the remaining top-k candidates are ever shuffled or written.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    floor,
    least,
    lit,
    nth_value,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from linkloom.operators.edges import (
    SimpleGraph,
    join_endpoint_attributes,
    with_occurrence_count,
)
from linkloom.runtime.ordering import top_per_group, with_position
from linkloom.runtime.skew import skew_lookup_join, skew_many_to_many_join
from linkloom.runtime.workspace import PROMPT_CLEANUP, Workspace, loop_partitions

LINK_BACK_BONUS = 0.15
MIN_EDGES_TO_HIDE = 5
FIRST_DEPTH, DEEPENING = 32, 16
ONE = 2**32
# Penalty that keeps the score of an already linked pair negative.
LINKED = -(2**62)

# Sentinel ``middle`` id for the global list of all pages.
EVERYONE = -1
ENTRIES_PER_ROW = 64
# A source page that scans more entries than this has them sharded by target across tasks.
ENTRIES_PER_SHARD = 250_000

PAIR = ["src", "dst"]
ENTRY = ["dst", "appeal", "unread"]


@dataclass(frozen=True)
class _CandidateSearch:
    """Top-k candidate search over a graph's sorted adjacency lists.

    ``pages`` holds each page's ``appeal`` and its ``position`` in that order. ``lists`` has one row
    per neighbour ``id`` of each ``middle`` page, with its ``position`` in the list and the list's
    ``width`` and ``weight``. ``direct`` is the contribution of edges between the two pages to the
    score of suggesting ``id`` to ``middle``.
    """

    graph: SimpleGraph
    pages: DataFrame
    lists: DataFrame
    k: int
    work: Workspace

    @classmethod
    def prepare(cls, graph: SimpleGraph, k: int, work: Workspace) -> _CandidateSearch:
        in_degrees = with_occurrence_count(
            graph.pages.select("id"), graph.edges.select("dst"), "in_pages"
        )
        appeal = floor(ONE * sqrt(col("in_pages") / graph.n_pages)).alias("appeal")
        order = [desc("appeal"), "id"]
        pages = work.save(with_position(in_degrees.select("id", appeal), order, work))
        edge_scores = graph.edges.select("dst", "src", lit(LINKED)).toDF(
            "middle", "id", "direct"
        )
        edge_scores = edge_scores.union(
            graph.edges.select(*PAIR, lit(int(LINK_BACK_BONUS * ONE)))
        )
        neighbours = work.save(
            edge_scores.groupBy("middle", "id").agg(F.sum("direct").alias("direct"))
        )
        degrees = neighbours.groupBy("middle").agg(count("*").alias("width"))
        lists = skew_lookup_join(neighbours, pages.drop("position"), "id")
        lists = with_position(lists, order, work, within=["middle"])
        lists = skew_lookup_join(lists.drop("appeal"), work.save(degrees), "middle")
        lists = lists.withColumn("weight", floor(ONE / col("width"))).repartition("id")
        return cls(graph, pages, work.save(lists), k, work)

    def _best(self, pairs: DataFrame) -> DataFrame:
        order = [desc("score"), "dst"]
        return top_per_group(pairs.select(*PAIR, "score"), ["src"], order, self.k)

    def _margins(self, depth: int) -> DataFrame:
        """Return each page's ``n_entries`` to scan and upper bounds on the unscanned score.

        Entries beyond ``depth`` add at most ``slack`` when the page is the source of a suggestion,
        and at most ``unread`` when it is the target.
        """
        sums = self.lists.groupBy("id").agg(
            F.sum(when(col("width") > depth, col("weight"))).alias("slack"),
            F.sum(when(col("position") > depth, col("weight"))).alias("unread"),
            F.sum(least("width", lit(depth))).alias("n_entries"),
        )
        pages = self.pages.join(sums, "id", "left").fillna(0)
        n_entries = col("n_entries") + min(depth, self.graph.n_pages)
        return self.work.save(pages.withColumn("n_entries", n_entries))

    def _readers(self, pending: DataFrame, bounds: DataFrame, depth: int) -> DataFrame:
        """Return the ``pending`` pages with a score ``floor`` that k pairs meet on appeal alone."""
        popular = self.work.save(self.pages.filter(col("position") <= depth))
        linked = skew_lookup_join(
            self.graph.edges, popular.selectExpr("id AS dst"), "dst", "semi"
        )
        sources = with_occurrence_count(
            bounds.join(pending.toDF("id"), "id"), linked.select("src"), "n_taken"
        )
        sources = sources.select(
            col("id").alias("src"),
            "slack",
            "n_entries",
            ceil(col("n_entries") / ENTRIES_PER_SHARD).alias("n_shards"),
            (col("n_taken") + self.k + 1).alias("position"),
        )
        floors = popular.selectExpr("position", "appeal AS floor")
        sources = (
            skew_lookup_join(sources, floors, "position", "left")
            .drop("position")
            .fillna(0)
        )
        return self.work.save(sources, n_entries=F.sum("n_entries"))

    def _heads(self, sources: DataFrame, bounds: DataFrame, depth: int) -> DataFrame:
        """Return each source's lists up to ``depth`` as ENTRY arrays, including the middle page."""
        work = self.work
        is_head = col("position") <= depth
        scans = self.lists.selectExpr("id AS src", "middle", "weight", "direct")
        scans = scans.union(sources.select("src", lit(EVERYONE), lit(0), lit(0)))
        scans = skew_lookup_join(scans, sources.drop("n_entries"), "src")
        entries = (
            self.lists.select("middle", "id", "position")
            .union(self.pages.select(lit(EVERYONE), "id", "position"))
            .union(self.pages.selectExpr("id AS middle", "id", "0"))
            .filter(is_head)
        )
        if work.count(sources) < self.graph.n_pages:
            scans = work.save(scans)
            list_keys = work.save(scans.select("middle").distinct())
            entries = work.save(skew_lookup_join(entries, list_keys, "middle", "semi"))
        entries = skew_lookup_join(
            entries, bounds.select("id", "appeal", "unread"), "id"
        )
        entries = entries.selectExpr(
            "middle",
            f"position div {ENTRIES_PER_ROW} AS row",
            "id AS dst",
            "appeal",
            "unread",
        )
        rows = self._spread(entries, work.count(self.lists), "middle", "row")
        rows = rows.groupBy("middle", "row").agg(
            *(collect_list(c).alias(c) for c in ENTRY)
        )
        return skew_many_to_many_join(scans, work.save(rows), "middle")

    def _spread(self, rows: DataFrame, n_entries: int, *keys: str) -> DataFrame:
        cores = self.work.spark.sparkContext.defaultParallelism
        return rows.repartition(loop_partitions(n_entries, cores), *keys)

    def _sifted(self, pairs: DataFrame, *group_keys: str) -> DataFrame:
        """Keep each group's top k pairs by partial ``score``, plus any that could outrank them."""
        window = Window.partitionBy(*group_keys).orderBy(desc("score"), "dst")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_top_k = row_number().over(window) <= self.k
        may_outrank = col("reach") > nth_value("score", self.k).over(window)
        return (
            pairs.withColumn("stays", is_top_k | may_outrank)
            .filter("stays")
            .drop("stays")
        )

    def _contenders(self, sources: DataFrame, heads: DataFrame) -> DataFrame:
        """Return unlinked top-k candidates with a partial ``score`` and upper bound ``reach``."""
        is_split = col("n_shards") > 1
        slot = col("slot")
        heads = heads.withColumn(
            "slot", explode_outer(when(is_split, sequence(lit(0), size("dst") - 1)))
        )
        slices = {
            c: when(is_split, array(col(c)[slot])).otherwise(col(c)) for c in ENTRY
        }
        shard = when(is_split, pmod(xxhash64(col("dst")[slot]), "n_shards")).otherwise(
            0
        )
        heads = heads.withColumns({**slices, "shard": shard})
        heads = self._spread(
            heads, self.work.measure(sources, "n_entries") or 0, "src", "shard"
        )

        exploded = heads.drop("slot").select(
            "*", posexplode("dst").alias("slot", "target")
        )
        weight = when(col("target") == col("middle"), col("direct"))
        pairs = exploded.filter("src != target").groupBy(
            "src", "shard", col("target").alias("dst")
        )
        pairs = pairs.agg(
            (F.sum(coalesce(weight, "weight")) + F.max(col("appeal")[slot])).alias(
                "score"
            ),
            F.max(least("slack", col("unread")[slot])).alias("open"),
            F.max("floor").alias("floor"),
        )
        pairs = pairs.withColumn("reach", col("score") + col("open")).filter(
            "reach >= floor"
        )
        pairs = self._sifted(self._sifted(pairs, "src", "shard"), "src")
        return self.work.save(pairs.select(*PAIR, "score", "reach"))

    def read_to(self, pending: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
        """Return the top k pairs of the pages resolved at ``depth``, and the pages still pending.

        Candidates are joined to the source page's long lists first. Joining from the target side
        would repeat all of a target's tail entries for every source that has it as a candidate.
        """
        work, is_kth = self.work, col("place") == self.k
        bounds = self._margins(depth)
        sources = self._readers(pending, bounds, depth)
        candidates = self._contenders(sources, self._heads(sources, bounds, depth))

        long_lists = self.lists.filter(col("width") > depth).selectExpr(
            "id AS src", "middle"
        )
        tails = self.lists.filter(col("position") > depth).withColumnRenamed(
            "id", "dst"
        )
        lookups = skew_many_to_many_join(
            candidates.filter("reach > score").select(*PAIR), long_lists, "src"
        )
        tail_weights = lookups.join(tails, ["dst", "middle"]).select(*PAIR, "weight")
        scores = candidates.drop("reach").union(tail_weights)
        scores = self._spread(scores, work.count(candidates), "src")
        top_k = work.save(
            self._best(scores.groupBy(*PAIR).agg(F.sum("score").alias("score")))
        )
        work.release(bounds, candidates)

        first_unscanned = self.pages.filter(col("position") == depth + 1).first()
        if first_unscanned is None:
            return top_k, pending.limit(0)
        kth_pairs = top_k.filter(is_kth).join(sources, "src")
        resolved = kth_pairs.filter(
            col("score") >= col("slack") + first_unscanned["appeal"]
        )
        pending = work.save(pending.join(resolved, "src", "anti"))
        return top_k.join(pending, "src", "anti"), pending


def _find_suggested_pairs(graph: SimpleGraph, k: int, work: Workspace) -> DataFrame:
    with work.configured(PROMPT_CLEANUP):
        search = _CandidateSearch.prepare(graph, k, work)
        results = []
        pending, depth = graph.pages.select(col("id").alias("src")), FIRST_DEPTH
        while not results or work.count(pending):
            resolved, pending = search.read_to(pending, depth)
            results.append(resolved)
            depth *= DEEPENING
        return work.save(
            reduce(DataFrame.union, results).withColumn("score", col("score") / ONE)
        )


def _attach_titles(pairs: DataFrame, graph: SimpleGraph, work: Workspace) -> DataFrame:
    titles = col("src_title").alias("title"), col("dst_title").alias("suggested")
    extra_cols = [
        name for name in pairs.columns if name not in (*PAIR, "place", "score")
    ]
    return join_endpoint_attributes(pairs, graph.pages, work).select(
        *titles, "place", "score", *extra_cols
    )


def suggest_links(graph: SimpleGraph, work: Workspace, k: int = 10) -> DataFrame:
    """For each page, return up to ``k`` ``suggested`` pages it does not link to, by ``score``."""
    return _attach_titles(_find_suggested_pairs(graph, k, work), graph, work)


def evaluate_suggestions(graph: SimpleGraph, work: Workspace, k: int = 10) -> DataFrame:
    """Evaluate ``suggest_links`` on held-out edges; ``was_hidden`` flags the recovered ones.

    One edge is held out per page with at least MIN_EDGES_TO_HIDE outgoing edges: the one whose
    target comes next after the page in title order, wrapping around.
    """
    next_target = coalesce(
        F.min(when(col("dst") > col("src"), col("dst"))), F.min("dst")
    )
    candidates = graph.edges.groupBy("src").agg(
        next_target.alias("dst"), count("*").alias("n")
    )
    held_out = work.save(candidates.filter(col("n") >= MIN_EDGES_TO_HIDE).drop("n"))
    train_edges = work.save(graph.edges.join(held_out, PAIR, "anti"))
    train_graph = replace(graph, edges=train_edges, n_edges=work.count(train_edges))
    labels = held_out.withColumn("was_hidden", lit(True))
    labelled = (
        _find_suggested_pairs(train_graph, k, work)
        .join(labels, PAIR, "left")
        .fillna(False)
    )
    return _attach_titles(labelled, graph, work)
