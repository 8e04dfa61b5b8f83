"""Near-duplicate document grouping using an exact Jaccard similarity join on word shingles.

1. Prefix filtering: compute each shingle's document frequency. With shingles ordered from rare to
   common, two similar sets must share a shingle in a short prefix of each. A document whose prefix
   contains only shingles unique to it cannot match, which eliminates most documents.
2. Blocking: each shared shingle has a *home*, the location of its first occurrence. A *tile* is a
   blocking key made of a home and a set size band. Each set is assigned to the tiles of its prefix
   for every band it could match, so similar sets always share a tile. Identical sets are
   deduplicated first.
3. Within a tile, bitmap signatures prune most pairs. Shingles are fetched only for the candidates.
4. Skew handling: an oversized tile is first joined within random cells, which is enough to connect
   a group of near duplicates. A grid join then covers all pairs except those within the tile's
   largest component.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
)
from linkloom.llm.batches import OutputSchema, quoted
from linkloom.llm.blocks import Arrays, Block, BlockedCorpus, KeyAggregation, KeyGroups
from linkloom.llm.clusters import connected_components
from linkloom.llm.tiles import Tile, signature
from linkloom.llm.words import split_words
from linkloom.runtime.ordering import top_per_group
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import PROMPT_CLEANUP, Workspace

CELL_SETS = 1024
CELL_SHINGLES = 2**22
N_BANDS = 64
LEVELS_PER_DOUBLING = 7

REPORT_FIELDS = {"n_docs": np.uint16, "row": np.uint8}
RESPONSE_FIELDS = {"level": np.uint8, "home": np.uint32}
SET_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, digest binary, tiles array<long>,"
    " signature binary, shared binary"
)
CANDIDATE_SCHEMA = "cluster long, set_id long, component_id long"
LINK_SCHEMA = "doc_id long, other_id long, similarity double"
PROFILE_COLUMNS = ("n_shared", "digest", "tiles", "signature", "shared")
MEMBER_COLUMNS = ("set_id", "component_id", "n_shingles", "n_shared", "signature")


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    words = split_words(texts, lower_ascii=True)
    lengths = np.diff(words.bounds)
    # Zero-pad non-empty texts shorter than n_words so that they produce one shingle.
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes = np.zeros(max(0, len(word_hashes) - n_words + 1), np.uint64)
    for offset in range(n_words):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + len(hashes)]
    sizes = np.maximum(lengths + padding - n_words + 1, 0)
    hashes = mix64(
        hashes[concat_ranges(lengths_to_bounds(lengths + padding)[:-1], sizes)]
    )
    bounds = lengths_to_bounds(sizes)
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    run_starts = run_bounds(hashes, bounds_to_run_ids(bounds))[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, bounds)


@dataclass(frozen=True)
class _Shingler:
    """Executor-side passes that count shingles and build set profiles."""

    n_words: int
    percent: int
    census: KeyAggregation

    def report(self, block: Block) -> tuple[np.ndarray, Arrays]:
        hashes, bounds = shingle_sets(block.texts, self.n_words)
        shingles = KeyGroups(self.census.keys(hashes))
        n_docs = np.minimum(shingles.sizes, np.iinfo(np.uint16).max)
        return shingles.keys, {
            "n_docs": n_docs,
            "row": shingles.reduce(np.minimum, bounds_to_run_ids(bounds)),
        }

    @staticmethod
    def judge(shingles: KeyGroups, reports: Arrays) -> tuple[np.ndarray, Arrays]:
        n_docs = shingles.reduce(np.add, reports["n_docs"].astype(np.int64))
        level = np.minimum(LEVELS_PER_DOUBLING * np.log2(n_docs), 255).astype(np.uint8)
        home = shingles.reduce(
            np.minimum, reports["block"].astype(np.uint32) << 8 | reports["row"]
        )
        return shingles.expand(n_docs > 1), {"level": level, "home": home}

    def _profile(self, size: int, shared: np.ndarray, responses: Arrays) -> dict:
        """Build a set's join profile from its shared shingles and their aggregation responses."""
        min_overlap = -(-size * self.percent // 100)
        prefix = np.argsort(responses["level"], kind="stable")[
            : len(shared) - min_overlap + 1
        ]
        homes = set(responses["home"][prefix].tolist())
        bands = range(min_overlap.bit_length(), size.bit_length() + 1)
        return {
            "n_shared": len(shared),
            # A set with unshared shingles cannot be an exact duplicate, so it needs no digest.
            "digest": (
                xxh3_128_digest(shared.tobytes()) if len(shared) == size else None
            ),
            "tiles": [home * N_BANDS + band for home in homes for band in bands],
            "signature": signature(shared, size),
            "shared": shared.tobytes(),
        }

    def describe(self, block: Block, response_table: pa.Table) -> dict:
        """Return the SET_SCHEMA columns. PROFILE_COLUMNS are null for sets that cannot match."""
        hashes, bounds = shingle_sets(block.texts, self.n_words)
        shared, responses = self.census.answers_for(
            KeyGroups(self.census.keys(hashes)), response_table
        )
        sizes = np.diff(bounds)
        hashes = hashes[shared]
        bounds = np.searchsorted(shared, bounds)
        is_candidate = (sizes > 0) & (100 * np.diff(bounds) >= self.percent * sizes)
        profiles = [{}] * len(sizes)
        for row in np.flatnonzero(
            is_candidate & np.asarray(block.rows["doc_id"].is_valid())
        ):
            row_slice = slice(bounds[row], bounds[row + 1])
            row_responses = {
                name: values[row_slice] for name, values in responses.items()
            }
            profiles[row] = self._profile(
                int(sizes[row]), hashes[row_slice], row_responses
            )
        columns = {
            name: [profile.get(name) for profile in profiles]
            for name in PROFILE_COLUMNS
        }
        return columns | {"doc_id": block.rows["doc_id"], "n_shingles": sizes}


def _build_set_profiles(
    docs: DataFrame, n_words: int, percent: int, work: Workspace
) -> DataFrame:
    """Return one SET_SCHEMA row per document, with a unique ``set_id`` added."""
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive, and percent from 1 to 100")
    blocks = BlockedCorpus.of(docs.select("doc_id", "text"))
    shingler = _Shingler(
        n_words,
        percent,
        KeyAggregation(blocks.count, REPORT_FIELDS, RESPONSE_FIELDS, coarse=True),
    )
    counts = shingler.census.take(blocks, shingler.report, shingler.judge)
    sets = blocks.apply(counts, shingler.describe, OutputSchema(SET_SCHEMA))
    with work.configured(PROMPT_CLEANUP):
        return work.save(sets.withColumn("set_id", monotonically_increasing_id()))


def _grid_cells(bucket: Column, n_buckets: Column) -> Column:
    """Return the grid cells that pair a tile's ``bucket`` with each of its first ``n_buckets``."""
    buckets = sequence(lit(0), n_buckets - 1)
    return transform(buckets, lambda n: array(least(bucket, n), greatest(bucket, n)))


class _SimilarityJoin:
    """Similarity self-join over candidate sets, blocked by tile.

    Identical sets are deduplicated. ``copies`` maps each duplicate to its representative, the
    smallest ``doc_id`` with the same set.
    """

    def __init__(
        self, sets: DataFrame, percent: int, cell_sets: int, work: Workspace
    ) -> None:
        self._percent = percent
        self._cell_sets = cell_sets
        self._work = work
        digest = coalesce("digest", col("set_id").cast("string").cast("binary"))
        self._sets = sets = sets.filter(col("n_shared").isNotNull()).withColumn(
            "digest", digest
        )
        agg_exprs = min_by("set_id", "doc_id").alias("set_id"), F.min("doc_id").alias(
            "component_id"
        )
        representatives = work.save(sets.groupBy("digest").agg(*agg_exprs))
        copies = skew_lookup_join(
            sets.select("doc_id", "digest"), representatives, "digest"
        )
        self.copies = copies.select("doc_id", "component_id").filter(
            "doc_id != component_id"
        )

        members = sets.join(representatives.drop("digest"), "set_id")
        members = work.save(
            members.select(explode("tiles").alias("tile"), *MEMBER_COLUMNS)
        )
        tiles = (
            members.groupBy("tile").agg(count("*").alias("n_sets")).filter("n_sets > 1")
        )
        tiles = tiles.withColumn("n_cells", self._n_cells(col("n_sets")))
        tiles = work.save(tiles, crowded=count_if(col("n_cells") > 1))
        self._any_crowded = work.measure(tiles, "crowded") > 0
        self._members = skew_lookup_join(members, tiles, "tile", save_in=work)

    def _n_cells(self, n_sets: Column) -> Column:
        """Return the number of cells needed to limit both the sets and the shingles per cell."""
        max_sets = expr(f"shiftright({CELL_SHINGLES}L, int(tile % {N_BANDS}))")
        return ceil(n_sets / least(greatest(max_sets, lit(2)), lit(self._cell_sets)))

    def _links(
        self, members: DataFrame, cells: Column, find_links: Callable[[Tile], dict]
    ) -> DataFrame:
        """Find candidates in each cell by signature, then verify each distinct cluster exactly."""
        percent = self._percent
        candidate_schema = OutputSchema(CANDIDATE_SCHEMA)
        link_schema = OutputSchema(LINK_SCHEMA)
        candidates = (
            members.select("tile", explode(cells).alias("cell"), *MEMBER_COLUMNS)
            .groupBy("tile", "cell")
            .applyInArrow(
                lambda t: candidate_schema.table(**Tile(t, percent).suspects()),
                candidate_schema.spark,
            )
            .distinct()
        )
        return (
            skew_lookup_join(
                candidates,
                self._sets.drop("digest", "tiles"),
                "set_id",
                save_in=self._work,
            )
            .groupBy("cluster")
            .applyInArrow(
                lambda t: link_schema.table(**find_links(Tile(t, percent))),
                link_schema.spark,
            )
        )

    def all_links(self) -> DataFrame:
        """Return all links between distinct sets."""
        n_cells = col("n_cells")
        cells = _grid_cells(pmod(xxhash64("set_id"), n_cells), n_cells)
        return self._links(self._members, cells, Tile.all_links)

    def _first_links(self) -> DataFrame:
        """Join small tiles in full, and salt oversized tiles twice so that their cells overlap."""
        n_cells = col("n_cells")
        salt_a, salt_b = (
            pmod(xxhash64(lit(seed), "tile", "set_id"), n_cells) for seed in (0, 1)
        )
        cells = when(n_cells == 1, array(salt_a)).otherwise(
            array(salt_a, salt_b + n_cells)
        )
        return self._links(self._members, cells, Tile.spanning_links).drop("similarity")

    def _remaining_links(self, components: DataFrame) -> DataFrame:
        """Join the sets outside an oversized tile's largest component against the whole tile."""
        oversized = self._members.filter("n_cells > 1").withColumnRenamed(
            "component_id", "doc_id"
        )
        oversized = skew_lookup_join(oversized, components, "doc_id", "left")
        oversized = oversized.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        oversized = self._work.save(oversized)
        counts = oversized.groupBy("tile", "component_id").count()
        largest = counts.groupBy("tile").agg(
            F.max(struct("count", "component_id")).alias("main")
        )
        members = skew_lookup_join(
            oversized, self._work.save(largest), "tile", save_in=self._work
        )

        n_main = self._n_cells(col("main.count"))
        n_rest = self._n_cells(col("n_sets") - col("main.count"))
        in_main = col("component_id") == col("main.component_id")
        set_hash = xxhash64("set_id")
        bucket = when(in_main, n_rest + pmod(set_hash, n_main)).otherwise(
            pmod(set_hash, n_rest)
        )
        cells = _grid_cells(bucket, when(in_main, n_rest).otherwise(n_rest + n_main))
        return self._links(members.filter(n_rest > 0), cells, Tile.spanning_links).drop(
            "similarity"
        )

    def components(self) -> DataFrame:
        """Return the ``component_id`` of every linked ``doc_id``."""
        components = connected_components(
            self._first_links().union(self.copies), self._work
        )
        if self._any_crowded:
            return connected_components(
                components.union(self._remaining_links(components)), self._work
            )
        return components


def find_similar_pairs(
    docs: DataFrame,
    work: Workspace,
    n_words: int = 5,
    percent: int = 80,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Return similar document pairs as ``doc_id`` > ``other_id``, with their ``similarity``.

    These links define the groups of ``find_near_duplicate_groups``. A duplicate set is paired only
    with the smallest ``doc_id`` that has the same set, with similarity 1. All similar pairs of
    distinct sets are returned, so the output can grow quadratically with group size.
    """
    join = _SimilarityJoin(
        _build_set_profiles(docs, n_words, percent, work), percent, cell_sets, work
    )
    return (
        join.all_links()
        .union(join.copies.withColumn("similarity", lit(1.0)))
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    work: Workspace,
    n_words: int = 5,
    percent: int = 80,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A document's set contains its
    distinct shingles of ``n_words`` words, or a single shingle if it has fewer words. Two documents
    are linked if their Jaccard similarity is at least ``percent`` / 100. ``cell_sets`` limits how
    many sets a task compares at a time and does not affect the result.

    A text that is null or has no words has an empty set and is never linked. Rows with the same
    ``doc_id`` share a component. A row with a null ``doc_id`` is never linked and gets a null
    ``component_id``.
    """
    sets = _build_set_profiles(docs, n_words, percent, work)
    components = _SimilarityJoin(sets, percent, cell_sets, work).components()
    grouped = sets.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each group unchanged.

    ``groups`` is the output of ``find_near_duplicate_groups``. If several rows share that id, the
    one whose text sorts last is kept. Rows with a null ``doc_id`` are all kept.
    """
    doc_id = col("doc_id")
    is_representative = doc_id == col("component_id")
    representatives = docs.join(
        groups.filter(~is_representative), "doc_id", "anti"
    ).select(*map(quoted, docs.columns))
    if (
        groups.filter(is_representative)
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return representatives
    rows = representatives.filter(doc_id.isNotNull()).select(
        "doc_id", "text", struct("*").alias("document")
    )
    deduplicated = top_per_group(rows, ["doc_id"], [desc("text")], 1).select(
        "document.*"
    )
    return docs.filter(doc_id.isNull()).union(deduplicated)
