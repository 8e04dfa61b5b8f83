"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

Binary features indicate whether an n-gram is present, repeated or frequent in a text. They are not
normalized by length, so a toxic phrase is not diluted in a long text. Features are hashed to 64
bits, and only those with a non-zero weight are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    when,
)

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    mix64,
    bounds_to_run_ids,
    pack_binary,
    concat_ranges,
    run_bounds,
    top_bits,
    unpack_binary,
)
from linkloom.llm.batches import (
    Columns,
    OutputSchema,
    annotate,
    select_id_and_bytes,
    ship_library,
    iter_slices,
)
from linkloom.llm.ftrl import Ftrl, logistic
from linkloom.llm.sampling import sample_per_label
from linkloom.llm.words import Words, split_terms
from linkloom.runtime.workspace import Workspace

# Word offsets for each n-gram pattern: unigrams, bigrams, trigrams and skip-grams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
# Word prefixes of these byte lengths are also features, so that inflections can share a weight.
STEM_BYTES = range(4, 11)
# A repeated n-gram is frequent if it averages at least one occurrence per this many words.
FREQUENT_WORD_INTERVAL = 200
FILTER_BITS = 22
MIN_TOXIC_EXAMPLES = 2
# Chi-squared critical value for p = 0.001 with one degree of freedom.
MIN_G_STATISTIC = 10.83


def _iter_ngram_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences, per n-gram pattern and stem length."""
    text_ids = bounds_to_run_ids(words.bounds)
    word_hashes = words.hashes()
    for offsets, salt in zip(NGRAM_OFFSETS, mix64(np.arange(len(NGRAM_OFFSETS)))):
        n_starts = max(0, len(word_hashes) - offsets[-1])
        hashes = np.full(n_starts, salt)
        for offset in offsets:
            hashes += word_hashes[offset : offset + n_starts]
            hashes *= GOLDEN_GAMMA
        in_same_text = text_ids[:n_starts] == text_ids[offsets[-1] :]
        yield text_ids[:n_starts][in_same_text], hashes[in_same_text]

    vocab_bytes, vocab_bounds = unpack_binary(words.vocabulary)
    codes = words.codes
    stems = np.zeros(len(words.vocabulary), np.uint64)
    for n_bytes in range(1, STEM_BYTES.stop):
        stems = mix64(
            stems + vocab_bytes.take(vocab_bounds[:-1] + n_bytes - 1, mode="clip")
        )
        if n_bytes in STEM_BYTES:
            longer_word_indices = np.flatnonzero(
                (np.diff(vocab_bounds) > n_bytes)[codes]
            )
            text_ids = text_ids[longer_word_indices]
            codes = codes[longer_word_indices]
            yield text_ids, stems[codes]


def _to_frequency_features(
    ngrams: Iterable[tuple], words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert n-gram occurrences to binary features: present, repeated and frequent."""
    text_ids, hashes = map(np.concatenate, zip(*ngrams))
    order = np.argsort(hashes + mix64(text_ids))
    runs = run_bounds(text_ids[order], hashes[order])
    text_ids = text_ids[order[runs[:-1]]]
    hashes = hashes[order[runs[:-1]]]
    counts = np.diff(runs)
    frequent = (counts > 1) & (
        counts * FREQUENT_WORD_INTERVAL >= np.diff(words.bounds)[text_ids]
    )
    n_levels = 1 + (counts > 1) + frequent
    levels = concat_ranges(0, n_levels).astype(np.uint64)
    return np.repeat(text_ids, n_levels), np.repeat(hashes, n_levels) ^ levels


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs as two parallel arrays."""
    words = split_terms(texts)
    return _to_frequency_features(_iter_ngram_occurrences(words), words)


def extract_known_features(
    known: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ``extract_features`` pairs whose hash is in the sorted array ``known``."""
    words = split_terms(texts)
    prefilter = np.zeros(2**FILTER_BITS, bool)
    candidates = []
    prefilter[top_bits(known, FILTER_BITS)] = True
    for text_ids, hashes in _iter_ngram_occurrences(words):
        candidate_indices = np.flatnonzero(
            prefilter.take(top_bits(hashes, FILTER_BITS))
        )
        candidates.append((text_ids[candidate_indices], hashes[candidate_indices]))
    text_ids, hashes = _to_frequency_features(candidates, words)
    matches = find_sorted(known, hashes)[0]
    matches = matches[np.lexsort((hashes[matches], text_ids[matches]))]
    return text_ids[matches], hashes[matches]


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model of sorted feature hashes and non-zero weights (12 bytes per feature)."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_ids, hashes = extract_known_features(self.features, texts)
        weights = self.weights[np.searchsorted(self.features, hashes)]
        return logistic(self.intercept + np.bincount(text_ids, weights, len(texts)))


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``feature``."""
    schema = OutputSchema("feature long, toxic long, clean long")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            text_ids, hashes = extract_features(rows["text"])
            features, codes, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic = np.bincount(
                codes[rows["label"].to_numpy()[text_ids] == 1], minlength=len(features)
            )
            yield schema.batch(
                feature=features.view(np.int64), toxic=toxic, clean=counts - toxic
            )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_features, schema.spark
    )
    totals = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    return partial_counts.groupBy("feature").agg(*totals)


def _g_statistic(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Return a feature's G statistic if it is overrepresented in toxic texts, otherwise 0."""

    def log_likelihood(successes: Column, n: int) -> Column:
        return sum(
            k * log(greatest(k, lit(1)) / max(n, 1)) for k in (successes, n - successes)
        )

    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    return when(toxic * n_clean > clean * n_toxic, statistic).otherwise(0.0)


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> np.ndarray:
    """Select up to ``limit`` training features significantly overrepresented in toxic examples."""
    toxic, clean = col("toxic"), col("clean")
    candidates = _document_frequencies(examples).filter(toxic >= MIN_TOXIC_EXAMPLES)
    scored = candidates.select(
        "feature", _g_statistic(toxic, clean, n_toxic, n_clean).alias("g")
    )
    top = (
        scored.filter(col("g") >= MIN_G_STATISTIC)
        .orderBy(desc("g"), "feature")
        .limit(limit)
    )
    return np.sort(top.toArrow()["feature"].to_numpy().view(np.uint64))


def _encode_features(admitted: np.ndarray, texts: pa.Array) -> Columns:
    text_ids, hashes = extract_known_features(admitted, texts)
    indices = np.searchsorted(admitted, hashes).astype(np.int32)
    return {
        "features": pack_binary(
            indices, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )
    }


def _class_sizes(saved: DataFrame, work: Workspace) -> tuple[int, int]:
    return work.measure(saved, "toxic"), work.count(saved) - work.measure(
        saved, "toxic"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, work: Workspace
) -> tuple[DataFrame, float]:
    """Return a deduplicated (``text``, ``label``) sample and its log-odds bias toward toxic."""
    label = F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    n_toxic = count_if(col("label") == 1)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    doc_labels = work.save(doc_labels, toxic=n_toxic)
    sampling_rates = [
        min(1, max_examples / 2 / max(n, 1)) for n in _class_sizes(doc_labels, work)
    ]
    # Safe to broadcast: at most max_examples small rows.
    sampled_labels = broadcast(sample_per_label(doc_labels, max_examples))
    examples = (
        select_id_and_bytes(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    examples = examples.agg(F.min("text").alias("text")).drop("doc_id")
    examples = examples.repartition(
        work.spark.sparkContext.defaultParallelism, "text"
    ).distinct()
    return work.save(examples, toxic=n_toxic), math.log(
        sampling_rates[0] / sampling_rates[1]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    work: Workspace,
    max_examples: int = 8000,
    max_features: int = 2**14,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents labeled in ``labels`` (doc_id, toxic).

    Each class contributes up to half of ``max_examples``, and the intercept is corrected for the
    resulting sampling bias. Features are counted and extracted on the executors. Only the top
    ``max_features`` by G statistic are passed to the learner, which also bounds the model size.

    Null labels are ignored. A document with multiple labels is toxic if any of them is toxic, and
    one with multiple texts uses the lexicographically smallest. Examples are deduplicated. If
    either class has no examples, no features are learned; if both have none, every score is 0.5.
    """
    ship_library(docs.sparkSession)
    examples, sampling_bias = _sample_examples(docs, labels, max_examples, work)
    selected = _select_features(examples, *_class_sizes(examples, work), max_features)
    encoded = annotate(examples, partial(_encode_features, selected), "features binary")
    table = encoded.select("features", "label").toArrow()
    work.release(examples)

    table = table.sort_by([("features", "ascending"), ("label", "ascending")])
    features, bounds = unpack_binary(table["features"], np.int32)
    weights, intercept = learner.fit(
        features, bounds, table["label"].to_numpy(), len(selected)
    )
    nonzero = weights != 0
    return ToxicityModel(
        selected[nonzero],
        weights[nonzero].astype(np.float32),
        intercept - sampling_bias,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    Scores depend only on the text. A null or empty text is scored as having no features.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scored = annotate(
        docs, lambda texts: {"score": model_bc.value.scores(texts)}, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
