"""Language identification with a byte-level recurrent network.

The network classifies every byte of a text, and document probabilities are averaged over its letter
bytes. To vectorize inference, each text is split into overlapping windows called *lanes*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from linkloom.llm.arrays import build_struct_lists, concat_ranges, unpack_binary
from linkloom.llm.batches import Columns, annotate, text_bytes
from linkloom.llm.gru import BiGru
from linkloom.llm.sampling import sample_per_label

UNDETERMINED = "und"
LANE_BYTES = 240
CONTEXT_BYTES = 8
LANES_PER_PASS = 384
EXCERPT_BYTES = 1024
CROP_BYTES = 40
CROPS_PER_BATCH = 64
LEARNING_RATE = 0.03

# Input symbols are bytes, with ASCII lowercased. PADDING_SYMBOL marks positions outside the text.
PADDING_SYMBOL = 256
_SYMBOLS = np.array(list(bytes(range(256)).lower()))
_IS_LETTER = np.array(
    [*(byte >= 0x80 or chr(byte).isalpha() for byte in range(256)), False]
)
_LETTER = regex.compile(r"\p{L}")

SCHEMA = "lang_pred string, score double, languages array<struct<lang string, probability double>>"


def _build_lanes(
    data: np.ndarray,
    bounds: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return one column of ``width`` symbols per start offset, padded outside its text."""
    positions = starts + np.arange(width)[:, None]
    in_bounds = (positions >= bounds[text_ids]) & (positions < bounds[text_ids + 1])
    return np.where(
        in_bounds, _SYMBOLS.take(data.take(positions, mode="clip")), PADDING_SYMBOL
    )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier network and its language labels. About 100 KB at the default size."""

    languages: list[str]
    network: BiGru

    @classmethod
    def train(
        cls, texts: pa.Array, labels: list[str], n_units: int, n_steps: int, seed: int
    ) -> LanguageModel:
        """Train on random crops of non-empty texts, sampling languages uniformly."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(seed)
        network = BiGru.random(PADDING_SYMBOL + 1, n_units, len(languages), rng)
        data, bounds = unpack_binary(texts)
        label_ids = np.array([languages.index(label) for label in labels], int)
        by_language = np.argsort(label_ids, kind="stable")
        counts = np.bincount(label_ids)

        def sample_batch() -> tuple:
            targets = rng.integers(len(languages), size=CROPS_PER_BATCH)
            text_ids = by_language[
                np.cumsum(counts)[targets] - 1 - rng.integers(counts[targets])
            ]
            max_offsets = np.maximum(np.diff(bounds)[text_ids] - CROP_BYTES, 0)
            starts = bounds[text_ids] + rng.integers(
                -CONTEXT_BYTES, max_offsets + CONTEXT_BYTES
            )
            symbols = _build_lanes(data, bounds, text_ids, starts, CROP_BYTES)
            return symbols, targets, _IS_LETTER[symbols] / np.float32(symbols.size)

        network.train(sample_batch, n_steps if len(languages) > 1 else 0, LEARNING_RATE)
        return cls(languages, network)

    def _passes(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, symbols and per-position probabilities for each batch of lanes."""
        data, bounds = unpack_binary(texts)
        n_lanes = -(-np.diff(bounds) // LANE_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), n_lanes)
        starts = (
            bounds[text_ids] + LANE_BYTES * concat_ranges(0, n_lanes) - CONTEXT_BYTES
        )
        body = slice(CONTEXT_BYTES, -CONTEXT_BYTES)
        width = LANE_BYTES + 2 * CONTEXT_BYTES
        for offset in range(0, len(text_ids), LANES_PER_PASS):
            batch = slice(offset, offset + LANES_PER_PASS)
            symbols = _build_lanes(data, bounds, text_ids[batch], starts[batch], width)
            yield text_ids[batch], symbols[body], self.network.probabilities(symbols)[
                body
            ]

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each UTF-8 byte of ``text``."""
        data = text.encode()
        batches = self._passes(pa.array([data]))
        labels = [
            label for *_, probs in batches for label in probs.argmax(axis=1).T.ravel()
        ]
        return [self.languages[label] for label in labels[: len(data)]]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, averaged over its letter bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_ids, symbols, probs in self._passes(texts) if self.languages else ():
            np.add.at(
                totals, text_ids, (probs * _IS_LETTER[symbols][:, None]).sum(axis=0).T
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def identify(self, texts: pa.Array) -> Columns:
        """Predict the language of each text and return the SCHEMA columns."""
        has_letter = [
            bool(_LETTER.search(t.decode(errors="replace"))) for t in texts.to_pylist()
        ]
        probs = self.probabilities(texts) * np.array(has_letter)[:, None]
        scores = np.column_stack([np.zeros(len(texts)), probs])
        labels = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
            "languages": build_struct_lists(
                len(self.languages) * np.arange(len(texts) + 1),
                lang=pa.array(self.languages * len(texts), pa.string()),
                probability=probs.ravel(),
            ),
        }


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    n_units: int = 16,
    n_steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_examples`` documents.

    Each document contributes up to EXCERPT_BYTES from an offset derived from its id, so the sample
    takes up to 8 MB by default. Rows with a null ``lang`` or no letters are ignored. Training is
    deterministic for the same rows, regardless of partitioning.
    """
    text = text_bytes()
    n_starts = greatest(length(text) - EXCERPT_BYTES, lit(1))
    start = pmod(xxhash64("doc_id", lit(seed)), n_starts)
    excerpt = substring(text, start.cast("int") + 1, EXCERPT_BYTES).alias("excerpt")
    valid_docs = docs.filter(col("text").rlike(r"\p{L}"))
    examples = valid_docs.select(
        "doc_id", col("lang").cast("string").alias("label"), excerpt
    )
    sample = sample_per_label(examples, max_examples).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("excerpt", "ascending")])
    texts = sample["excerpt"]
    labels = sample["label"].to_pylist()
    return LanguageModel.train(texts, labels, n_units, n_steps, seed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and all probabilities as ``languages``.

    Uses only the text and requires no shuffle. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the model had no training data. Ties go to the language
    that sorts first.
    """
    return annotate(docs, model.identify, SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    If ``languages`` is given, the prediction must be one of them.
    """
    predictions = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    is_allowed = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select(
        "document.*"
    )
