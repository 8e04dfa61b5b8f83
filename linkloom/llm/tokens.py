"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkloom.llm.arrays import to_bytes_list, pack_binary, unpack_binary
from linkloom.llm.words import split_words

# About 100 MB per Python worker.
MAX_CACHED_WORDS = 650_000

# Normalizer and pre-tokenizer settings of lowercasing word tokenizers. With these, a token never
# spans whitespace or extends from a letter into the punctuation after it.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Lowercase ASCII and Latin-1 letters, encoded as UTF-8.
_PLAIN_WORD_PATTERN = re.compile(rb"[a-z]*(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*)*")
# Byte-level models map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def _supports_word_caching(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _normalize_word_forms(texts: pa.Array) -> pa.Array:
    """Rewrite `` Word,`` as `` word ,`` to reduce distinct words without changing token ids.

    An uppercase letter is preserved if it may be followed by a combining mark (a UTF-8 lead byte
    of 0xCC or higher).
    """
    data, bounds = unpack_binary(texts)
    data = data.copy()
    upper_offsets = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    upper_offsets = upper_offsets[
        (data[upper_offsets - 1] <= ord(" ")) & (data[upper_offsets + 1] < 0xCC)
    ]
    data[upper_offsets] += ord("a") - ord("A")
    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punct_offsets = punct_offsets[data[punct_offsets - 1] - ord("a") < 26]
    return pack_binary(
        np.insert(data, punct_offsets, ord(" ")),
        bounds + np.searchsorted(punct_offsets, bounds),
    )


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer config allows it."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_caching(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return unpack_binary(
                pa.array(self._encode_whole(to_bytes_list(texts))), np.uint32
            )
        words = split_words(_normalize_word_forms(texts))
        entries = pa.array(
            self._entries(to_bytes_list(words.vocabulary)), pa.large_binary()
        )
        ids, word_bounds = unpack_binary(entries.take(words.codes), np.uint32)
        return ids, word_bounds[words.bounds]

    def _entries(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        # Evict the newest entries first, since common words tend to be cached early.
        while len(cache) > MAX_CACHED_WORDS:
            cache.popitem()
        entries = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(entries) if ids is None]
        self._learn([words[i] for i in cache_misses])
        for i in cache_misses:
            entries[i] = cache[words[i]]
        return entries

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize and cache words. Plain lowercase words skip normalization and pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        fallback_words = []
        for word in words:
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                tokens = tokenize(word.decode("latin-1").translate(_BYTE_TO_CODEPOINT))
                self._known[word] = array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_words.append(word)
        self._known.update(zip(fallback_words, self._encode_whole(fallback_words)))

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return _Encoder(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    n_ids: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The file is broadcast, so executors need no local copy. Its size is independent of the corpus.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition), max(max_id, end_id) + 1, end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return untruncated token ids, with ``end_id`` after each text, and the text boundaries."""
        ids, bounds = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids, bounds[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, bounds + np.arange(len(bounds))
