"""Split a batch of texts into dictionary-encoded words."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from linkloom.llm.arrays import (
    lengths_to_bounds,
    to_bytes_list,
    pack_binary,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
# Half-open ranges of code points: Thai and Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED_LETTERS = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3005, 0x3130),
    (0x31F0, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)
WIDE_PUNCTUATION = (
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0x30FB, 0x30FC),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` are indices into ``vocabulary``, and ``bounds`` marks each text's range of codes.
    ``starts`` and ``ends`` are the words' byte offsets in the concatenated texts, and
    ``text_bounds`` marks each text's range of bytes.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word. Unlike codes, hashes are stable across batches."""
        return hash_all(to_bytes_list(self.vocabulary))[self.codes]


def hash_all(values: list[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def _split_on_separators(
    text_bytes: bytes,
    text_bounds: np.ndarray,
    separators: bytes,
    breaks: np.ndarray | None = None,
) -> Words:
    word_byte_table = bytes(value not in separators for value in range(256))
    in_word = np.frombuffer(text_bytes.translate(word_byte_table), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    if breaks is not None:
        continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(text_bytes.translate(None, separators), np.uint8)
    encoded = pack_binary(
        word_bytes, lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    bounds = np.searchsorted(starts, text_bounds)
    return Words(codes, encoded.dictionary, bounds, starts, ends, text_bounds)


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split on ASCII whitespace, leaving punctuation attached."""
    data, bounds = unpack_binary(texts)
    text_bytes = data.tobytes()
    return _split_on_separators(
        text_bytes.lower() if lower_ascii else text_bytes, bounds, WHITESPACE
    )


def _blank_typographic_chars(data: np.ndarray) -> bytes:
    """Replace special spaces, dashes, quotes and symbols (U+0080-00BF, U+2000-203F) with spaces."""
    data = np.append(data, np.zeros(2, np.uint8))
    symbol_offsets = np.flatnonzero(data == 0xC2)
    punct_offsets = np.flatnonzero(data == 0xE2)
    punct_offsets = punct_offsets[data[punct_offsets + 1] == 0x80]
    data[
        np.concatenate(
            [
                symbol_offsets,
                symbol_offsets + 1,
                punct_offsets,
                punct_offsets + 1,
                punct_offsets + 2,
            ]
        )
    ] = ord(" ")
    return data[:-2].tobytes()


def _segment_unspaced_scripts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace WIDE_PUNCTUATION with spaces and return the bytes along with word-break offsets.

    A break is placed before and after each character in UNSPACED_LETTERS.
    """
    starts = np.flatnonzero(data[:-2] >= 0xE0)
    lead, *trailing = (
        data.take(starts + i, mode="clip").astype(np.int32) for i in range(4)
    )
    codepoints = (lead & 0x0F) << 12 | (trailing[0] & 0x3F) << 6 | trailing[1] & 0x3F
    codepoints = np.where(
        lead >= 0xF0, codepoints << 6 | trailing[2] & 0x3F, codepoints
    )
    ends = np.minimum(starts + 3 + (lead >= 0xF0), len(data))
    is_letter, is_punctuation = (
        np.searchsorted(np.ravel(ranges), codepoints, "right") % 2 == 1
        for ranges in (UNSPACED_LETTERS, WIDE_PUNCTUATION)
    )
    data = data.copy()
    data[np.add.outer(starts[is_punctuation], range(3))] = ord(" ")
    return data, np.append(starts[is_letter], ends[is_letter])


def split_terms(texts: pa.Array, letters_apart: bool = False) -> Words:
    """Split on whitespace and punctuation, and case-fold, so terms are independent of formatting.

    With ``letters_apart``, each character of a script written without spaces is a separate word.
    """
    data, bounds = unpack_binary(texts)
    data, breaks = _segment_unspaced_scripts(data) if letters_apart else (data, None)
    words = _split_on_separators(
        _blank_typographic_chars(data).lower(), bounds, WHITESPACE + PUNCTUATION, breaks
    )
    casefolded = [
        term if term.isascii() else term.decode(errors="replace").casefold().encode()
        for term in to_bytes_list(words.vocabulary)
    ]
    encoded = pa.array(casefolded, pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)[words.codes]
    return replace(words, codes=codes, vocabulary=encoded.dictionary)
