"""Word sequence alignment based on the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return position pairs for words that occur once in each sequence, in a consistent order.

    If there are none, fall back to the first occurrence of the least frequent shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    positions = {
        word: i for i, word in enumerate(template) if template_counts[word] == 1
    }
    unique = [
        (i, positions[w])
        for i, w in enumerate(text)
        if text_counts[w] == 1 and w in positions
    ]
    if unique:
        return longest_increasing_subsequence(unique)
    shared_words = [word for word in template_counts if word in text_counts]
    if not shared_words:
        return []
    rarest = min(
        shared_words, key=lambda word: text_counts[word] + template_counts[word]
    )
    return [(text.index(rarest), template.index(rarest))]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text position, template position) pairs of matching words, increasing in both.

    Anchors split both sequences into gaps. Matches are extended from each anchor into the adjacent
    gaps. The rest of each gap is then aligned the same way, since words may be unique within it.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, tmpl_lo, tmpl_hi = gaps.pop()
        while (
            0 < tmpl_lo < tmpl_hi
            and text_lo < text_hi
            and text[text_lo] == template[tmpl_lo]
        ):
            pairs.append((text_lo, tmpl_lo))
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
        while (
            tmpl_lo < tmpl_hi < len(template)
            and text_lo < text_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        anchors = [
            (text_lo + a, tmpl_lo + b)
            for a, b in _find_anchors(text[text_lo:text_hi], template[tmpl_lo:tmpl_hi])
        ]
        if anchors:
            pairs += anchors
            bounds = [(text_lo - 1, tmpl_lo - 1), *anchors, (text_hi, tmpl_hi)]
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in zip(bounds, bounds[1:])
                if d > b + 1
            ]
    return sorted(pairs)
