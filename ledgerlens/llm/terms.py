"""Terms of whole texts: runs of letters, digits and non-ASCII characters, with A-Z in lower case.

Texts are cut into pieces of bounded size at ends of terms, so one very long
text needs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.words import SLICE_BYTES, SLICE_ROWS, Texts, Words, find_words

_SPACE = 0x20
#: Bytes as terms see them: every byte that belongs to no term is a space.
_AS_TERM = np.arange(256, dtype=np.uint8)
_AS_TERM[ord("A"):ord("Z") + 1] += 32
_AS_TERM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = _SPACE


@dataclass
class Piece:
    """Terms of several whole texts, or of a part of one long text."""

    row: int
    """Row of the first text."""
    data: np.ndarray
    """Bytes in lower case, with spaces between terms."""
    words: Words
    seen: int
    """How many of the first terms were the last ones of the piece before."""
    continued: bool
    """Whether the piece goes on with the text of the piece before."""


def _end_of_term(data: np.ndarray, at: int, stop: int) -> int:
    """The first place from ``at`` on where no term goes on, ``stop`` at the latest."""
    while at < stop:
        block = _AS_TERM[data[at:min(at + 4096, stop)]] == _SPACE
        if block.any():
            return at + int(np.argmax(block))
        at += len(block)
    return stop


def pieces(texts: Texts, overlap: int = 0, size: int = SLICE_BYTES) -> Iterator[Piece]:
    """The texts in pieces of about ``size`` bytes; parts of one text share ``overlap`` terms."""
    def piece(row: int, lo: int, hi: int, offsets: np.ndarray, seen: int, continued: bool) -> Piece:
        data = _AS_TERM[texts.data[lo:hi]]
        return Piece(row, data, find_words(Texts(data, offsets - lo)), seen, continued)

    at = 0
    while at < len(texts):
        lo = int(texts.offsets[at])
        stop = min(int(np.searchsorted(texts.offsets, lo + size, "right")) - 1, at + SLICE_ROWS)
        if stop > at:
            yield piece(at, lo, int(texts.offsets[stop]), texts.offsets[at:stop + 1], 0, False)
            at = stop
            continue
        end, cut, seen, continued = int(texts.offsets[at + 1]), lo, 0, False
        while cut < end:
            cut = _end_of_term(texts.data, min(cut + size, end), end)
            part = piece(at, lo, cut, np.array([lo, cut]), seen, continued)
            yield part
            continued, seen = True, min(overlap, len(part.words.start))
            lo = lo + int(part.words.start[-seen]) if seen else cut
        at += 1
