"""Words of whole texts as NumPy arrays: positions, owning text and 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls tab to
carriage return. Texts are read straight from the Arrow buffer that Spark hands
to a task, so no Python object is made per word. Hashes are polynomial over the
word's UTF-8 bytes, then mixed; two words are taken as equal when their 64-bit
hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2000
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finalizer: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Byte ranges of all words of some texts; those of text i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """A batch in runs of whole rows, about ``size`` text bytes and ``SLICE_ROWS`` rows at most, to bound working memory."""
    texts = texts_of(batch.column(column))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + size, "right")) - 1)
        stop = min(stop, at + SLICE_ROWS)
        lo, hi = texts.offsets[at], texts.offsets[stop]
        yield batch.slice(at, stop - at), Texts(texts.data[lo:hi], texts.offsets[at:stop + 1] - lo)
        at = stop


def find_words(texts: Texts) -> Words:
    n = len(texts.data)
    inside = ~_SEPARATOR[texts.data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    before[texts.offsets] = False
    after = np.zeros(n + 1, dtype=bool)
    after[:n] = inside
    after[texts.offsets] = False
    start = np.flatnonzero(inside & ~before[:n])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] if lower else data) * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; run i starts at word i."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = mix(out + hashes[i:i + n] + np.uint64(i + 1))
    return out
