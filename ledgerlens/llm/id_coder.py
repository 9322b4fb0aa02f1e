"""Adaptive context-mixing range coder for blocks of token ids.

An id is predicted by three models: how often each id came so far (order 0), what
followed the last id (order 1) and what followed the last two (order 2). The
higher orders each name one id; how much probability a name gets is the share
of hits that names of equal standing had so far in the block. The three are
added up to one distribution, which drives a range coder.

A block is coded by many lanes side by side, each over its own stretch of the
ids, with one model that learns from all of them after every step. So every
step is a few NumPy operations on whole lanes, and decoding repeats the same
steps. Blocks start from an empty model and end in checksums, so each can be
read alone and damage is noticed.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20
MOST_LANES = 1024
HEADER = struct.Struct("<4sIIIIII")
MAGIC = b"IDB1"
_MIX_BITS = 10
_CONTEXT_BITS = 18
_STANDINGS = 16
_LOW_WORD = np.uint64(2 ** 32 - 1)
_WORD = np.uint64(32)


class BlockDamaged(ValueError):
    """A block's bytes or ids do not match its checksums."""


class _Model:
    """Distribution of the next id of every lane; ``learn`` must see the ids in coding order."""

    def __init__(self, lanes: int, vocabulary: int):
        self.share_bits = max(vocabulary.bit_length() + 2, 12)
        self.total_bits = np.uint64(self.share_bits + _MIX_BITS)
        self.counts = np.ones(vocabulary, dtype=np.int64)
        # An entry holds the named id and, in its low bits, the standing of the name.
        self.named = [np.zeros(vocabulary + 1, dtype=np.int64), np.zeros(1 << _CONTEXT_BITS, dtype=np.int64)]
        self.tries, self.hits = np.full((2, _STANDINGS), 4.0), np.full((2, _STANDINGS), 1.0)
        self.hits[:, 0] = 0.0
        self.last = [np.full(lanes, vocabulary), np.full(lanes, vocabulary)]
        self.step, self.refresh = 0, 1
        self._share_out()

    def _share_out(self) -> None:
        """Whole-number shares of the order-0 counts; every id has one at least."""
        below = np.zeros(len(self.counts) + 1, dtype=np.int64)
        np.cumsum(self.counts, out=below[1:])
        spare = (1 << self.share_bits) - len(self.counts)
        self.below = below * spare // below[-1] + np.arange(len(below))
        trust = np.minimum(self.hits / self.tries, 0.98)
        self.weights = (trust * ((1 << _MIX_BITS) - 8)).astype(np.int64)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Both named ids in ascending order, the probability mass of each, and the weight of order 0."""
        one, two = self.last
        self.at = one, (one * 40503 + two * 30011) & ((1 << _CONTEXT_BITS) - 1)
        entries = [table[at] for table, at in zip(self.named, self.at)]
        self.names = [e >> 4 for e in entries]
        self.standing = [e & 15 for e in entries]
        high = self.weights[1][self.standing[1]]
        # Order 1 shares what order 2 leaves.
        middle = self.weights[0][self.standing[0]] * ((1 << _MIX_BITS) - high) >> _MIX_BITS
        rest = (1 << _MIX_BITS) - high - middle
        swap = self.names[0] > self.names[1]
        a, b = np.where(swap, self.names[1], self.names[0]), np.where(swap, self.names[0], self.names[1])
        mass_a, mass_b = np.where(swap, high, middle) << self.share_bits, np.where(swap, middle, high) << self.share_bits
        return a, b, mass_a, mass_b, rest

    def interval(self, ids: np.ndarray, prediction: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of the ids within the mixed distribution."""
        a, b, mass_a, mass_b, rest = prediction
        below = self.below[ids]
        start = rest * below + (a < ids) * mass_a + (b < ids) * mass_b
        return start, rest * (self.below[ids + 1] - below) + (a == ids) * mass_a + (b == ids) * mass_b

    def find(self, target: np.ndarray, prediction: tuple[np.ndarray, ...]) -> np.ndarray:
        """The ids whose intervals hold the targets."""
        a, b, mass_a, mass_b, rest = prediction
        mass_a, mass_b = np.where(a == b, mass_a + mass_b, mass_a), np.where(a == b, 0, mass_b)
        found = np.full(len(target), -1)
        for name, mass in ((a, mass_a), (b, mass_b)):
            past = target >= rest * self.below[name]
            behind = target >= rest * self.below[name + 1] + mass
            found = np.where((found < 0) & past & ~behind, name, found)
            target = target - behind * mass
        plain = np.searchsorted(self.below, target // rest, "right") - 1
        return np.where(found < 0, plain, found)

    def learn(self, ids: np.ndarray) -> None:
        for order in range(2):
            standing, name = self.standing[order], self.names[order]
            hit = name == ids
            self.tries[order] += np.bincount(standing, minlength=_STANDINGS)
            self.hits[order] += np.bincount(standing[hit], minlength=_STANDINGS)
            better = np.where(hit, np.minimum(standing + 1, _STANDINGS - 1), standing >> 1)
            keep = hit | (standing > 1)
            self.named[order][self.at[order]] = np.where(keep, name << 4 | better, ids << 4 | 1)
        np.add.at(self.counts, ids, 32)
        self.last = [ids, self.last[0]]
        self.step += 1
        if self.step == self.refresh:
            self.refresh += min(self.step, 32)
            self._share_out()


def _lanes(n: int) -> int:
    return max(1, min(MOST_LANES, n // 64))


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose top word is settled; a lane too narrow to code on is cut to the part where it is."""
    settled = ((low ^ (low + width)) >> _WORD) == 0
    tight = ~settled & (width <= _LOW_WORD)
    if tight.any():
        width[tight] = (~low[tight] & _LOW_WORD)
        settled |= tight
    return np.flatnonzero(settled)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Header, words per lane and code words of up to ``BLOCK_IDS`` ids, all below ``vocabulary``."""
    n, lanes = len(ids), _lanes(len(ids))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    owners, words = [], []
    for row in grid:
        start, size = model.interval(row, model.predict())
        unit = width >> model.total_bits
        low = low + unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64) - np.uint64(1)
        while len(out := _narrow(low, width)):
            owners.append(out)
            words.append((low[out] >> _WORD).astype(np.uint32))
            low[out] <<= _WORD
            width[out] = width[out] << _WORD | _LOW_WORD
        model.learn(row)
    for shift in (32, 0):
        owners.append(np.arange(lanes))
        words.append((low >> np.uint64(shift) & _LOW_WORD).astype(np.uint32))
    owner = np.concatenate(owners)
    code = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4")
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + code.tobytes()
    return HEADER.pack(MAGIC, n, lanes, vocabulary, len(body), zlib.crc32(ids.astype("<u4")), zlib.crc32(body)) + body


def decode_block(header: bytes, body: bytes) -> np.ndarray:
    """The ids of a block; raises ``BlockDamaged`` if a checksum differs."""
    magic, n, lanes, vocabulary, size, ids_crc, body_crc = HEADER.unpack(header)
    if magic != MAGIC or len(body) != size or zlib.crc32(body) != body_crc:
        raise BlockDamaged("damaged block")
    counts = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    code = np.frombuffer(body, "<u4", offset=4 * lanes).astype(np.uint64)
    at = np.cumsum(counts) - counts
    code = np.append(code, np.zeros(2, np.uint64))
    value = code[at] << _WORD | code[at + 1]
    at = at + 2
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2 ** 64 - 1, np.uint64)
    steps = -(-n // lanes)
    grid = np.empty((steps, lanes), dtype=np.int64)
    top = np.int64((1 << int(model.total_bits)) - 1)
    for i in range(steps):
        prediction = model.predict()
        unit = width >> model.total_bits
        row = model.find(np.minimum(((value - low) // unit).astype(np.int64), top), prediction)
        start, span = model.interval(row, prediction)
        low = low + unit * start.astype(np.uint64)
        width = unit * span.astype(np.uint64) - np.uint64(1)
        while len(out := _narrow(low, width)):
            value[out] = value[out] << _WORD | code[np.minimum(at[out], len(code) - 1)]
            at[out] += 1
            low[out] <<= _WORD
            width[out] = width[out] << _WORD | _LOW_WORD
        grid[i] = row
        model.learn(row)
    ids = np.ascontiguousarray(grid.T).ravel()[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4")) != ids_crc:
        raise BlockDamaged("ids differ from their checksum")
    return ids
