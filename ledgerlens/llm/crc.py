"""CRC-32 of many byte ranges at once, from tables of what a byte adds by its distance from the end.

CRC-32 is linear over XOR: the checksum of a range is a constant for its length,
XORed with one contribution for each byte, which depends on the byte's value and
on how many bytes follow it. Contributions are looked up and XORed over each
range. Tables reach ``BLOCK`` bytes; a longer range is cut into blocks from its
end, and the checksum so far moves on by one block at a time.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of each byte value at each distance, and the register after 0 to BLOCK zero bytes."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> 1) ^ np.where(register & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    by_distance = np.empty((BLOCK, 256), dtype=np.uint32)
    by_distance[0] = register
    for distance in range(1, BLOCK):
        before = by_distance[distance - 1]
        by_distance[distance] = (before >> 8) ^ register[before & 255]
    of_length = np.full(BLOCK + 1, _ONES, dtype=np.uint32)
    for length in range(1, BLOCK + 1):
        before = of_length[length - 1]
        of_length[length] = (before >> np.uint32(8)) ^ register[before & np.uint32(255)]
    return by_distance, of_length


_BY_DISTANCE, _OF_LENGTH = _tables()


def _after_block(register: np.ndarray) -> np.ndarray:
    """Registers after ``BLOCK`` more zero bytes."""
    moved = _BY_DISTANCE[BLOCK - 1][register & 255]
    for i in range(1, 4):
        moved = moved ^ _BY_DISTANCE[BLOCK - 1 - i][(register >> np.uint32(8 * i)) & 255]
    return moved


def crc32_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each ``data[start:end]``; the ranges are not empty, ascending and disjoint."""
    if not len(start):
        return np.zeros(0, dtype=np.uint32)
    length = end - start
    blocks = (length + BLOCK - 1) // BLOCK
    first = np.concatenate([[0], np.cumsum(blocks)])
    # Block j of a range ends a whole number of blocks before the range does.
    left = np.repeat(blocks, blocks) - (np.arange(first[-1]) - np.repeat(first[:-1], blocks)) - 1
    block_end = np.repeat(end, blocks) - left * BLOCK
    block_start = np.maximum(block_end - BLOCK, np.repeat(start, blocks))
    size = block_end - block_start
    at = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(at[-1])
    source = place + np.repeat(block_start - at[:-1], size)
    distance = np.repeat(at[1:], size) - place - 1
    added = np.bitwise_xor.reduceat(_BY_DISTANCE.ravel()[distance * 256 + data[source]], at[:-1])
    register = _OF_LENGTH[size[first[:-1]]] ^ added[first[:-1]]
    more = np.flatnonzero(blocks > 1)
    step = 1
    while len(more):
        register[more] = _after_block(register[more]) ^ added[first[more] + step]
        step += 1
        more = more[blocks[more] > step]
    return register ^ _ONES
