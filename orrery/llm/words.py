"""Hashes of the words of many texts at once.  Words are what stands between ASCII white space."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[32, *range(9, 14)]] = True


class Words(NamedTuple):
    """Words of joined texts: byte offsets, hashes, and at ``first[i]:first[i+1]`` those of text i."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` of ``base``, modulo 2^64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of one block, which ends in a blank."""
    letters = np.frombuffer(data, np.uint8)
    blank = IS_BLANK[letters]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(data) and not blank[0]:
        edge = np.r_[0, edge]
    start, end = edge[::2], edge[1::2]
    size = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(data)], out=sums[1:])
    return start, end, mix((sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), size)[start])


def hash_words(texts: list[bytes], block: int = 1 << 19) -> Words:
    """Find and hash the words of all texts; equal words have equal hashes everywhere.

    Works through blocks of about ``block`` bytes, one text at least, to bound its memory.
    """
    data = b"\n".join([*texts, b""])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    parts, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block, "right")) - 1)
        start, end, hashes = _hash_block(data[bounds[at]:bounds[to]])
        parts.append((start + bounds[at], end + bounds[at], hashes))
        at = to
    start, end, hashes = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, t)
                          for i, t in enumerate((np.int64, np.int64, np.uint64)))
    return Words(data, start, end, hashes, np.searchsorted(start, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + hashes[i:i + count]
    return mix(out)
