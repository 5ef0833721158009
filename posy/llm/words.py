"""Hashes of the white-space separated words of many texts at once, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WIDTH = 1 << 20  # bytes hashed at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers, the same in every process."""
    return mix(np.arange(1 + seed, n + 1 + seed, dtype=np.uint64) * _STEP) | np.uint64(1)


_BYTES = constants(256)
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BASE = constants(1, 999)[0]
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, _WIDTH), _powers(_BASE_INVERSE, _WIDTH)


class Words(NamedTuple):
    """Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]`` of ``hashes``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word (run of bytes other than space and \\x09 to \\x0D); ``lower`` folds A-Z.

    Null texts have no words.  Work is done on a bounded number of bytes at a time, or on
    one longer word.
    """
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[offsets < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    table = _LOWER if lower else _BYTES
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _WIDTH, "right")))
        low, high = starts[i], ends[j - 1]
        n = int(high - low)
        powers, inverses = ((_POWERS, _INVERSES) if n <= _WIDTH else
                            (_powers(_BASE, n), _powers(_BASE_INVERSE, n)))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[low:high]] * powers[:n], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverses[starts[i:j] - low]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets), data, offsets)


def windows(hashes: np.ndarray, offsets: list[int], seed: int = 0) -> np.ndarray:
    """One hash for each place: of the words at ``offsets`` from it, in order."""
    n = len(hashes) - max(offsets)
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for offset, factor in zip(offsets, constants(len(offsets), 5000 + 100 * seed), strict=True):
        out += hashes[offset:offset + n] * factor
    return mix(out)


def in_pieces(work, texts: pa.Array, width: int = 1 << 22) -> pa.Array:
    """Apply ``work`` to runs of texts of about ``width`` bytes (or one longer text), which bounds its memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    out, start = [], 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + width, "right")))
        out.append(work(texts.slice(start, end - start)))
        start = end
    return pa.concat_arrays(out) if out else work(texts)
