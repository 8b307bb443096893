"""Hashed word shingles of many texts at once, as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
# Texts handled at a time: rows (their number shares 64 bits with a shingle's hash) and bytes.
ROWS, BYTES = 1 << 12, 1_500_000
HASH_BITS = 52
_BYTE = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_STEP, _WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power(step: np.uint64, n: int) -> np.ndarray:
    """``step`` to the powers 0 to n - 1, modulo 2^64."""
    known = _powers.get(int(step))
    if known is None or len(known) < n:
        row = np.full(max(n, BYTES), step)
        row[0] = 1
        known = np.cumprod(row)
        if n <= 4 * BYTES:
            _powers[int(step)] = known
    return known[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(column: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows of a string column, a bounded number and volume at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BYTES, "right"))
        end = min(max(end, start + 1), start + ROWS)
        yield column.slice(start, end - start)
        start = end


def shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash (`HASH_BITS` bits) and number of occurrences of each distinct shingle, by row.

    Words are runs without white space, in lower case.  Texts with fewer than ``words`` words
    have one shingle of all their words; null and blank texts have none.
    """
    column = pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string()))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    none = np.zeros(0, np.int64)
    if offsets[0] == offsets[-1]:
        return none, none.astype(np.uint64), none
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = data > 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(solid & (edge[:-1] | ~np.r_[False, solid[:-1]]))
    end = np.flatnonzero(solid & (edge[1:] | ~np.r_[solid[1:], False])) + 1
    if not len(start):
        return none, none.astype(np.uint64), none
    total = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * _power(_STEP, len(data)))]
    word = _mixed((total[end] - total[start]) * _power(_STEP_BACK, len(data))[start])
    row = np.searchsorted(offsets, start, "right") - 1
    hashed, factors = word.copy(), _power(_WORD_STEP, words)
    whole = np.r_[True, row[1:] != row[:-1]]  # first words, for texts too short for a full shingle
    for k in range(1, words):
        same = row[k:] == row[:-k]
        hashed[:-k][same] += word[k:][same] * factors[k]
    full = np.zeros(len(row), bool)
    full[:max(0, len(row) - words + 1)] = row[words - 1:] == row[:max(0, len(row) - words + 1)]
    keep = full | (whole & ~full)
    key = np.sort((row[keep].astype(np.uint64) << np.uint64(HASH_BITS)) | (_mixed(hashed[keep]) >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    count = np.diff(np.r_[first, len(key)])
    key = key[first]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1), count
