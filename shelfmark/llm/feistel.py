"""Keyed permutation of an arbitrary integer range without a lookup table (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib

import numpy as np

from shelfmark.llm.hashing import splitmix64_mix

_NUM_ROUNDS = 8


def permute(values: np.ndarray, bound: int, key: str) -> np.ndarray:
    """Map ``values`` through the permutation of ``range(bound)`` determined by ``key``.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are fed back through the
    network until they fall below ``bound`` (cycle walking), which takes fewer than four passes on average.
    """
    if len(values) and not 0 <= np.min(values) <= np.max(values) < bound:
        raise ValueError(f"The numbers must lie between 0 and {bound - 1}.")
    half_bits = np.uint64(max(1, ((bound - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
    )

    results = np.array(values, np.uint64)
    pending = np.arange(len(results))
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64_mix(right + round_key) & mask)
        results[pending] = (left << half_bits) | right
        pending = pending[results[pending] >= bound]
    return results.astype(np.int64)
