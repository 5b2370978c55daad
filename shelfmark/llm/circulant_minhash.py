"""Shingle sets, their circulant MinHash signatures (Li and Li, 2021), and the exact check of candidates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from shelfmark.llm.hashing import splitmix64_mix

MAX_BANDS = 63

_SHINGLE_BATCH_SIZE = 1024


def hash_shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted 64-bit hashes of a UTF-8 text's distinct runs of ``width`` words, or of all its words if fewer.

    Words are separated by ASCII white space, and only A to Z are lower-cased.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for later in range(1, min(width, len(words))):
        shingles = splitmix64_mix(shingles[:-1]) + hashes[later:]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


class CirculantMinHash:
    """Signatures from two permutations of the ``universe`` in place of one per coordinate.

    The first scatters a set's members. Coordinate ``k`` is their least value under the second, shifted by ``k``. So one
    member's values for all coordinates lie side by side in memory, and a signature is a minimum over such slices.
    """

    def __init__(self, coordinates: int, seed: int, universe: int = 1 << 20):
        random = np.random.default_rng(seed)
        self.scatter = random.permutation(universe).astype(np.uint32)
        self.ranks = random.permutation(universe).astype(np.uint32)
        self._shifts = sliding_window_view(
            np.resize(self.ranks, universe + coordinates - 1), coordinates
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of a set that is not empty."""
        members = self.scatter[shingles % len(self.scatter)]
        parts = (
            members[first : first + _SHINGLE_BATCH_SIZE]
            for first in range(0, len(members), _SHINGLE_BATCH_SIZE)
        )
        return np.minimum.reduce([self._shifts[part].min(axis=0) for part in parts])


def choose_banding(
    threshold: float, coordinates: int, miss_rate: float
) -> tuple[int, int]:
    """The most selective ``(bands, rows)`` that overlooks a pair at ``threshold`` no more often than ``miss_rate``."""
    for rows in range(coordinates, 0, -1):
        bands = min(coordinates // rows, MAX_BANDS)
        if (1 - threshold**rows) ** bands <= miss_rate:
            return bands, rows
    raise ValueError(
        f"{coordinates} coordinates cannot reach a miss rate of {miss_rate} at {threshold}."
    )


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A signed 64-bit key per band. It covers the band's number too, so different bands share no key."""
    numbered = np.arange(len(signature), dtype=np.uint64) << 32 | signature
    return splitmix64_mix(numbered).reshape(bands, -1).sum(axis=1).view(np.int64)


def is_similar(common, size, other_size, threshold: Fraction):
    """Whether two sets with ``common`` members reach the Jaccard ``threshold``; for numbers, arrays or columns."""
    return threshold.denominator * common >= threshold.numerator * (
        size + other_size - common
    )


def verify_candidate_pairs(
    sets: Sequence[np.ndarray],
    bands: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Pairs of ``labels`` that connect all sets which are similar and have a bit of ``bands`` in common.

    Sets that are connected already, or have the same label from the start, are not compared, so a group of near copies
    costs one comparison per member. Nor are sets with too many shingles that no other set here has.
    """
    sizes = np.array([len(each) for each in sets])
    labels = labels.copy()
    _, numbers, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = [own[holders[own] > 1] for own in np.split(numbers, np.cumsum(sizes)[:-1])]
    most = np.array([len(each) for each in shared])
    marked = np.zeros(len(holders), bool)
    for this in np.flatnonzero(is_similar(most, sizes, most, threshold)):
        could_link = is_similar(
            np.minimum(most, most[this]), sizes, sizes[this], threshold
        )
        candidates = np.flatnonzero(
            could_link & (labels != labels[this]) & (bands & bands[this] != 0)
        )
        marked[shared[this]] = True
        for other in candidates[candidates > this]:
            if labels[other] == labels[this]:
                continue
            if is_similar(
                np.count_nonzero(marked[shared[other]]),
                sizes[this],
                sizes[other],
                threshold,
            ):
                low, high = sorted((labels[this], labels[other]))
                labels[labels == high] = low
                yield low, high
        marked[shared[this]] = False
