"""Misra-Gries summaries of weighted keys, in the mergeable form of Agarwal et al., "Mergeable Summaries" (2012)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_PENDING_COUNTERS = 1 << 20


@dataclass(frozen=True)
class FrequencySummary:
    """Per-key counters that underestimate the true counts by at most ``error``. Absent keys have a counter of 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_weight: int, threshold: int) -> int:
    """Return a capacity greater than ``total_weight / threshold``, which keeps the error below ``threshold``."""
    return total_weight // threshold + 1


def merge(summaries: Sequence[FrequencySummary], capacity: int) -> FrequencySummary:
    """Sum the summaries, then decrement all counters equally until at most ``capacity`` remain.

    Each unit decrement removes more than ``capacity`` from the total weight, so the error is at most
    ``total_weight / (capacity + 1)`` regardless of how merges are nested.
    """
    keys, key_indices = np.unique(
        np.concatenate([summary.keys for summary in summaries]), return_inverse=True
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(
        counts,
        key_indices,
        np.concatenate([summary.counts for summary in summaries], dtype=np.int64),
    )
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    return FrequencySummary(
        keys[counts > cutoff],
        counts[counts > cutoff] - cutoff,
        cutoff + sum(summary.error for summary in summaries),
    )


def merge_stream(
    summaries: Iterable[FrequencySummary], capacity: int
) -> FrequencySummary:
    """Incrementally ``merge`` one or more summaries, buffering only a bounded number of unmerged counters."""
    buffer, pending_counters = [], 0
    for summary in summaries:
        buffer.append(summary)
        pending_counters += len(summary.keys)
        if pending_counters > min(2 * capacity, _MAX_PENDING_COUNTERS):
            buffer = [merge(buffer, capacity)]
            pending_counters = 0
    return merge(buffer, capacity)
