"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
NUM_CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_TRAINING_ROWS_PER_CODEWORD = 32
_TRAINING_ROWS_PER_CENTROID = 8
_CALIBRATION_PAIRS = 16_384
_BATCH_ROWS = 1024
_MAX_DISTANCES_PER_BATCH = 1 << 22
_FLOAT_TOLERANCE = 1e-3


def normalize_vectors(vectors: list, width: int) -> np.ndarray:
    """Zero-pad finite, non-zero vectors to ``width`` and L2-normalise them in double precision."""
    padded = np.zeros((len(vectors), width))
    for row, vector in zip(padded, vectors):
        row[: len(vector)] = vector
    # Rescale by a power of two first, which is exact, so that squaring does not overflow or underflow.
    padded = np.ldexp(padded, -np.frexp(np.abs(padded).max(axis=1, keepdims=True))[1])
    return padded / np.linalg.norm(padded, axis=1, keepdims=True)


def quantize_to_int8(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors quantised to int8, and each one's L2 reconstruction error after renormalisation."""
    quantized = np.rint(
        127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return quantized, np.linalg.norm(
        vectors - normalize_vectors(quantized, vectors.shape[1]), axis=1
    )


@dataclass(frozen=True)
class CoarseQuantizer:
    """Two-level centroids for the inverted lists: each is one of the ``cells`` plus one of the shared ``offsets``.

    A sample large enough to train k centroids can thus yield up to k^2 lists, and the distance to a list costs two
    additions instead of a dot product (Babenko and Lempitsky, 2016).
    """

    cells: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, rng: np.random.Generator
    ) -> CoarseQuantizer:
        """Train approximately ``lists`` centroids. If the sample is large enough, each cell is a single list."""
        max_centroids = max(1, len(sample) // _TRAINING_ROWS_PER_CENTROID)
        cells = _fit_kmeans(sample, min(lists, max_centroids), rng)
        if (lists_per_cell := min(round(lists / len(cells)), max_centroids)) == 1:
            return cls(cells, np.zeros_like(cells[:1]))
        return cls(
            cells,
            _fit_kmeans(
                sample - cells[_find_nearest_centroids(sample, cells)],
                lists_per_cell,
                rng,
            ),
        )

    def __len__(self) -> int:
        return len(self.cells) * len(self.offsets)

    def centroids(self, lists: np.ndarray | int) -> np.ndarray:
        cell_ids, offset_ids = np.divmod(lists, len(self.offsets))
        return self.cells[cell_ids] + self.offsets[offset_ids]

    def excesses(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's margins: its squared distance to each centroid minus that to the nearest one."""
        precomputed_terms = 2 * self.cells @ self.offsets.T + (self.offsets**2).sum(
            axis=1
        )
        for batch in np.array_split(
            vectors,
            min(len(vectors), len(vectors) * len(self) // _MAX_DISTANCES_PER_BATCH + 1),
        ):
            distances = (
                _squared_distances(batch, self.cells)[:, :, None] + precomputed_terms
            )
            distances -= 2 * (batch @ self.offsets.T)[:, None, :]
            distances = distances.reshape(len(batch), -1)
            yield from distances - distances.min(axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductIndex:
    """IVF-PQ index that assigns a vector to its nearest centroid's list and encodes the residual as one byte per subspace.

    A vector probes every list whose centroid is within ``reach`` of the minimum squared distance.
    """

    lists: CoarseQuantizer
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float, seed: int
    ) -> ProductIndex:
        """Train on a sample, calibrating ``reach`` to achieve ``recall`` for pairs with similarity exactly ``cosine``."""
        rng, sample = np.random.default_rng(seed), sample.astype(np.float32)
        quantizer = CoarseQuantizer.fit(sample, lists, rng)
        training = sample[: NUM_CODEWORDS * _TRAINING_ROWS_PER_CODEWORD]
        residuals = _split_subspaces(
            training
            - quantizer.centroids(
                [margins.argmin() for margins in quantizer.excesses(training)]
            )
        )
        codebooks = np.stack(
            [_fit_kmeans(subvectors, NUM_CODEWORDS, rng) for subvectors in residuals]
        )
        probe_margins = [
            _estimate_probe_margins(sample, quantizer, cosine, rng)
            for _ in range(_CALIBRATION_PAIRS // _BATCH_ROWS)
        ]
        return cls(quantizer, codebooks, float(np.quantile(probe_margins, recall)))

    @property
    def width(self) -> int:
        return self.lists.cells.shape[1]

    def encode(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each vector's list id, PQ code, reconstruction error and the ids of the lists it probes."""
        vectors = vectors.astype(np.float32)
        assignments = [
            (margins.argmin(), np.flatnonzero(margins <= self.reach))
            for margins in self.lists.excesses(vectors)
        ]
        list_ids = np.array([list_id for list_id, _ in assignments])
        residuals = vectors - self.lists.centroids(list_ids)
        codes = [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.linalg.norm(residuals - decoded, axis=1)
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            errors,
            [probes for _, probes in assignments],
        )

    def shortlist(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        cosine: float,
    ) -> np.ndarray:
        """Return a mask of the members of ``list_id`` (rows) and queries (columns) whose similarity may reach ``cosine``.

        Query-to-code distances are summed from per-query lookup tables. Each is off by at most the member's
        reconstruction error, and the threshold is widened by that amount, so this filter has no false negatives.
        """
        residuals = _split_subspaces(
            queries.astype(np.float32) - self.lists.centroids(list_id)
        )
        lookup_tables = (
            _squared_distances(codebook, subvectors)
            for codebook, subvectors in zip(self.codebooks, residuals)
        )
        distances = sum(table[code] for table, code in zip(lookup_tables, codes.T))
        return (
            distances
            <= (math.sqrt(2 - 2 * cosine) + errors[:, None]) ** 2 + _FLOAT_TOLERANCE
        )


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, vectors.shape[1] // SUBSPACE_WIDTH)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = vectors[rng.permutation(len(vectors))[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, vectors)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _estimate_probe_margins(
    sample: np.ndarray, lists: CoarseQuantizer, cosine: float, rng: np.random.Generator
) -> list:
    """For synthetic pairs at exactly ``cosine``, return the minimum margin at which either probes the other's list.

    Pairs are generated by rotating sampled vectors towards other samples, so they vary in the same directions as the data.
    """

    def rotate(vectors: np.ndarray) -> np.ndarray:
        orthogonal = rng.choice(sample, len(vectors)) + rng.normal(
            0, 1e-3, vectors.shape
        )
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        return cosine * vectors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    anchors = rotate(rng.choice(sample, _BATCH_ROWS))
    margin_pairs = zip(lists.excesses(anchors), lists.excesses(rotate(anchors)))
    return [
        min(left[right.argmin()], right[left.argmin()]) for left, right in margin_pairs
    ]
