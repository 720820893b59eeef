"""Inverted multi-index over unit vectors, with one codebook for each half of the vector.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from frostdock.llm.arrays import lengths_to_offsets

_K_MEANS_STEPS = 10
_ROWS_PER_BATCH = 1024
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """The centroid of cell ``i * len(second) + j`` concatenates ``first[i]`` and ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(
        sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> MultiIndex:
        halves = np.array_split(sample, 2, axis=1)
        return MultiIndex(
            *(_k_means(half, min(num_codewords, len(half)), rng) for half in halves)
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_within(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the cells to probe, and each vector's offset into it.

        Each vector probes its nearest cell first, then every cell whose squared distance is at most
        ``margin`` greater. Vectors near a centroid probe few cells; those near a corner probe many.
        """
        row_chunks, cell_chunks = [], []
        for rows in _split_into_batches(np.arange(len(vectors))):
            for step, (cell, distance) in enumerate(self.traverse(vectors[rows])):
                if step == 0:
                    max_distance = distance + margin
                within_margin = distance <= max_distance
                if not within_margin.any():
                    break
                row_chunks.append(rows[within_margin])
                cell_chunks.append(cell[within_margin])
        vector_indices = np.concatenate(row_chunks)
        sort_order = vector_indices.argsort(kind="stable")
        return np.concatenate(cell_chunks)[sort_order], lengths_to_offsets(
            np.bincount(vector_indices)
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's next nearest cell and its distance (the multi-sequence algorithm).

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The frontier holds the first unvisited cell of each row, and the nearest is visited next.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        row_order, column_order = (
            dists.argsort(axis=1, kind="stable") for dists in distances
        )
        row_dists, column_dists = (np.sort(dists, axis=1) for dists in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        visited_in_row = np.zeros(row_dists.shape, np.int32)
        frontier = row_dists + column_dists[:, :1]
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited_in_row[vector_idx, row]
            cell = (
                row_order[vector_idx, row] * len(self.second)
                + column_order[vector_idx, column]
            )
            yield cell, frontier[vector_idx, row]
            visited_in_row[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def margin_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> float:
        """Estimate the smallest probe margin that achieves ``recall`` on worst-case pairs.

        These pairs have a similarity of exactly ``cosine``, and are generated by rotating sample
        vectors along directions in which the sample varies. A pair counts as found when either
        vector probes the other's cell.
        """
        vectors, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
        ]
        direction = sample_a - sample_b + 1e-3 * rng.standard_normal(vectors.shape)
        direction -= (direction * vectors).sum(axis=1, keepdims=True) * vectors
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(direction)
        centres = self._home_centres(vectors)
        rotated_centres = self._home_centres(rotated)
        required_margins = np.minimum(
            _distance_gaps(vectors, centres, rotated_centres),
            _distance_gaps(rotated, rotated_centres, centres),
        )
        return max(float(np.quantile(required_margins, recall, method="higher")), 0.0)

    def _home_centres(self, vectors: np.ndarray) -> np.ndarray:
        cells, _ = next(self.traverse(vectors))
        row, column = np.divmod(cells, len(self.second))
        return np.hstack([self.first[row], self.second[column]])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, regardless of its magnitude. All-zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_K_MEANS_STEPS):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return np.unique(centroids, axis=0)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _distance_gaps(
    points: np.ndarray, assigned: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the squared distance to the ``other`` centroid minus that to the ``assigned`` one."""
    return ((points - other) ** 2 - (points - assigned) ** 2).sum(axis=1)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
