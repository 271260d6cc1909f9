"""An inverted multi-index (Babenko and Lempitsky 2012): a grid of cells from two codebooks."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from histomill.functions.arrow import to_matrix

_LLOYD_ITERATIONS = 8
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook for each half of a unit vector. A cell is a pair of codes, and
    each vector is assigned to its nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codes: int,
        min_cosine: float,
        rng: np.random.Generator,
    ) -> "MultiIndex":
        """Cluster each half independently into a codebook of at most `n_codes` centroids."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            tuple(_k_means(half, n_codes, 1 - min_cosine, rng) for half in halves)
        )

    @property
    def n_cells(self) -> int:
        """The number of cells in the grid."""
        return math.prod(map(len, self.codebooks))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both codebooks sorted by distance, cell distances increase along the rows and columns
        of the grid. The next cell is therefore always the first unvisited one in either a partly
        visited row or the first unvisited row. Each step is vectorised across all inputs.
        """
        vectors = pad_or_truncate(
            vectors, sum(codebook.shape[1] for codebook in self.codebooks)
        )
        halves = np.array_split(vectors, 2, axis=1)
        distances = list(map(_distances, halves, self.codebooks))
        row_codes, column_codes = (d.argsort(axis=1) for d in distances)
        row_dists = np.sort(distances[0], axis=1)
        column_dists = np.pad(
            np.sort(distances[1], axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        indices = np.arange(len(vectors))
        n_columns = column_codes.shape[1]
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, int)
        for step in range(self.n_cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[indices, row]
            yield row_codes[indices, row] * n_columns + column_codes[indices, column]
            next_column[indices, row] = column + 1
            frontier[indices, row] = (
                row_dists[indices, row] + column_dists[indices, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest cells in `traverse` order, one row per vector."""
        batches = (
            itertools.islice(self.traverse(batch), n_probes)
            for batch in _blocks(vectors)
        )
        return np.vstack([np.column_stack(list(cells)) for cells in batches])

    def reachable_cells(
        self, vectors: np.ndarray, min_cosine: float
    ) -> Iterator[np.ndarray]:
        """Yield each unit vector's assigned cell plus all other cells that could contain a match.

        To get a different code, a half must cross the hyperplane bisecting the two centroids. The
        squared distances to these hyperplanes, summed over both halves, cannot exceed the squared
        distance allowed by `min_cosine`.
        """
        vectors = pad_or_truncate(
            vectors, sum(codebook.shape[1] for codebook in self.codebooks)
        )
        max_sq_dist = 2 - 2 * min_cosine + 1e-9
        n_columns = len(self.codebooks[1])
        for batch in _blocks(vectors):
            margins = map(
                _squared_margins, np.array_split(batch, 2, axis=1), self.codebooks
            )
            for assigned_cell, row_margins, column_margins in zip(
                next(self.traverse(batch)), *margins
            ):
                rows = np.flatnonzero(row_margins <= max_sq_dist)
                columns = np.flatnonzero(column_margins <= max_sq_dist)
                cells = rows[:, None] * n_columns + columns
                in_range = (
                    row_margins[rows, None] + column_margins[columns] <= max_sq_dist
                )
                yield np.append(
                    assigned_cell, cells[in_range & (cells != assigned_cell)]
                )

    def probes_for(
        self,
        recall: float,
        sample: np.ndarray,
        min_cosine: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the number of probes needed to reach `recall` at the similarity threshold.

        Each sampled vector is rotated to create a neighbour with similarity exactly `min_cosine`.
        As in the real search, the vector with the lower cell ID probes for the other's cell.
        """
        vectors = sample[rng.integers(len(sample), size=_ROWS_PER_BATCH)]
        tangents = rng.normal(size=vectors.shape)
        tangents = normalise_rows(
            tangents - (tangents * vectors).sum(axis=1, keepdims=True) * vectors
        )
        neighbours = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * tangents
        assigned_cells = next(self.traverse(vectors))
        neighbour_cells = next(self.traverse(neighbours))
        queries = np.where(
            (assigned_cells <= neighbour_cells)[:, None], vectors, neighbours
        )
        found = np.zeros(len(queries), bool)
        for n_probes, cells in enumerate(self.traverse(queries), 1):
            found |= cells == np.maximum(assigned_cells, neighbour_cells)
            if found.mean() >= recall:
                return n_probes
        return self.n_cells


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def to_normalised_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise variable-length vectors, then pad or truncate them to `width` columns."""
    matrix = np.empty((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix[rows] = pad_or_truncate(
            normalise_rows(to_matrix(vectors.take(rows))), width
        )
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate rows to `width`. Use for cell lookup only, never to compare vectors."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def _k_means(
    points: np.ndarray, n_codes: int, min_sq_dist: float, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation. Squared distances between seeds exceed
    `min_sq_dist`, so a large group of near-duplicates gets one centroid instead of being split.
    """
    centroids, sq_dists = [points[0]], np.full(len(points), np.inf)
    while len(centroids) < n_codes:
        sq_dists = np.minimum(sq_dists, np.square(points - centroids[-1]).sum(axis=1))
        weights = sq_dists * (sq_dists > min_sq_dist)
        if not weights.any():
            break
        centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
    centroids = np.array(centroids)
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [_distances(b, centroids).argmin(axis=1) for b in _blocks(points)]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.square(codes).sum(axis=1) - 2 * points @ codes.T


def _squared_margins(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return squared distances to the bisectors of each point's nearest centroid and the others."""
    distances = _distances(points, codes)
    nearest = codes[distances.argmin(axis=1)]
    centroid_sq_dists = _distances(nearest, codes) + np.square(nearest).sum(
        axis=1, keepdims=True
    )
    return np.square(distances - distances.min(axis=1, keepdims=True)) / (
        4 * centroid_sq_dists + 1e-9
    )


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
