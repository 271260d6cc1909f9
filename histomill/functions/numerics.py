"""Numerical helpers shared by several kernels."""

import numpy as np

# A multiple of every row unroll factor used by common BLAS kernels.
_PANEL_ROWS = 192


def project(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights.T`` so that equal rows give bit-identical results at any position.

    BLAS rounds trailing rows and small matrices differently from the rest.
    Multiplying fixed-height panels ensures that every row takes the same code path.
    """
    n_rows, n_cols = rows.shape
    padded = np.zeros((-(-n_rows // _PANEL_ROWS) * _PANEL_ROWS, n_cols))
    padded[:n_rows] = rows
    products = padded.reshape(-1, _PANEL_ROWS, n_cols) @ weights.T
    return products.reshape(-1, len(weights))[:n_rows]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def weighted_percentiles(
    values: np.ndarray, counts: np.ndarray, *percentiles: float
) -> list[float]:
    """Compute linearly interpolated percentiles of `values`, with `counts` as frequency weights."""
    order = values.argsort()
    cum_counts = counts[order].cumsum()
    max_rank = int(cum_counts[-1]) - 1
    results = []
    for percentile in percentiles:
        rank, fraction = divmod(max_rank * percentile / 100, 1)
        neighbours = [int(rank), min(int(rank) + 1, max_rank)]
        lower, upper = values[
            order[cum_counts.searchsorted(neighbours, side="right")]
        ].tolist()
        results.append(lower + fraction * (upper - lower))
    return results


def resampling_weights(
    n_source: int, n_target: int, start: float, length: float
) -> np.ndarray:
    """Build the matrix that resamples `length` source pixels at offset `start` to `n_target` pixels.

    Uses a triangle filter, widened when downsampling so that every source pixel contributes.
    """
    scale = length / n_target
    centres = start + (np.arange(n_target) + 0.5) * scale
    distances = np.abs(np.arange(n_source) + 0.5 - centres[:, None])
    weights = np.maximum(0.0, 1.0 - distances / max(scale, 1.0))
    return weights / weights.sum(axis=1, keepdims=True)
