"""Stain separation and normalisation in optical density space (Macenko et al. 2009)."""

import math

import numpy as np

from histomill.functions.numerics import weighted_percentiles
from histomill.functions.palettes import Palette

FIT_SCHEMA = (
    "n_stained long, stains array<double>, maxima array<double>, mapping array<double>"
)

# Standard haematoxylin and eosin reference: RGB optical densities and maximum concentrations.
TARGET_STAINS = np.array([[0.5626, 0.7201, 0.4062], [0.2159, 0.8012, 0.5581]])
TARGET_MAXIMA = np.array([1.9705, 1.0308])

MIN_STAINED_DENSITY = 0.15
MIN_STAINED_PIXELS = 100
MIN_SECOND_VARIANCE = 1e-9
ROBUST_PERCENT = 1

_OPTICAL_DENSITY_LUT = -np.log((np.arange(256) + 1) / 256)

StainFit = tuple[int, list[float] | None, list[float] | None, list[float] | None]


def fit(palette: Palette) -> StainFit:
    """Estimate a slide's stain vectors, robust maximum concentrations and normalisation matrix.

    Returns the stained pixel count followed by these three values, which are None if the slide
    does not have two distinct stains.
    """
    densities = _OPTICAL_DENSITY_LUT.take(palette.planes)
    is_stained = densities.min(axis=0) >= MIN_STAINED_DENSITY
    stained_counts = palette.counts[is_stained]
    n_stained = int(stained_counts.sum())
    failed_fit = n_stained, None, None, None
    if n_stained < MIN_STAINED_PIXELS:
        return failed_fit
    stains = _estimate_stain_vectors(
        densities.compress(is_stained, axis=1), stained_counts
    )
    if stains is None:
        return failed_fit
    unmixing_matrix = _stain_pseudo_inverse(stains)
    maxima = [
        weighted_percentiles(concentrations, palette.counts, 100 - ROBUST_PERCENT)[0]
        for concentrations in unmixing_matrix @ densities
    ]
    if min(maxima) <= 0:
        return failed_fit
    mapping = (TARGET_STAINS.T * (TARGET_MAXIMA / maxima)) @ unmixing_matrix
    return n_stained, stains.ravel().tolist(), maxima, mapping.ravel().tolist()


def recolour(planes: np.ndarray, mapping: np.ndarray) -> np.ndarray:
    """Apply a slide's normalisation matrix to ``(3, n)`` RGB bytes and return unrounded values."""
    return 256 * np.exp(-mapping.reshape(3, 3) @ _OPTICAL_DENSITY_LUT.take(planes)) - 1


def _estimate_stain_vectors(
    densities: np.ndarray, counts: np.ndarray
) -> np.ndarray | None:
    """Return unit vectors at the robust extreme angles in the PCA plane, higher red density first."""
    weights = counts / counts.sum()
    mean = densities @ weights
    centred = densities - mean[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh((centred * weights) @ centred.T)
    plane = eigenvectors[:, 1:].T
    x, y = (plane @ mean).tolist()
    norm = math.hypot(x, y)
    if eigenvalues[1] < MIN_SECOND_VARIANCE or norm == 0:
        return None
    basis = np.array([[x, y], [-y, x]]) @ plane / norm
    parallel, perpendicular = basis @ densities
    min_angle, max_angle = weighted_percentiles(
        np.arctan2(perpendicular, parallel),
        counts,
        ROBUST_PERCENT,
        100 - ROBUST_PERCENT,
    )
    if max_angle - min_angle < 1e-12:
        return None
    stains = (
        np.array([[math.cos(a), math.sin(a)] for a in (min_angle, max_angle)]) @ basis
    )
    return stains if stains[0, 0] > stains[1, 0] else stains[::-1]


def _stain_pseudo_inverse(stains: np.ndarray) -> np.ndarray:
    """Compute the pseudo-inverse of two unit vectors from their orthogonal sum and difference."""
    sum_vec = stains[0] + stains[1]
    diff_vec = stains[0] - stains[1]
    sum_vec = sum_vec / (sum_vec @ sum_vec)
    diff_vec = diff_vec / (diff_vec @ diff_vec)
    return np.array([sum_vec + diff_vec, sum_vec - diff_vec])
