"""Colour transfer in the decorrelated l-alpha-beta space (Reinhard et al. 2001)."""

import numpy as np

from histomill.functions.palettes import Palette

FIT_SCHEMA = "mapping array<double>"

# Matrices from the paper: RGB to LMS cone responses, and log LMS to l-alpha-beta.
RGB_TO_LMS = np.array(
    [[0.3811, 0.5783, 0.0402], [0.1967, 0.7244, 0.0782], [0.0241, 0.1288, 0.8444]]
)
LMS_TO_LAB = np.array([[1, 1, 1], [1, 1, -2], [1, -1, 0]]) / np.sqrt([[3], [6], [2]])

# Every slide is normalised to these l-alpha-beta means and standard deviations.
TARGET_MEANS = np.array([3.84, -0.04, 0.015])
TARGET_STDS = np.array([0.23, 0.045, 0.014])

MIN_STD = 1e-5

EMPTY_MOMENTS = np.empty(0)

_LMS_TO_RGB = np.linalg.inv(RGB_TO_LMS)


def moments(palette: Palette) -> np.ndarray:
    """Return the pixel count, l-alpha-beta means and variances, concatenated in that order."""
    lab = LMS_TO_LAB @ np.log10(RGB_TO_LMS @ (palette.planes + 1.0))
    n_pixels = palette.counts.sum()
    weights = palette.counts / n_pixels
    means = lab @ weights
    return np.concatenate([[n_pixels], means, (lab - means[:, None]) ** 2 @ weights])


def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the `moments` of two sets of pixels (parallel variance, Chan et al. 1979)."""
    if not left.size or not right.size:
        return left if left.size else right
    right_weight = right[0] / (left[0] + right[0])
    deltas = right - left
    merged = left + right_weight * deltas
    merged[0] = left[0] + right[0]
    merged[4:] += right_weight * (1 - right_weight) * deltas[1:4] ** 2
    return merged


def fit(slide_moments: np.ndarray) -> tuple[list[float]]:
    """Fit the log-LMS mixing and LMS-to-RGB matrices that map a slide to the target statistics.

    A channel with near-zero variance is only shifted, since scaling it would amplify noise.
    """
    means = slide_moments[1:4]
    stds = np.sqrt(slide_moments[4:])
    scales = TARGET_STDS / np.where(stds < MIN_STD, TARGET_STDS, stds)
    # LMS_TO_LAB is orthonormal, so its transpose is its inverse.
    mixing = (LMS_TO_LAB.T * scales) @ LMS_TO_LAB
    gains = 10 ** ((TARGET_MEANS - scales * means) @ LMS_TO_LAB)
    return (np.ravel([mixing, _LMS_TO_RGB * gains]).tolist(),)


def recolour(planes: np.ndarray, mapping: np.ndarray) -> np.ndarray:
    """Apply a slide's fitted mapping to ``(3, n)`` RGB bytes and return the unrounded values."""
    mixing, to_rgb = mapping.reshape(2, 3, 3)
    return to_rgb @ np.exp(mixing @ np.log(RGB_TO_LMS @ (planes + 1.0))) - 1
