"""Robust, smooth regression of compression ratio on text length, with a standard deviation.

The log ratio is modelled as a Gaussian process (Rasmussen and Williams 2006) with typical prose as
the prior mean. The same model works for any corpus size: with many texts the data dominates the
prior, and where data is sparse, posterior uncertainty widens the prediction interval.
"""

from typing import NamedTuple

import numpy as np

# Below this length, the ratio is dominated by the overhead of the compression frame and its tables.
MIN_BYTES = 128
BINS_PER_DOUBLING = 8

# Typical compression ratio of prose, keyed by length in bytes.
PRIOR_RATIOS = {
    128: 0.82,
    256: 0.68,
    1024: 0.52,
    4096: 0.43,
    1 << 16: 0.34,
    1 << 20: 0.28,
}

# Prior standard deviations of a corpus's global offset and local variation from those ratios, and
# the length scale of the local variation in doublings of text length.
LEVEL_SPREAD = 0.25
SHAPE_SPREAD = 0.08
SHAPE_DOUBLINGS = 3.0

# Prior relative standard deviation around the curve for long texts; short texts vary more. This
# prior counts as `PRIOR_WEIGHT` units of sample weight.
USUAL_SPREAD, PRIOR_WEIGHT = 0.02, 4.0

# Prevents the prediction interval from collapsing on very uniform corpora.
MIN_SPREAD = 0.01

# The factor converting median absolute deviation (MAD) to a normal standard deviation, and the
# outlier cutoff of Tukey's biweight in standard deviations.
_SPREAD_PER_DEVIATION = 1.4826
_OUTLIER_SPREADS = 4.685
_SPREAD_DOUBLINGS, _ITERATIONS = 1.0, 12

# Bin centres as log2 of the length, up to Spark's 2 GB string limit.
_LOG_BIN_CENTRES = (
    np.arange(np.log2(MIN_BYTES), 31, 1 / BINS_PER_DOUBLING) + 0.5 / BINS_PER_DOUBLING
)
BIN_LENGTHS = 2**_LOG_BIN_CENTRES

LENGTH_BIN_EXPR = f"int(floor(log2(n_bytes / {MIN_BYTES}) * {BINS_PER_DOUBLING}))"


class Curve(NamedTuple):
    """The expected log compression ratio and its standard deviation at each of `BIN_LENGTHS`."""

    centres: np.ndarray
    spreads: np.ndarray


def fit_curve(bins: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> Curve:
    """Fit a curve to the cells of a non-empty histogram by iteratively reweighted least squares.

    The fit is initialised to the prior mean shifted by the median residual, so low-quality texts
    are treated as outliers from the first iteration, even at lengths where they are the majority.
    """
    prior_mean = np.interp(
        _LOG_BIN_CENTRES, np.log2([*PRIOR_RATIOS]), np.log([*PRIOR_RATIOS.values()])
    )
    prior_cov = LEVEL_SPREAD**2 + SHAPE_SPREAD**2 * _gaussian_kernel(SHAPE_DOUBLINGS)
    residuals = np.log(ratios) - prior_mean[bins]
    prior_noise_std = noise_std = predictive_std = np.sqrt(
        USUAL_SPREAD**2 + 1 / BIN_LENGTHS
    )
    fitted = np.full(len(prior_mean), _weighted_medians(residuals, weights[None])[0])
    for _ in range(_ITERATIONS):
        scaled_errors = (residuals - fitted[bins]) / (
            _OUTLIER_SPREADS * predictive_std[bins]
        )
        robust_weights = (
            weights * np.maximum(1 - scaled_errors**2, 0) ** 2 / noise_std[bins] ** 2
        )
        precisions = np.bincount(bins, robust_weights, len(prior_mean))
        posterior_cov = np.linalg.solve(
            np.eye(len(prior_mean)) + prior_cov * precisions, prior_cov
        )
        fitted = posterior_cov @ np.bincount(
            bins, robust_weights * residuals, len(prior_mean)
        )
        deviations = np.abs(residuals - fitted[bins]) / prior_noise_std[bins]
        noise_std = np.maximum(
            prior_noise_std * _estimate_robust_scales(bins, deviations, weights),
            MIN_SPREAD,
        )
        predictive_std = np.sqrt(noise_std**2 + posterior_cov.diagonal())
    return Curve(prior_mean + fitted, predictive_std)


def _estimate_robust_scales(
    bins: np.ndarray, deviations: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate a local MAD-based scale for each bin, shrunk towards 1."""
    local_weights = (
        _gaussian_kernel(_SPREAD_DOUBLINGS)[::BINS_PER_DOUBLING, bins] * weights
    )
    weight_sums = local_weights.sum(axis=1)
    scales = _SPREAD_PER_DEVIATION * _weighted_medians(deviations, local_weights)
    shrunk_scales = np.sqrt(
        (PRIOR_WEIGHT + weight_sums * scales**2) / (PRIOR_WEIGHT + weight_sums)
    )
    return np.interp(
        _LOG_BIN_CENTRES, _LOG_BIN_CENTRES[::BINS_PER_DOUBLING], shrunk_scales
    )


def _weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted median of `values` for each row of `weights`."""
    order = values.argsort()
    cum_weights = weights[:, order].cumsum(axis=1)
    return values[order][(cum_weights >= cum_weights[:, -1:] / 2).argmax(axis=1)]


def _gaussian_kernel(length_scale: float) -> np.ndarray:
    return np.exp(
        -0.5 * ((_LOG_BIN_CENTRES[:, None] - _LOG_BIN_CENTRES) / length_scale) ** 2
    )
