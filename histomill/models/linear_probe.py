"""Initialise a model's head from a linear probe before training (Kumar et al. 2022).

An optimiser step changes each weight by at most about the learning rate, so at a low rate a
zero-initialised head needs thousands of steps to make confident predictions. A bag's log-odds are
linear in the head, so a linear discriminant can set it from just the class means and variances.
"""

from typing import NamedTuple

import numpy as np

from histomill.models.bags import BagModel, Bags, Weights

# Cap on the initial absolute log-odds at each class mean, however separable the cohort appears.
MAX_LOG_ODDS = 4.0


class ClassSpread(NamedTuple):
    """Summary statistics of bag features, with both classes weighted equally."""

    sizes: np.ndarray
    middle: np.ndarray
    gap: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, power_sums: np.ndarray) -> "ClassSpread":
        """Build from counts, sums and sums of squares, shaped (class, power, feature)."""
        means, mean_squares = (
            power_sums[:, power] / np.maximum(power_sums[:, 0], 1) for power in (1, 2)
        )
        variance = np.maximum(mean_squares - means**2, 0).mean(axis=0)
        return cls(
            power_sums[:, 0, 0], means.mean(axis=0), means[1] - means[0], variance
        )

    def direction(self) -> np.ndarray:
        """Return the variance-scaled direction from class 0 to 1, ignoring constant features."""
        total_variance = self.variance + self.gap**2 / 4
        is_valid = (total_variance > 1e-12 * self.middle**2) & self.sizes.all()
        return np.divide(
            self.gap, total_variance, out=np.zeros_like(total_variance), where=is_valid
        )

    def honest_gap(self) -> float:
        """Estimate the out-of-sample class separation along `direction`, correcting for the bias
        introduced by fitting the direction to noisy class means."""
        sampling_variance = self.variance * (1 / np.maximum(self.sizes - 1, 1)).sum()
        weights = self.direction() / np.where(self.gap == 0, 1, self.gap)
        return max(float(weights @ (self.gap**2 - sampling_variance)), 0.0)


def compute_head_inputs(model: BagModel, bags: Bags) -> np.ndarray:
    """Return the gradient of the log-odds with respect to the head weights, one row per bag."""
    single_bags = (bags.part(index, index + 1) for index in range(len(bags.sizes)))
    return np.array(
        [
            _compute_log_odds_gradients(model, bag)["head_w"].ravel()
            for bag in single_bags
        ]
    )


def fit_probe_weights(
    model: BagModel, input_stats: ClassSpread, projected_variance: float
) -> Weights:
    """Return an untrained model's weights with the head set to a linear discriminant.

    The discriminant is fitted to the features from `compute_head_inputs`. These are correlated,
    so it is scaled using the variance measured along its direction.
    """
    if not (separation := input_stats.honest_gap()):
        return model.weights
    head = (
        input_stats.direction()
        * separation
        / (projected_variance + separation**2 / (2 * MAX_LOG_ODDS))
    )
    zero_vector = np.zeros((1, model.extractor.num_features))
    ones = np.ones(1, int)
    d_bias = _compute_log_odds_gradients(model, Bags(zero_vector, ones, ones, ones))[
        "head_b"
    ]
    return model.weights | {
        "head_w": head.reshape(model.weights["head_w"].shape),
        "head_b": -(head @ input_stats.middle) * d_bias / np.square(d_bias).sum(),
    }


def _compute_log_odds_gradients(model: BagModel, bag: Bags) -> Weights:
    logits, values, backward = model.network.forward(model.weights, bag)
    attention = np.exp(logits - bag.pool(logits, values)[0])
    return backward(np.zeros_like(logits), attention)[0]
