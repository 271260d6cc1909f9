"""The common interface for bag models, which lets Spark distribute a bag across tasks.

A model outputs a *logit* and a *value* per tile and attention branch. A bag's log-odds are the
mean of its values weighted by the softmax of its logits, summed over branches. This supports
partial aggregation: a partial bag is exactly equivalent to a single tile whose logit is the
log-sum-exp of its logits and whose value is the weighted mean of its values.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from histomill.functions.numerics import sigmoid
from histomill.models.extractors import Extractor

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """A batch of complete or partial bags, stored contiguously.

    `shares` holds each bag's weight in the training loss. For partial bags, `landmarks` holds the
    network's landmark outputs over the complete bag, shaped ``(parts, landmarks, hidden)``.
    """

    vectors: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray | None = None
    shares: np.ndarray | None = None
    landmarks: np.ndarray | None = None

    @property
    def starts(self) -> np.ndarray:
        """The starting row offset of each bag."""
        return self.sizes.cumsum() - self.sizes

    def part(self, start: int, end: int) -> "Bags":
        """Return the zero-copy slice ``start:end`` of a batch of labelled bags."""
        row_offset = self.sizes[:start].sum()
        sizes = self.sizes[start:end]
        vectors = self.vectors[row_offset : row_offset + sizes.sum()]
        return Bags(vectors, sizes, self.labels[start:end], self.shares[start:end])

    def per_tile(self, bag_values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value once per tile."""
        return bag_values.repeat(self.sizes, axis=0)

    def pool(
        self, logits: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-sum-exp of logits and softmax-weighted mean value per bag and branch."""
        starts = self.starts
        max_logits = np.maximum.reduceat(logits, starts)
        weights = np.exp(logits - self.per_tile(max_logits))
        weight_sums = np.add.reduceat(weights, starts)
        return (
            max_logits + np.log(weight_sums),
            np.add.reduceat(weights * values, starts) / weight_sums,
        )


class TileTerms(NamedTuple):
    """Logits and values, shaped ``(tiles, branches)``, with their backward pass.

    `backward` takes the loss gradients with respect to both. It returns the gradient of every
    weight and the network's auxiliary loss.
    """

    logits: np.ndarray
    values: np.ndarray
    backward: Callable[[np.ndarray, np.ndarray], tuple[Weights, float]]


class BagNetwork(Protocol):
    """An architecture for classifying bags.

    In networks with landmarks, a tile's outputs depend on its complete bag. These networks also
    implement ``landmark_terms``, whose results for partial bags are merged into `Bags.landmarks`.
    """

    n_branches: int
    n_landmarks: int

    def initial_weights(
        self, width: int, hidden: int, rng: np.random.Generator
    ) -> Weights:
        """Initialise weights for feature vectors of dimension `width`."""

    def forward(self, weights: Weights, bags: Bags) -> TileTerms:
        """Run the forward pass on every tile in the batch."""


@dataclass(frozen=True)
class BagModel:
    """A network, its weights, and the extractor that produces its input features."""

    name: str
    extractor: Extractor
    network: BagNetwork
    weights: Weights


def compute_loss_and_gradient(
    network: BagNetwork,
    weights: Weights,
    bags: Bags,
    full_bag_stats: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[float, Weights]:
    """Compute the batch's contribution to the weighted cross-entropy loss and its gradient.

    For partial bags, `full_bag_stats` holds the pooled logits and values of the complete bags,
    with NaN in rows that are already complete. The partial results then sum to the exact total.
    """
    logits, values, backward = network.forward(weights, bags)
    log_sum_exp, means = bags.pool(logits, values)
    fractions = 1.0
    if full_bag_stats is not None:
        is_complete = np.isnan(full_bag_stats[0])
        fractions = np.where(is_complete, 1.0, np.exp(log_sum_exp - full_bag_stats[0]))[
            :, 0
        ]
        log_sum_exp = np.where(is_complete, log_sum_exp, full_bag_stats[0])
        means = np.where(is_complete, means, full_bag_stats[1])

    log_odds = means.sum(axis=1)
    losses = np.logaddexp(0, np.where(bags.labels == 1, -log_odds, log_odds))
    errors = bags.shares * (sigmoid(log_odds) - bags.labels)
    d_values = (
        np.exp(logits - bags.per_tile(log_sum_exp)) * bags.per_tile(errors)[:, None]
    )
    gradient, aux_loss = backward(d_values * (values - bags.per_tile(means)), d_values)
    return float(bags.shares @ (fractions * losses)) + aux_loss, gradient


def flatten_weights(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a new 1-D array."""
    return np.concatenate([values.ravel() for values in weights.values()])


def unflatten_weights(weights: Weights, flat: np.ndarray) -> Weights:
    """Invert `flatten_weights`, returning views of `flat` shaped like `weights`."""
    segments = np.split(
        flat, np.cumsum([values.size for values in weights.values()])[:-1]
    )
    return {
        name: segment.reshape(weights[name].shape)
        for name, segment in zip(weights, segments)
    }


def init_layer_weights(rng: np.random.Generator, n_out: int, n_in: int) -> np.ndarray:
    """Sample LeCun normal weights, which roughly preserve the variance of the input."""
    return rng.normal(0, n_in**-0.5, (n_out, n_in))
