"""A transformer bag model based on TransMIL (Shao et al. 2021).

As in the paper, tiles attend to each other through a few landmarks, which keeps the cost linear.
Here the landmarks are learned (Lee et al. 2019): each attends to all tiles in the bag, and each
tile then attends to the landmark outputs. The same formula applies to bags of any size, and the
landmarks' softmax-weighted means merge exactly across the parts of a bag. A class token then
attends to all tiles, one branch per head. The paper's convolutional position encoding is omitted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from histomill.models.bags import Bags, TileTerms, Weights, init_layer_weights

Pullback = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TransMil:
    """An embedding, pre-norm landmark attention with a residual, and class-token attention."""

    n_branches: int = 2
    n_landmarks: int = 8

    def initial_weights(
        self, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> Weights:
        return {
            "embed_w": init_layer_weights(rng, hidden_dim, input_dim),
            "embed_b": np.zeros(hidden_dim),
            "landmark_w": init_layer_weights(rng, self.n_landmarks, hidden_dim),
            "query_w": 0.3 * init_layer_weights(rng, hidden_dim, hidden_dim),
            "mix_w": np.zeros((hidden_dim, hidden_dim)),
            "token_w": np.zeros((self.n_branches, hidden_dim)),
            "head_w": np.zeros((self.n_branches, hidden_dim)),
            "head_b": np.zeros(self.n_branches),
        }

    def landmark_terms(
        self, weights: Weights, bags: Bags
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the attention logits' log-sum-exp and the weighted mean per part and landmark."""
        normed, _ = _layer_norm(_embed_tiles(weights, bags))
        logits = normed @ weights["landmark_w"].T
        means = _BagProducts(bags).summed(_softmax_over_tiles(logits, bags)[0], normed)
        return bags.pool(logits, logits)[0], means

    def forward(self, weights: Weights, bags: Bags) -> TileTerms:
        embedded = _embed_tiles(weights, bags)
        normed, input_norm_pullback = _layer_norm(embedded)
        context, attention_pullback = _attend(weights, normed, bags)
        # Scale by the hidden dimension so that one learning rate works across model widths.
        scale = embedded.shape[1] ** -0.5
        mix_w = scale**2 * weights["mix_w"]
        tokens, output_norm_pullback = _layer_norm(embedded + context @ mix_w.T)
        token_w = scale * weights["token_w"]
        head_w = scale * weights["head_w"]

        def backward(
            d_logits: np.ndarray, d_values: np.ndarray
        ) -> tuple[Weights, float]:
            d_residual = output_norm_pullback(d_logits @ token_w + d_values @ head_w)
            d_normed, gradient = attention_pullback(d_residual @ mix_w)
            d_embedded = input_norm_pullback(d_normed)
            d_embedded += d_residual
            d_embedded *= embedded > 0
            gradient |= {
                "embed_w": d_embedded.T @ bags.vectors,
                "embed_b": d_embedded.sum(axis=0),
                "mix_w": scale**2 * (d_residual.T @ context),
                "token_w": scale * (d_logits.T @ tokens),
                "head_w": scale * (d_values.T @ tokens),
                "head_b": d_values.sum(axis=0),
            }
            return gradient, 0.0

        return TileTerms(
            tokens @ token_w.T, tokens @ head_w.T + weights["head_b"], backward
        )


class _BagProducts:
    """Per-bag matrix products. All other operations are vectorised over the tiles of all bags."""

    def __init__(self, bags: Bags):
        self._rows = [
            slice(*bounds) for bounds in pairwise([0, *bags.sizes.cumsum().tolist()])
        ]

    def summed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute ``left.T @ right`` over the tiles of each bag."""
        sums = np.empty((len(self._rows), left.shape[1], right.shape[1]))
        for rows, bag_sum in zip(self._rows, sums):
            left[rows].T.dot(right[rows], bag_sum)
        return sums

    def applied(self, tiles: np.ndarray, matrices: np.ndarray) -> np.ndarray:
        """Multiply each tile's row by its bag's matrix."""
        products = np.empty((len(tiles), matrices.shape[2]))
        for rows, matrix in zip(self._rows, matrices):
            tiles[rows].dot(matrix, products[rows])
        return products


def _embed_tiles(weights: Weights, bags: Bags) -> np.ndarray:
    embedded = bags.vectors @ weights["embed_w"].T
    embedded += weights["embed_b"]
    return np.maximum(embedded, 0, out=embedded)


def _attend(
    weights: Weights, tiles: np.ndarray, bags: Bags
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, Weights]]]:
    """Return each tile's context vector and a pullback that is only valid for complete bags."""
    scale = tiles.shape[1] ** -0.5
    bag_products = _BagProducts(bags)
    landmark_attn, landmark_attn_pullback = _softmax_over_tiles(
        tiles @ weights["landmark_w"].T, bags
    )
    landmarks = (
        bag_products.summed(landmark_attn, tiles)
        if bags.landmarks is None
        else bags.landmarks
    )
    # Apply the query projection to a bag's few landmarks instead of its many tiles.
    query_w = scale * weights["query_w"]
    keys = landmarks @ query_w
    tile_attn, tile_attn_pullback = _softmax_over_landmarks(
        bag_products.applied(tiles, keys.mT)
    )

    def pullback(d_context: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_scores = tile_attn_pullback(bag_products.applied(d_context, landmarks.mT))
        d_keys = bag_products.summed(d_scores, tiles)
        d_landmarks = bag_products.summed(tile_attn, d_context) + d_keys @ query_w.T
        d_logits = landmark_attn_pullback(bag_products.applied(tiles, d_landmarks.mT))
        d_tiles = bag_products.applied(
            np.hstack([landmark_attn, d_scores]), np.hstack([d_landmarks, keys])
        )
        d_tiles += d_logits @ weights["landmark_w"]
        d_query_w = landmarks.reshape(-1, len(query_w)).T @ d_keys.reshape(
            -1, len(query_w)
        )
        return d_tiles, {"landmark_w": d_logits.T @ tiles, "query_w": scale * d_query_w}

    return bag_products.applied(tile_attn, landmarks), pullback


def _softmax_over_tiles(logits: np.ndarray, bags: Bags) -> tuple[np.ndarray, Pullback]:
    starts = bags.starts
    max_logits = bags.per_tile(np.maximum.reduceat(logits, starts))
    return _softmax(
        logits - max_logits,
        lambda values: bags.per_tile(np.add.reduceat(values, starts)),
    )


def _softmax_over_landmarks(logits: np.ndarray) -> tuple[np.ndarray, Pullback]:
    # NumPy is slow to reduce along a short last axis, so use a transposed copy and a matmul.
    max_logits = logits.T.copy().max(axis=0)
    ones = np.ones((logits.shape[1],) * 2)
    return _softmax(logits - max_logits[:, None], lambda values: values @ ones)


def _softmax(
    shifted_logits: np.ndarray, group_sum: Pullback
) -> tuple[np.ndarray, Pullback]:
    """Apply softmax to max-shifted logits. `group_sum` maps each value to the sum of its group."""
    probs = np.exp(shifted_logits)
    probs /= group_sum(probs)
    return probs, lambda d_probs: probs * (d_probs - group_sum(d_probs * probs))


def _layer_norm(rows: np.ndarray) -> tuple[np.ndarray, Pullback]:
    """Standardise each row. Gain and bias are left to the subsequent linear layers."""
    mean_weights = np.full((rows.shape[1], 1), 1 / rows.shape[1])
    normed = rows - rows @ mean_weights
    inv_std = 1 / np.sqrt((normed * normed) @ mean_weights + 1e-5)
    normed *= inv_std

    def pullback(d_normed: np.ndarray) -> np.ndarray:
        d_rows = d_normed - d_normed @ mean_weights
        d_rows -= normed * ((d_normed * normed) @ mean_weights)
        d_rows *= inv_std
        return d_rows

    return normed, pullback
