"""Attention-based multiple-instance learning (Ilse et al. 2018)."""

import numpy as np

from histomill.functions.numerics import project
from histomill.models.bags import Bags, TileTerms, Weights, init_layer_weights


class AttentionMil:
    """A linear two-class head on the attention-weighted mean of a bag's feature vectors.

    The attention logit of a vector h is ``attn_w . tanh(attn_v h + attn_b)``. The head is linear,
    so it can be applied to each tile before pooling; a tile's value is its instance-level log-odds.
    """

    n_branches = 1
    n_landmarks = 0
    weight_names = ("attn_v", "attn_b", "attn_w", "head_w", "head_b")

    def initial_weights(
        self, width: int, hidden: int, rng: np.random.Generator
    ) -> Weights:
        return {
            "attn_v": init_layer_weights(rng, hidden, width),
            "attn_b": np.zeros(hidden),
            "attn_w": np.zeros(hidden),
            "head_w": np.zeros((2, width)),
            "head_b": np.zeros(2),
        }

    def forward(self, weights: Weights, bags: Bags) -> TileTerms:
        hidden = bags.vectors @ weights["attn_v"].T
        hidden += weights["attn_b"]
        np.tanh(hidden, out=hidden)
        head, bias = get_log_odds_head(weights)

        def backward(
            d_logits: np.ndarray, d_values: np.ndarray
        ) -> tuple[Weights, float]:
            d_tanh = hidden * hidden
            d_tanh -= 1
            d_tanh *= -d_logits
            d_head = d_values[:, 0] @ bags.vectors
            d_bias = d_values.sum()
            gradient = {
                "attn_v": weights["attn_w"][:, None] * (d_tanh.T @ bags.vectors),
                "attn_b": weights["attn_w"] * d_tanh.sum(axis=0),
                "attn_w": d_logits[:, 0] @ hidden,
                "head_w": np.array([-d_head, d_head]),
                "head_b": np.array([-d_bias, d_bias]),
            }
            return gradient, 0.0

        logits = hidden @ weights["attn_w"][:, None]
        return TileTerms(logits, bags.vectors @ head.T + bias, backward)

    @staticmethod
    def score_tiles(
        weights: Weights, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return attention logits and values, bit-identical for equal vectors to preserve ties."""
        hidden = np.tanh(project(vectors, weights["attn_v"]) + weights["attn_b"])
        head, bias = get_log_odds_head(weights)
        logits = np.einsum("ij,j->i", hidden, weights["attn_w"])
        return logits, np.einsum("ij,j->i", vectors, head[0]) + bias


def get_log_odds_head(weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the two-class head to a single weight row and bias for the log-odds of class 1."""
    return np.diff(weights["head_w"], axis=0), np.diff(weights["head_b"])
