"""Clustering-constrained attention multiple-instance learning (Lu et al. 2021)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from histomill.functions.numerics import sigmoid
from histomill.models.bags import Bags, TileTerms, Weights, init_layer_weights

# From the paper: k for the top-k and bottom-k attended tiles, and the 7:3 bag-to-clustering loss ratio.
CLUSTER_TILES = 8
CLUSTER_LOSS_WEIGHT = 0.3 / 0.7


class _AttentionExtremes(NamedTuple):
    """Row indices of the most and least attended tiles, with their bag labels and loss weights."""

    tiles: np.ndarray
    is_top: np.ndarray
    labels: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class Clam:
    """Gated attention over learned tile embeddings, with a single branch or one per class.

    During training, a small per-class instance classifier also learns to distinguish a bag's most
    and least attended tiles, which separates class evidence from background.
    """

    n_branches: int
    n_landmarks = 0

    def initial_weights(
        self, width: int, hidden: int, rng: np.random.Generator
    ) -> Weights:
        return {
            "embed_w": init_layer_weights(rng, hidden, width),
            "embed_b": np.zeros(hidden),
            "attn_v": init_layer_weights(rng, hidden, hidden),
            "attn_b": np.zeros(hidden),
            "gate_v": init_layer_weights(rng, hidden, hidden),
            "gate_b": np.zeros(hidden),
            "attn_w": 0.1 * init_layer_weights(rng, self.n_branches, hidden),
            "head_w": np.zeros((self.n_branches, hidden)),
            "head_b": np.zeros(self.n_branches),
            "cluster_w": np.zeros((2, hidden)),
            "cluster_b": np.zeros(2),
        }

    def forward(self, weights: Weights, bags: Bags) -> TileTerms:
        embeddings = _apply_layer(bags.vectors, weights["embed_w"], weights["embed_b"])
        np.maximum(embeddings, 0, out=embeddings)
        content = _apply_layer(embeddings, weights["attn_v"], weights["attn_b"])
        np.tanh(content, out=content)
        gate = sigmoid(_apply_layer(embeddings, weights["gate_v"], weights["gate_b"]))
        gated = content * gate
        logits = gated @ weights["attn_w"].T

        def backward(
            d_logits: np.ndarray, d_values: np.ndarray
        ) -> tuple[Weights, float]:
            d_gated = d_logits.dot(weights["attn_w"])
            d_content = d_gated * (gate - gated * content)
            d_gate = d_gated * gated * (1 - gate)
            extremes = self._attention_ends(bags, logits)
            selected_embeddings = embeddings[extremes.tiles]
            cluster_loss, d_cluster = _cluster_loss(
                weights, extremes, selected_embeddings
            )
            d_embeddings = d_content @ weights["attn_v"]
            d_embeddings += d_gate @ weights["gate_v"]
            d_embeddings += d_values.dot(weights["head_w"])
            d_embeddings[extremes.tiles] += d_cluster @ weights["cluster_w"]
            d_embeddings *= embeddings > 0
            gradient = {
                "embed_w": d_embeddings.T @ bags.vectors,
                "embed_b": d_embeddings.sum(axis=0),
                "attn_v": d_content.T @ embeddings,
                "attn_b": d_content.sum(axis=0),
                "gate_v": d_gate.T @ embeddings,
                "gate_b": d_gate.sum(axis=0),
                "attn_w": d_logits.T @ gated,
                "head_w": d_values.T @ embeddings,
                "head_b": d_values.sum(axis=0),
                "cluster_w": d_cluster.T @ selected_embeddings,
                "cluster_b": d_cluster.sum(axis=0),
            }
            return gradient, cluster_loss

        return TileTerms(
            logits, embeddings @ weights["head_w"].T + weights["head_b"], backward
        )

    def _attention_ends(self, bags: Bags, logits: np.ndarray) -> _AttentionExtremes:
        target_logits = logits[:, 0]
        if self.n_branches > 1:
            target_logits = np.where(
                bags.per_tile(bags.labels), logits[:, 1], target_logits
            )
        all_bag_ids = np.arange(
            len(bags.sizes), dtype=np.min_scalar_type(len(bags.sizes))
        )
        order = np.lexsort((-target_logits, bags.per_tile(all_bag_ids)))

        k_per_bag = np.minimum(CLUSTER_TILES, bags.sizes // 2)
        bag_ids, ranks = np.nonzero(np.arange(CLUSTER_TILES) < k_per_bag[:, None])
        starts = bags.starts[bag_ids]
        positions = np.concatenate(
            [starts + ranks, starts + bags.sizes[bag_ids] - 1 - ranks]
        )
        is_top = np.arange(len(positions)) < len(bag_ids)
        bag_ids = np.concatenate([bag_ids, bag_ids])
        loss_weights = CLUSTER_LOSS_WEIGHT * bags.shares / np.maximum(2 * k_per_bag, 1)
        return _AttentionExtremes(
            order[positions], is_top, bags.labels[bag_ids], loss_weights[bag_ids]
        )


def _cluster_loss(
    weights: Weights, ends: _AttentionExtremes, embeddings: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the clustering loss and its gradient w.r.t. the ``(tiles, classes)`` classifier outputs."""
    target_indices = np.arange(len(embeddings)), ends.labels
    outputs = _apply_layer(embeddings, weights["cluster_w"], weights["cluster_b"])[
        target_indices
    ]
    d_outputs = np.zeros((len(embeddings), 2))
    d_outputs[target_indices] = ends.shares * (sigmoid(outputs) - ends.is_top)
    losses = np.logaddexp(0, np.where(ends.is_top, -outputs, outputs))
    return float(ends.shares @ losses), d_outputs


def _apply_layer(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    outputs = rows @ weights.T
    outputs += bias
    return outputs
