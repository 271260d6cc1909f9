import numpy as np
import pytest

from histomill.functions.numerics import sigmoid
from histomill.models import clam
from histomill.models.bags import Bags


@pytest.mark.parametrize("n_branches", [1, 2])
def test_cluster_loss_uses_only_top_and_bottom_k_instances(monkeypatch, n_branches):
    rng = np.random.default_rng(0)
    network = clam.Clam(n_branches)
    shapes = []
    weights = {
        k: rng.normal(size=v.shape)
        for k, v in network.initial_weights(3, 4, rng).items()
    }
    sizes = np.array([1, 5, 300, 16])
    bags = Bags(rng.normal(size=(322, 3)), sizes, np.array([0, 1, 1, 0]), rng.random(4))
    logits, values, backward = network.forward(weights, bags)
    monkeypatch.setattr(clam, "sigmoid", lambda x: shapes.append(x.shape) or sigmoid(x))
    _, loss = backward(np.zeros_like(logits), np.zeros_like(values))

    embeddings = np.maximum(bags.vectors @ weights["embed_w"].T + weights["embed_b"], 0)
    expected = 0
    for start, size, label, bag_weight in list(
        zip(bags.starts, sizes, bags.labels, bags.shares)
    )[1:]:
        bag_logits = logits[start : start + size, min(label, n_branches - 1)]
        ranked = embeddings[start + np.argsort(-bag_logits, kind="stable")]
        top_k = min(8, size // 2)
        instance_logits = (
            ranked @ weights["cluster_w"][label] + weights["cluster_b"][label]
        )
        neg_margins = np.append(-instance_logits[:top_k], instance_logits[-top_k:])
        expected += (
            clam.CLUSTER_LOSS_WEIGHT * bag_weight * np.logaddexp(0, neg_margins).mean()
        )
    assert loss == pytest.approx(expected, rel=1e-12)
    assert shapes == [(4 + 16 + 16,)]
