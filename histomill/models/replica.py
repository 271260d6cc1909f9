"""Local SGD with model averaging (McDonald et al. 2010; Stich 2019).

Every replica starts an epoch from the same weights and optimiser state, and runs mini-batch
updates on its own patients. The next epoch starts from the average of the replicas' final states.
"""

from typing import NamedTuple

import numpy as np

from histomill.models.bags import (
    BagModel,
    Bags,
    flatten_weights,
    compute_loss_and_gradient,
    unflatten_weights,
)
from histomill.models.optimiser import AdamW, TrainingSettings

# Passing all weights to the optimiser as one array makes a small step several times cheaper.
_ALL = "all"


class Epoch(NamedTuple):
    """Training metrics for one model and epoch, recorded where the optimiser steps ran.

    `loss` is the class-weighted mean over patients, each measured just before their update.
    """

    n_patients: int = 0
    n_steps: int = 0
    largest_step: int | None = None
    max_rate: float | None = None
    loss: float = 0.0


class Moments(NamedTuple):
    """AdamW state for flattened weights. `n_steps` can be fractional after averaging."""

    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0
    n_steps: float = 0.0

    def step(
        self,
        settings: TrainingSettings,
        weights: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
    ) -> tuple[np.ndarray, "Moments"]:
        """Apply one AdamW step and return the updated flattened weights and optimiser state."""
        optimiser = AdamW(settings, {_ALL: self[:2]}, self.n_steps)
        new_weights = optimiser.step({_ALL: weights}, {_ALL: gradient}, learning_rate)[
            _ALL
        ]
        return new_weights, Moments(*optimiser.moments[_ALL], optimiser.n_steps)


class Replica:
    """A local copy of a model and its optimiser, trained for one epoch."""

    def __init__(
        self, model: BagModel, moments: Moments, settings: TrainingSettings, epoch: int
    ):
        self._network = model.network
        self._settings = settings
        self._epoch = epoch
        self._flat = flatten_weights(model.weights)
        self._moments = moments
        self._weights = unflatten_weights(model.weights, self._flat)
        self._gradient = 0.0
        self._n_waiting = 0
        self._progress = 0.0
        self._loss = 0.0
        self._step_sizes = []
        self._rates = []

    def learn(self, bags: Bags, progress: np.ndarray) -> None:
        """Accumulate gradients over the bags and step the optimiser after each full mini-batch.

        `progress` is the fraction of the epoch completed after each bag and sets the learning
        rate. Only gradients are buffered between calls, so a mini-batch need not fit in memory.
        """
        start = 0
        batch_size = self._settings.patients_per_step
        while start < len(bags.sizes):
            end = min(start + batch_size - self._n_waiting, len(bags.sizes))
            loss, gradient = compute_loss_and_gradient(
                self._network, self._weights, bags.part(start, end)
            )
            self._loss += loss
            self._gradient += flatten_weights(
                {name: gradient[name] for name in self._weights}
            )
            self._n_waiting += end - start
            if self._n_waiting == batch_size:
                self._step()
                self._progress = float(progress[end - 1])
            start = end

    def finish(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Flush any partial mini-batch. Return the partial sums and maxima to aggregate across
        replicas for `average_replicas`, or None if this replica processed no bags."""
        if self._n_waiting:
            self._step()
        if not (n_patients := sum(self._step_sizes)):
            return None
        state = (
            [self._moments.n_steps],
            self._flat,
            self._moments.mean,
            self._moments.square,
        )
        totals = n_patients, len(self._step_sizes), self._loss
        sums = np.append(totals, n_patients * np.concatenate(state))
        return sums, np.array([max(self._step_sizes), max(self._rates)], float)

    def _step(self) -> None:
        learning_rate = self._settings.rate_at(
            (self._epoch + self._progress) / self._settings.epochs
        )
        gradient = self._gradient / self._n_waiting
        new_weights, self._moments = self._moments.step(
            self._settings, self._flat, gradient, learning_rate
        )
        self._flat[:] = new_weights
        self._step_sizes.append(self._n_waiting)
        self._rates.append(learning_rate)
        self._gradient, self._n_waiting = 0.0, 0


def average_replicas(
    sums: np.ndarray, maxima: np.ndarray
) -> tuple[np.ndarray, Moments, Epoch]:
    """Return the mean weights and moments, weighted by patient count, and the epoch metrics."""
    n_patients, n_steps, loss, optimiser_steps = sums[:4].tolist()
    weights, first_moment, second_moment = np.split(sums[4:] / n_patients, 3)
    max_batch_size, max_rate = maxima.tolist()
    metrics = Epoch(
        int(n_patients), int(n_steps), int(max_batch_size), max_rate, loss / n_patients
    )
    return (
        weights,
        Moments(first_moment, second_moment, optimiser_steps / n_patients),
        metrics,
    )
