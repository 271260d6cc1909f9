"""Training settings and AdamW (Loshchilov and Hutter 2019) with a one-cycle schedule (Smith 2018)."""

import math
from dataclasses import dataclass, field

import numpy as np

from histomill.defaults import ARCHITECTURE, BAG_SIZE, SEED
from histomill.models.attention import AttentionMil
from histomill.models.bags import BagModel, BagNetwork, Weights
from histomill.models.clam import Clam
from histomill.models.extractors import Extractor
from histomill.models.transmil import TransMil

ARCHITECTURES: dict[str, BagNetwork] = {
    "attention_mil": AttentionMil(),
    "clam_sb": Clam(n_branches=1),
    "clam_mb": Clam(n_branches=2),
    "transmil": TransMil(),
}

MOMENT_DECAYS = (0.9, 0.99)
EPSILON = 1e-5
WARM_UP_FRACTION = 0.25
WARM_UP_FACTOR = 25


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Values are used as given, regardless of cohort size.

    If `patients_per_step` is set, each model replica trains in mini-batches of that size on its own
    shard of about `patients_per_task` patients, and the replicas are averaged after every epoch.
    Larger shards make more progress per epoch; smaller ones allow more parallelism. The number of
    replicas per Spark task does not affect the model. If it is unset, each step runs one Spark job
    to compute the exact gradient over all patients, or over one of `steps_per_epoch` random batches.

    Averaging many replicas gives an update only as large as a single replica's. `merge_momentum`
    compensates by adding that fraction of each epoch's update to the next (Chen and Huo 2016).

    `bag_size` is the maximum number of tiles per bag in a step; None trains on complete bags.
    `hidden` defaults to half the feature dimension, clamped to [16, 256]. With `warm_start`, a new
    model's head is initialised from a linear probe of its training bags before the first step.
    """

    architecture: str = ARCHITECTURE
    epochs: int = 20
    peak_rate: float = 1e-4
    weight_decay: float = 1e-5
    bag_size: int | None = BAG_SIZE
    steps_per_epoch: int = 1
    patients_per_step: int | None = None
    patients_per_task: int = 256
    merge_momentum: float = 0.0
    hidden: int | None = None
    warm_start: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.architecture not in ARCHITECTURES:
            raise ValueError(
                f"Unknown model {self.architecture!r}; use one of {[*ARCHITECTURES]}"
            )
        if self.epochs < 1 or self.steps_per_epoch < 1:
            raise ValueError("Training needs at least one epoch of at least one step")
        if self.patients_per_step is not None:
            if min(self.patients_per_step, self.patients_per_task) < 1:
                raise ValueError("A step and a task need at least one patient")
            if self.steps_per_epoch > 1 or not self.bag_size:
                raise ValueError(
                    "Mini-batches need a bag size, and set their own steps per epoch"
                )
        if not 0 <= self.merge_momentum < 1 or (
            self.merge_momentum and not self.patients_per_step
        ):
            raise ValueError(
                "A merge momentum needs mini-batches, and must be from 0 to below 1"
            )
        if ARCHITECTURES[self.architecture].n_landmarks and not self.bag_size:
            raise ValueError(
                f"{self.architecture} trains on samples of bags; give a bag size"
            )

    def fresh_model(self, name: str, extractor: Extractor) -> BagModel:
        """Create an untrained model. Initialisation is deterministic for a given seed."""
        network = ARCHITECTURES[self.architecture]
        width = extractor.num_features
        hidden = self.hidden or min(max(width // 16 * 8, 16), 256)
        weights = network.initial_weights(
            width, hidden, np.random.default_rng(self.seed)
        )
        return BagModel(name, extractor, network, weights)

    def rate(self, step: int) -> float:
        """Return the learning rate for a zero-based step of exact-gradient training."""
        return self.rate_at(step / (self.epochs * self.steps_per_epoch))

    def rate_at(self, progress: float) -> float:
        """Return the learning rate at `progress` in [0, 1]: cosine warm-up, then cosine decay to 0."""
        if progress < WARM_UP_FRACTION:
            return _cosine_anneal(
                self.peak_rate / WARM_UP_FACTOR,
                self.peak_rate,
                progress / WARM_UP_FRACTION,
            )
        return _cosine_anneal(
            self.peak_rate, 0.0, (progress - WARM_UP_FRACTION) / (1 - WARM_UP_FRACTION)
        )


# The default learning rate assumes a batch size of one patient.
DEFAULT_TRAINING = TrainingSettings(patients_per_step=1, warm_start=True)


@dataclass
class AdamW:
    """The optimiser state of one model."""

    settings: TrainingSettings
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    n_steps: float = 0

    def step(
        self, weights: Weights, gradient: Weights, learning_rate: float | None = None
    ) -> Weights:
        """Take one step and return the updated weights, using the scheduled rate by default."""
        learning_rate = (
            self.settings.rate(self.n_steps) if learning_rate is None else learning_rate
        )
        self.n_steps += 1
        decay_factor = 1 - learning_rate * self.settings.weight_decay
        return {
            name: values * decay_factor
            - learning_rate * self._direction(name, gradient[name])
            for name, values in weights.items()
        }

    def _direction(self, name: str, gradient: np.ndarray) -> np.ndarray:
        beta1, beta2 = MOMENT_DECAYS
        first_moment, second_moment = self.moments.get(name, (0.0, 0.0))
        first_moment = beta1 * first_moment + (1 - beta1) * gradient
        second_moment = beta2 * second_moment + (1 - beta2) * gradient**2
        self.moments[name] = first_moment, second_moment
        rms = np.sqrt(second_moment / (1 - beta2**self.n_steps))
        return first_moment / (1 - beta1**self.n_steps) / (rms + EPSILON)


def _cosine_anneal(start: float, end: float, progress: float) -> float:
    return start + (end - start) * (1 - math.cos(math.pi * progress)) / 2
