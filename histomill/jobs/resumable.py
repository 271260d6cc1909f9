"""Checkpointed training that resumes from its latest snapshot after an application restart.

    ROOT/_snapshots/DIGEST/EPOCH-ID/STAGE.npz   weights, optimiser state and history of all trials

The digest covers the bags, labels, folds, settings and initial weights. A snapshot is therefore
reused by exactly those runs that would have reached the same state, and resuming only requires
rerunning the same command.
"""

import hashlib
import io
import json
import logging
import time
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from itertools import islice

import numpy as np

from histomill.models.bags import flatten_weights, unflatten_weights
from histomill.models.replica import Epoch, Moments
from histomill.operators.bag_parts import BagParts
from histomill.operators.training import Trial, train_by_epoch
from histomill.sources.files import COMPLETE_MARKER, Folder, ManagedFolder

log = logging.getLogger(__name__)

SNAPSHOTS_FOLDER = "_snapshots"

# Roughly the maximum training time lost if the application is killed, provided epochs are shorter.
SECONDS_PER_SNAPSHOT = 300

# The state of all trials after a given epoch.
TrainingSnapshot = list[Trial]


class ResumableTraining:
    """A resumable training run for a set of trials. `keep_all` retains the state of every epoch."""

    def __init__(
        self,
        root: Folder,
        parts: BagParts,
        trials: Sequence[Trial],
        keep_all: bool = False,
    ):
        self._parts = parts
        self._start = list(trials)
        self._keep_all = keep_all
        self._folder = Folder(root.spark, root / f"{SNAPSHOTS_FOLDER}/{self._digest()}")
        self._own: ManagedFolder | None = None

    def run(self) -> list[TrainingSnapshot]:
        """Train to completion and return a list holding the final state.

        With `keep_all`, the list holds the initial state and the state after every epoch.
        A snapshot is saved every `SECONDS_PER_SNAPSHOT`, and when an epoch fails.
        """
        stages = self._latest() or [self._start]
        saved_at = time.monotonic()
        try:
            for stage in islice(train_by_epoch(self._parts, stages[-1]), 1, None):
                history = (
                    [*stages[:-1], _drop_optimiser_state(stages[-1])]
                    if self._keep_all
                    else []
                )
                stages = [*history, stage]
                if time.monotonic() - saved_at >= SECONDS_PER_SNAPSHOT:
                    self._save(stages)
                    saved_at = time.monotonic()
        except Exception:
            # Storage itself may have failed, so don't let a failed save mask the original error.
            with suppress(Exception):
                self._save(stages)
            raise
        return stages

    def discard(self) -> None:
        """Delete this run's snapshot once its results are stored, keeping those of other runs."""
        if self._own:
            self._own.discard()

    def _save(self, stages: list[TrainingSnapshot]) -> None:
        if n_epochs := len(stages[-1][0].epochs):
            snapshot_folder = ManagedFolder(self._folder, f"{n_epochs:06d}")
            for index, stage in enumerate(stages):
                snapshot_folder.write_bytes(
                    f"{index:06d}.npz", _serialise_snapshot(stage)
                )
            snapshot_folder.write_bytes(COMPLETE_MARKER, b"")
            self.discard()
            self._own = snapshot_folder

    def _latest(self) -> list[TrainingSnapshot]:
        if not (complete_snapshots := self._folder.children_holding(COMPLETE_MARKER)):
            return []
        files = self._folder.glob(f"{complete_snapshots[-1]}/[0-9]*.npz")
        stages = [
            _deserialise_snapshot(self._folder.read_bytes(name), self._start)
            for name in files
        ]
        n_epochs = len(stages[-1][0].epochs)
        log.info(
            "Resuming after epoch %d; delete %s afterwards", n_epochs, self._folder.path
        )
        return stages

    def _digest(self) -> str:
        digest = hashlib.sha256(repr((self._parts.checksum, self._keep_all)).encode())
        for trial in self._start:
            digest.update(repr((trial.settings, trial.held_out)).encode())
            digest.update(flatten_weights(trial.model.weights))
        return digest.hexdigest()[:32]


def _drop_optimiser_state(snapshot: TrainingSnapshot) -> TrainingSnapshot:
    return [replace(trial, moments=Moments(), last_move=0.0) for trial in snapshot]


def _serialise_snapshot(snapshot: TrainingSnapshot) -> bytes:
    arrays, buffer = {}, io.BytesIO()
    for i, trial in enumerate(snapshot):
        arrays |= {
            f"{name}_{i}": value for name, value in trial.moments._asdict().items()
        }
        arrays |= {
            f"weights_{i}": flatten_weights(trial.model.weights),
            f"move_{i}": trial.last_move,
        }
        arrays[f"history_{i}"] = json.dumps([trial.losses, trial.epochs])
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialise_snapshot(content: bytes, start: TrainingSnapshot) -> TrainingSnapshot:
    arrays = np.load(io.BytesIO(content))
    snapshot = []
    for i, trial in enumerate(start):
        losses, epochs = json.loads(arrays[f"history_{i}"].item())
        first_moment, second_moment, n_steps = (
            arrays[f"{name}_{i}"] for name in Moments._fields
        )
        weights = unflatten_weights(trial.model.weights, arrays[f"weights_{i}"])
        restored = replace(
            trial,
            model=replace(trial.model, weights=weights),
            losses=tuple(losses),
            epochs=tuple(Epoch(*epoch) for epoch in epochs),
            moments=Moments(first_moment, second_moment, n_steps.item()),
            last_move=arrays[f"move_{i}"],
        )
        snapshot.append(restored)
    return snapshot
