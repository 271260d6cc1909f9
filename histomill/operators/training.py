"""Data-parallel training of bag models, using mini-batches or exact gradient steps.

With mini-batches, an epoch is one Spark job: model replicas, many per task, train on their own
cached patients and are then averaged. With exact steps, each step is a job in which tasks sum
gradients. In both modes the driver collects only model-sized aggregates, and all models in a
cross-validation or hyperparameter sweep share every pass over the data.
"""

import logging
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.functions.arrow import (
    Batches,
    Columns,
    rows_to_column_batches,
    map_batches,
    split_runs,
)
from histomill.functions.sql import named_columns, seeded_hash
from histomill.models.bags import (
    BagModel,
    Weights,
    flatten_weights,
    compute_loss_and_gradient,
    unflatten_weights,
)
from histomill.models.linear_probe import (
    ClassSpread,
    compute_head_inputs,
    fit_probe_weights,
)
from histomill.models.optimiser import TrainingSettings
from histomill.models.replica import Epoch, Moments, Replica, average_replicas
from histomill.operators.bag_parts import (
    BagParts,
    PartBatch,
    Scorer,
    pool_branches,
    slice_batches,
    predict_stored_bags,
)
from histomill.operators.joins import Lookup
from histomill.operators.softmax import POOLED_LOGIT

log = logging.getLogger(__name__)

# Approximate fan-in of the tree aggregation, and the target limit on bytes collected to the driver.
SUM_FAN_IN = 64
COLLECTED_BYTES = 1 << 20

# A relative loss decrease below this value means the model has barely learned.
MIN_LOSS_DROP = 0.01

_SUMS_SCHEMA = "trial int, sums binary, maxima binary"

# Per trial, one array reduced across tasks by sum and one reduced by element-wise maximum.
Totals = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Trial:
    """Training state of one model, including its optional held-out fold and completed `epochs`.

    `losses` holds the loss before each exact step or, with mini-batches, the loss of each epoch.
    The optimiser's `moments` and `last_move`, the latest update to the flattened weights, are the
    only other state needed to resume training.
    """

    model: BagModel
    settings: TrainingSettings
    held_out: int | None = None
    losses: tuple[float, ...] = ()
    epochs: tuple[Epoch, ...] = ()
    moments: Moments = Moments()
    last_move: np.ndarray | float = 0.0

    def moved_to(self, weights: Weights, loss: float) -> "Trial":
        """Return a copy with the new weights and `loss` appended to the loss history."""
        model = replace(self.model, weights=weights)
        return replace(self, model=model, losses=(*self.losses, loss))

    def after(self, epoch: Epoch) -> "Trial":
        """Return a copy with `epoch` appended to the epoch history."""
        return replace(self, epochs=(*self.epochs, epoch))


def train(parts: BagParts, trials: Sequence[Trial]) -> list[Trial]:
    """Run `train_by_epoch` to completion and return the trained trials."""
    return deque(train_by_epoch(parts, trials), maxlen=1).pop()


def train_by_epoch(parts: BagParts, trials: Sequence[Trial]) -> Iterator[list[Trial]]:
    """Train all trials, yielding their state at the start and after every epoch.

    Trials may differ in learning rate and decay, but share the first trial's epoch and batch
    schedule, for which `parts` must have been built. Partially trained trials are resumed.
    """
    schedule, trials = trials[0].settings, list(trials)
    yield trials
    if not parts.class_sizes:
        return
    if schedule.warm_start and not trials[0].epochs:
        trials = warm_start_trials(parts, trials)
    run_epoch = (
        _epoch_of_mini_batches if schedule.patients_per_step else _epoch_of_exact_steps
    )
    for epoch in range(len(trials[0].epochs), schedule.epochs):
        trials = run_epoch(parts, trials, epoch)
        losses = ", ".join(f"{trial.epochs[-1].loss:.4f}" for trial in trials)
        log.info(
            "Epoch %d of %d, training loss: %s", epoch + 1, schedule.epochs, losses
        )
        yield trials
    for trial in trials if schedule.epochs > 1 else ():
        baseline_loss = math.log(2) if schedule.warm_start else 0
        if trial.epochs[-1].loss > (1 - MIN_LOSS_DROP) * max(
            baseline_loss, trial.epochs[0].loss
        ):
            log.warning(
                "The loss of %s has hardly fallen; try a higher rate", trial.model.name
            )


def warm_start_trials(parts: BagParts, trials: Sequence[Trial]) -> list[Trial]:
    """Initialise each untrained trial's head from a linear probe fitted on its training folds.

    Trials must share one model. Runs two jobs in total: one for probe directions, one for scales.
    """
    model = trials[0].model

    def compute_class_stats(directions: np.ndarray | None = None) -> list[ClassSpread]:
        def accumulate_moments(batches: Batches) -> Iterator[Columns]:
            sums_by_fold = {}
            for part_batch in map(PartBatch, slice_batches(batches)):
                values = compute_head_inputs(
                    model, part_batch.bags(part_batch.sizes > 0, np.ones(2))
                )
                values = values if directions is None else values @ directions
                powers = values[:, None] ** np.arange(3)[:, None]
                for fold in np.unique(part_batch.folds).tolist():
                    class_masks = (part_batch.labels == [[0], [1]]) & (
                        part_batch.folds == fold
                    )
                    sums_by_fold[fold] = (
                        sums_by_fold.get(fold, 0)
                        + np.tensordot(class_masks, powers, 1).ravel()
                    )
            return _as_rows(
                {fold: (sums, np.empty(0)) for fold, sums in sums_by_fold.items()}
            )

        task_totals = map_batches(
            parts.in_training.where("part = 0"), accumulate_moments, _SUMS_SCHEMA
        )
        totals = _serialise_totals(
            task_totals, parts.n_partitions, _weight_bytes(trials)
        )
        folds = np.array(list(totals))
        sums = np.array([sums for sums, _ in totals.values()])
        train_sums = (sums[folds != trial.held_out].sum(axis=0) for trial in trials)
        return [
            ClassSpread.of(trial_sums.reshape(2, 3, -1)) for trial_sums in train_sums
        ]

    input_stats = compute_class_stats()
    projected_stats = compute_class_stats(
        np.column_stack([stats.direction() for stats in input_stats])
    )
    heads = [
        fit_probe_weights(model, input_stats[i], projected_stats[i].variance[i])
        for i in range(len(trials))
    ]
    return [
        replace(t, model=replace(t.model, weights=w)) for t, w in zip(trials, heads)
    ]


def compute_losses_and_gradients(
    parts: BagParts, trials: Sequence[Trial], epoch: int = 0, batch_no: int = 0
) -> list[tuple[float, Weights]]:
    """Compute each trial's class-weighted loss and gradient on the bags of one step."""
    schedule = trials[0].settings
    folds = sorted({size.fold for size in parts.class_sizes})
    scorers = [
        _build_scorer(trial, [f for f in folds if f != trial.held_out])
        for trial in trials
    ]
    class_weights = [
        schedule.steps_per_epoch * _class_weights(_class_counts(parts, t))
        for t in trials
    ]

    def accumulate_gradients(batches: Batches) -> Iterator[Columns]:
        totals = {}
        for batch in slice_batches(batches):
            part_batch = _sample_for_epoch(batch, schedule.bag_size, epoch)
            for index, (network, weights, train_folds) in enumerate(scorers):
                train_mask = np.isin(part_batch.folds, train_folds)
                if train_mask.any():
                    bags = part_batch.bags(train_mask, class_weights[index])
                    bag_terms = _whole_bag_terms(
                        batch, train_mask, index, network.n_branches
                    )
                    loss, gradient = compute_loss_and_gradient(
                        network, weights, bags, bag_terms
                    )
                    packed = np.concatenate(
                        [[loss], *(gradient[name].ravel() for name in weights)]
                    )
                    totals[index] = totals.get(index, 0) + packed
        return _as_rows(
            {index: (packed, np.empty(0)) for index, packed in totals.items()}
        )

    rows = _select_step_parts(parts, scorers, schedule, epoch, batch_no).drop("patient")
    sums = [np.zeros(1 + len(flatten_weights(trial.model.weights))) for trial in trials]
    task_totals = map_batches(rows, accumulate_gradients, _SUMS_SCHEMA)
    for index, (packed, _) in _serialise_totals(
        task_totals, parts.n_partitions, _weight_bytes(trials)
    ).items():
        sums[index] = packed
    return [
        (float(s[0]), unflatten_weights(t.model.weights, s[1:]))
        for s, t in zip(sums, trials)
    ]


def predict_held_out(parts: BagParts, trials: Sequence[Trial]) -> DataFrame:
    """Predict probabilities for each trial's held-out bags. ``scorer`` is the trial index."""
    return predict_stored_bags(
        parts, [_build_scorer(trial, [trial.held_out]) for trial in trials]
    )


def _epoch_of_mini_batches(
    parts: BagParts, trials: list[Trial], epoch: int
) -> list[Trial]:
    def merge_replicas(
        trial: Trial, totals: tuple[np.ndarray, np.ndarray] | None
    ) -> Trial:
        if totals is None:
            return trial.moved_to(trial.model.weights, 0.0).after(Epoch())
        flat_weights, moments, epoch_stats = average_replicas(*totals)
        flat_weights = flat_weights + trial.settings.merge_momentum * trial.last_move
        trial = replace(
            trial,
            moments=moments,
            last_move=flat_weights - flatten_weights(trial.model.weights),
        )
        return trial.moved_to(
            unflatten_weights(trial.model.weights, flat_weights), epoch_stats.loss
        ).after(epoch_stats)

    totals_by_trial = _run_local_steps(parts, trials, epoch)
    return [
        merge_replicas(trial, totals_by_trial.get(index))
        for index, trial in enumerate(trials)
    ]


def _run_local_steps(parts: BagParts, trials: Sequence[Trial], epoch: int) -> Totals:
    """Train every replica on its patients in one job, using a new random order each epoch.

    Patients are sorted by a seeded hash scaled to [0, 1), which also measures epoch progress.
    This lets replicas follow one learning rate schedule without knowing each other's sizes.
    """
    schedule, trials = trials[0].settings, [
        replace(trial, last_move=0.0) for trial in trials
    ]
    class_counts = {trial.held_out: _class_counts(parts, trial) for trial in trials}
    class_weights = {
        fold: counts.sum() * _class_weights(counts)
        for fold, counts in class_counts.items()
    }

    def train_shard(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        replicas = [
            Replica(trial.model, trial.moments, trial.settings, epoch)
            for trial in trials
        ]
        for batch in slice_batches(batches):
            part_batch = _sample_for_epoch(batch, schedule.bag_size, epoch)
            for held_out, weights in class_weights.items():
                if not (train_mask := part_batch.folds != held_out).any():
                    continue
                bags = part_batch.bags(train_mask, weights)
                progress = batch["progress"].to_numpy()[train_mask]
                for replica, trial in zip(replicas, trials):
                    if trial.held_out == held_out:
                        replica.learn(bags, progress)
        results = (replica.finish() for replica in replicas)
        return ((index, *result) for index, result in enumerate(results) if result)

    def run_replicas(batches: Batches) -> Iterator[Columns]:
        shards = groupby(split_runs(batches, "replica"), key=itemgetter(0))
        results = (
            result
            for _, shard in shards
            for result in train_shard(map(itemgetter(1), shard))
        )
        return _as_rows(_merged(results))

    patient_hash = seeded_hash(schedule.seed, str(epoch), "patient")
    rows = (
        parts.in_training.where(f"part = {epoch} % n_parts")
        .select(
            "*",
            *named_columns(
                progress=f"shiftrightunsigned({patient_hash}, 11) / {float(1 << 53)}D"
            ),
        )
        .sortWithinPartitions("replica", "progress", "patient")
        .drop("patient")
    )
    task_totals = map_batches(rows, run_replicas, _SUMS_SCHEMA)
    return _serialise_totals(task_totals, parts.n_partitions, 3 * _weight_bytes(trials))


def _epoch_of_exact_steps(
    parts: BagParts, trials: list[Trial], epoch: int
) -> list[Trial]:
    n_steps = trials[0].settings.steps_per_epoch

    def apply_gradient(trial: Trial, loss: float, gradient: Weights) -> Trial:
        weights = trial.model.weights
        learning_rate = trial.settings.rate(trial.moments.n_steps)
        flat_weights = flatten_weights(weights)
        flat_gradient = flatten_weights(gradient)
        flat_weights, moments = trial.moments.step(
            trial.settings, flat_weights, flat_gradient, learning_rate
        )
        return replace(trial, moments=moments).moved_to(
            unflatten_weights(weights, flat_weights), loss
        )

    def summarise_epoch(trial: Trial) -> Epoch:
        n_patients = int(_class_counts(parts, trial).sum())
        loss = np.mean(trial.losses[-n_steps:])
        learning_rates = map(
            trial.settings.rate, range(epoch * n_steps, (epoch + 1) * n_steps)
        )
        return Epoch(
            n_patients, n_steps, max_rate=max(learning_rates), loss=float(loss)
        )

    for batch_no in range(n_steps):
        results = compute_losses_and_gradients(parts, trials, epoch, batch_no)
        trials = [
            apply_gradient(trial, *result) for trial, result in zip(trials, results)
        ]
    return [trial.after(summarise_epoch(trial)) for trial in trials]


def _build_scorer(trial: Trial, folds: Sequence[int]) -> Scorer:
    return Scorer(trial.model.network, trial.model.weights, folds)


def _class_counts(parts: BagParts, trial: Trial) -> np.ndarray:
    counts = np.zeros(2)
    for size in parts.class_sizes:
        if size.fold != trial.held_out:
            counts[size.y_true] += size.n_patients
    return counts


def _class_weights(counts: np.ndarray) -> np.ndarray:
    """Return each class's per-patient weight, giving all non-empty classes equal total weight."""
    return 1 / np.maximum(counts * np.count_nonzero(counts), 1)


def _sample_for_epoch(
    batch: pa.RecordBatch, bag_size: int | None, epoch: int
) -> PartBatch:
    part_batch = PartBatch(batch)
    if bag_size:
        part_batch.cap(bag_size, turns=epoch // batch["n_parts"].to_numpy())
    return part_batch


def _select_step_parts(
    parts: BagParts,
    scorers: Sequence[Scorer],
    schedule: TrainingSettings,
    epoch: int,
    batch_no: int,
) -> DataFrame:
    """Select a step's parts: one per bag if bags are capped, else all, joined to bag-level terms."""
    rows = parts.in_training
    if schedule.steps_per_epoch > 1:
        patient_hash = seeded_hash(schedule.seed, str(epoch), "patient")
        rows = rows.where(
            f"pmod({patient_hash}, {schedule.steps_per_epoch}) = {batch_no}"
        )
    if not parts.n_split_bags:
        return rows
    if schedule.bag_size:
        return rows.where(f"part = {epoch} % n_parts")
    terms_sql = f"collect_list(struct(scorer, branch, {POOLED_LOGIT} AS logit, value))"
    bag_terms = (
        pool_branches(rows.where("n_parts > 1"), scorers)
        .groupBy("patient")
        .agg(*named_columns(whole=terms_sql))
    )
    row_bytes = 128 + 48 * sum(scorer.network.n_branches for scorer in scorers)
    lookup = Lookup.at_most(parts.n_split_bags * row_bytes, bag_terms, "patient")
    return lookup.attach(rows, "left")


def _whole_bag_terms(
    batch: pa.RecordBatch, row_mask: np.ndarray, scorer_index: int, n_branches: int
) -> tuple[np.ndarray, np.ndarray] | None:
    if "whole" not in batch.column_names:
        return None
    terms = batch["whole"].flatten()
    rows = np.arange(len(batch)).repeat(
        batch["whole"].value_lengths().fill_null(0).to_numpy()
    )
    scorer_mask = terms.field("scorer").to_numpy() == scorer_index
    bag_terms = np.full((2, len(batch), n_branches), np.nan)
    for target, name in zip(bag_terms, ("logit", "value")):
        target[rows[scorer_mask], terms.field("branch").to_numpy()[scorer_mask]] = (
            terms.field(name).to_numpy()[scorer_mask]
        )
    return bag_terms[0, row_mask], bag_terms[1, row_mask]


def _weight_bytes(trials: Sequence[Trial]) -> int:
    return sum(
        values.nbytes for trial in trials for values in trial.model.weights.values()
    )


def _serialise_totals(
    task_totals: DataFrame, n_tasks: int, bytes_per_task: int
) -> Totals:
    """Tree-aggregate per-task totals on the executors until they are small enough to collect."""

    def merge(batches: Batches) -> Iterator[Columns]:
        return _as_rows(
            _merged(row for b in batches for row in zip(*b.to_pydict().values()))
        )

    while n_tasks > SUM_FAN_IN or (
        n_tasks > 1 and n_tasks * bytes_per_task > COLLECTED_BYTES
    ):
        n_tasks = math.ceil(n_tasks / SUM_FAN_IN)
        # Repartition by source partition ID, not round-robin, so task retries are deterministic.
        routed = task_totals.selectExpr("*", "spark_partition_id() AS origin")
        routed = routed.repartition(n_tasks, "origin").drop("origin")
        task_totals = map_batches(routed, merge, _SUMS_SCHEMA)
    return _merged(task_totals.collect())


def _as_rows(totals: Totals) -> Iterator[Columns]:
    return rows_to_column_batches(
        (trial, *map(np.ndarray.tobytes, arrays)) for trial, arrays in totals.items()
    )


def _merged(
    rows: Iterable[tuple[int, bytes | np.ndarray, bytes | np.ndarray]],
) -> Totals:
    totals = {}
    for trial, *buffers in rows:
        (sums, maxima), (acc_sums, acc_maxima) = map(
            np.frombuffer, buffers
        ), totals.get(trial, (0, 0))
        totals[trial] = acc_sums + sums, np.maximum(acc_maxima, maxima)
    return totals
