"""Tests for task-local mini-batch training, model averaging and learning curves."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from histomill.functions.sql import seeded_hash
from histomill.jobs import train
from histomill.models.bags import Bags, compute_loss_and_gradient
from histomill.models.optimiser import AdamW, TrainingSettings
from histomill.operators import learning_curves, training
from histomill.operators.bag_parts import stored_bag_parts
from histomill.operators.splits import stratified_folds
from histomill.operators.training import Trial
from histomill.plans.catalogue import QUERIES
from histomill.sources.runs import RunFolders
from tests import brute_force
from tests.support import collect_by_key, collect_rows, table, work_done
from tests.test_training import (
    SHORT_TRAINING_SETTINGS,
    inputs,
    load_saved_weights,
    build_reference_bags,
)


def train_single_trial(cohort, vectors, extractor, settings):
    with stored_bag_parts(cohort, vectors, extractor, settings) as parts:
        return training.train(
            parts, [Trial(settings.fresh_model("m", extractor), settings)]
        )[0]


def make_synthetic_cohort(tables, n_patients):
    """Build single-tile patients, every fourth driver-positive, with the label as first feature."""
    cohort = tables.spark.range(n_patients).selectExpr(
        "string(id) AS slide", "concat('p', id) AS patient", "int(id % 4 = 0) AS driver"
    )
    features_expr = "array(float(driver), float(sin(slide)), 0F, 1F) AS features"
    vectors = cohort.selectExpr(
        "slide", "'vit_large' extractor", "0 grid_x", "0 grid_y", features_expr
    )
    return cohort, vectors, tables.extractors["vit_large"]


def reference_local_steps(tables, settings, n_tasks):
    """Compute reference weights by running local steps and model averaging serially in-process."""
    bags = build_reference_bags(tables)
    model = settings.fresh_model("m", tables.extractors["vit_large"])
    class_weights = len(bags) / (2 * np.bincount([label for label, _ in bags.values()]))
    patients = table(tables.spark, "patient string", zip(bags))
    task_hash_expr = seeded_hash(settings.seed, "'task'", "patient")
    weights, global_optimiser, velocity = (
        model.weights,
        AdamW(settings),
        dict.fromkeys(model.weights, 0),
    )
    for epoch in range(settings.epochs):
        hashed_rows = collect_rows(
            patients.selectExpr(
                seeded_hash(42, str(epoch), "patient"), task_hash_expr, "*"
            )
        )
        replicas, sizes = [], []
        for task_id in range(n_tasks):
            shard = sorted(
                (h % 2**64 / 2**64, name)
                for h, t, name in hashed_rows
                if t % n_tasks == task_id
            )
            local_weights = weights
            optimiser = replace(
                global_optimiser, moments=dict(global_optimiser.moments)
            )
            progress = 0
            for start in range(0, len(shard), settings.patients_per_step):
                positions, names = zip(
                    *shard[start : start + settings.patients_per_step]
                )
                labels = np.array([bags[name][0] for name in names])
                tiles = [np.array([*bags[name][1].values()]) for name in names]
                counts = np.array([*map(len, tiles)])
                sample_weights = class_weights[labels] / len(names)
                batch = Bags(np.vstack(tiles), counts, labels, sample_weights)
                _, gradient = compute_loss_and_gradient(
                    model.network, local_weights, batch
                )
                learning_rate = settings.rate_at((epoch + progress) / settings.epochs)
                local_weights = optimiser.step(local_weights, gradient, learning_rate)
                progress = positions[-1]
            if shard:
                replicas.append((local_weights, optimiser))
                sizes.append(len(shard))
        mean_weights = {
            n: np.average([w[n] for w, _ in replicas], 0, sizes) for n in weights
        }
        velocity = {
            n: mean_weights[n] - weights[n] + settings.merge_momentum * velocity[n]
            for n in weights
        }
        weights = {n: weights[n] + velocity[n] for n in weights}
        moments = {
            n: np.average([o.moments[n] for _, o in replicas], 0, sizes)
            for n in weights
        }
        global_optimiser = AdamW(
            settings, moments, np.average([o.n_steps for _, o in replicas], 0, sizes)
        )
    return weights


@pytest.mark.usefixtures("any_size")
def test_local_steps_and_model_averaging_match_reference(odd, monkeypatch):
    monkeypatch.setattr(training, "COLLECTED_BYTES", 1)
    settings = replace(
        SHORT_TRAINING_SETTINGS, patients_per_step=2, patients_per_task=5
    )
    n_tasks = math.ceil(
        len(collect_by_key(stratified_folds(odd.training_cohort()))) / 5
    )
    expected = reference_local_steps(odd, settings, n_tasks)
    assert n_tasks > 2
    brute_force.assert_same_arrays(
        train_single_trial(*inputs(odd), settings).model.weights, expected, 1e-9
    )


def test_replicas_sharing_a_task_train_independently(planted):
    settings = replace(
        SHORT_TRAINING_SETTINGS, patients_per_step=2, patients_per_task=2
    )
    n_replicas = math.ceil(
        len(collect_by_key(stratified_folds(planted.training_cohort()))) / 2
    )
    model = settings.fresh_model("m", planted.extractors["vit_large"])
    with stored_bag_parts(*inputs(planted), settings) as parts:
        [trial] = training.train(parts, [Trial(model, settings)])
    assert (
        n_replicas > 32
        and parts.n_partitions <= 2 * planted.spark.sparkContext.defaultParallelism
    )
    expected = reference_local_steps(planted, settings, n_replicas)
    brute_force.assert_same_arrays(trial.model.weights, expected, 1e-9)


def test_merge_momentum_accumulates_updates_across_epochs(odd):
    settings = replace(
        SHORT_TRAINING_SETTINGS,
        patients_per_step=2,
        patients_per_task=5,
        merge_momentum=0.6,
    )
    n_tasks = math.ceil(
        len(collect_by_key(stratified_folds(odd.training_cohort()))) / 5
    )
    expected = reference_local_steps(odd, settings, n_tasks)
    brute_force.assert_same_arrays(
        train_single_trial(*inputs(odd), settings).model.weights, expected, 1e-9
    )


def test_merge_momentum_narrows_loss_gap_to_single_task_training(odd):
    cohort = make_synthetic_cohort(odd, 400)
    settings = TrainingSettings(
        epochs=10, peak_rate=1e-3, patients_per_step=2, patients_per_task=100
    )
    single_task_loss, multi_task_loss, momentum_loss = (
        train_single_trial(*cohort, replace(settings, **overrides)).losses[-1]
        for overrides in ({"patients_per_task": 400}, {}, {"merge_momentum": 0.8})
    )
    assert (
        single_task_loss < multi_task_loss
        and momentum_loss < (single_task_loss + multi_task_loss) / 2
    )


def test_cohort_sized_mini_batch_matches_full_batch_training(odd):
    cohort = make_synthetic_cohort(odd, 12)
    full_batch, mini_batch = (
        train_single_trial(
            *cohort, replace(SHORT_TRAINING_SETTINGS, patients_per_step=n)
        )
        for n in (None, 12)
    )
    brute_force.assert_same_arrays(
        mini_batch.model.weights, full_batch.model.weights, tolerance=1e-9
    )
    assert mini_batch.losses == pytest.approx(full_batch.losses)


@pytest.mark.parametrize("n_patients", [10, 1000])
def test_configured_learning_rate_and_batch_size_are_used_and_recorded(
    odd, tmp_path, n_patients
):
    settings = TrainingSettings(epochs=4, peak_rate=1e-4, patients_per_step=4)
    folders = RunFolders(odd.spark, str(tmp_path))
    train.train_final_model(*make_synthetic_cohort(odd, n_patients), folders, settings)
    [run] = tmp_path.iterdir()
    saved_settings, epochs = (
        json.loads((run / f"{n}.json").read_text()) for n in ("settings", "epochs")
    )
    assert (saved_settings["peak_rate"], saved_settings["patients_per_step"]) == (
        1e-4,
        4,
    )
    assert max(epoch["max_rate"] for epoch in epochs) == 1e-4 and len(epochs) == 4
    for epoch in epochs:
        assert (epoch["n_patients"], epoch["largest_step"]) == (n_patients, 4)
        assert 0 <= epoch["n_steps"] - n_patients / 4 < math.ceil(n_patients / 256)


def test_thousand_step_epoch_runs_as_one_job_without_shuffle(odd):
    cohort = make_synthetic_cohort(odd, 1000)
    settings = replace(SHORT_TRAINING_SETTINGS, patients_per_step=1)
    with stored_bag_parts(*cohort, settings) as parts:
        trial = Trial(settings.fresh_model("m", cohort[2]), settings)
        epochs = training.train_by_epoch(parts, [trial])
        next(epochs), next(epochs)
        with work_done(odd.spark) as metrics:
            [trial] = next(epochs)
    assert trial.epochs[-1].n_steps == 1000 and parts.n_partitions == 4
    assert (metrics["jobs"], metrics["stages"]) == (1, 1)


def test_sweep_trial_matches_standalone_run(odd, tmp_path):
    cohort = make_synthetic_cohort(odd, 24)
    folders = RunFolders(odd.spark, str(tmp_path))
    settings = replace(SHORT_TRAINING_SETTINGS, epochs=2, patients_per_step=3)
    train.sweep_hyperparameters(*cohort, folders, [1e-3, 0.05], [1e-5], settings)
    [sweep_run] = [run for run in folders.runs() if "rate0.05" in run]
    [standalone_run] = train.train_folds(*cohort, folders, {"alone": settings}).runs
    sweep_scores, standalone_scores = (
        collect_by_key(folders.pooled([run])["patient", "y_pred1"])
        for run in (sweep_run, standalone_run)
    )
    assert sweep_scores == pytest.approx(standalone_scores, rel=1e-12)


def test_final_curve_metrics_match_saved_models_without_held_out_leakage(
    odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(learning_curves, "WEIGHT_BYTES_PER_PASS", 5000)
    (cohort, vectors, extractor), bags = inputs(odd), build_reference_bags(odd)
    folders, fold_by_patient = RunFolders(odd.spark, str(tmp_path)), stratified_folds(
        cohort
    )
    fold_by_patient = collect_by_key(fold_by_patient["patient", "fold"])
    settings = {
        None: replace(
            SHORT_TRAINING_SETTINGS, epochs=2, patients_per_step=2, patients_per_task=6
        )
    }

    def load_fold_weights(run, fold):
        return load_saved_weights(
            odd, tmp_path / run / f"fold{fold}/attention_mil-driver/model.parquet"
        )

    [run] = train.train_folds(
        cohort, vectors, extractor, folders, settings, with_curves=True
    ).runs
    curves = {
        (row.fold, row.epoch): row for row in folders.learning_curves(run).collect()
    }
    assert sorted(curves) == [(fold, epoch) for fold in (1, 2, 3) for epoch in range(3)]
    for fold in (1, 2, 3):
        weights, last_epoch = load_fold_weights(run, fold), curves[fold, 2]
        splits = [
            {p: bag for p, bag in bags.items() if (fold_by_patient[p] == fold) == s}
            for s in (0, 1)
        ]
        assert last_epoch[2:5] == (len(bags), *map(len, splits))
        assert last_epoch[7:9] == pytest.approx(
            [brute_force.weighted_loss(weights, s) for s in splits]
        )
        labels, tiles = zip(*splits[1].values())
        scores = [
            brute_force.class_probabilities(weights, np.array([*t.values()]))[1]
            for t in tiles
        ]
        assert last_epoch.val_auc == pytest.approx(brute_force.auc(labels, scores))
        assert curves[fold, 0][5:8] == (0, None, pytest.approx(math.log(2)))

    held_out_slides = [
        name
        for name, patient, *_ in collect_rows(cohort)
        if fold_by_patient[patient] == 1
    ]
    filtered_vectors = vectors.where(~vectors["slide"].isin(held_out_slides))
    [filtered_run] = train.train_folds(
        cohort, filtered_vectors, extractor, folders, settings, with_curves=True
    ).runs
    brute_force.assert_same_arrays(
        load_fold_weights(filtered_run, 1), load_fold_weights(run, 1), tolerance=1e-9
    )
    assert {row.fold for row in folders.learning_curves(filtered_run).collect()} == {
        2,
        3,
    }


def test_learning_curves_query_shows_one_cycle_schedule_and_reduced_loss(planted):
    rows = sorted(
        QUERIES["mil_learning_curves"](planted.spark, planted.folder).collect()
    )
    assert [row[:2] for row in rows] == [
        (fold, epoch) for fold in (1, 2, 3) for epoch in range(21)
    ]
    for baseline, *epochs in (rows[offset : offset + 21] for offset in (0, 21, 42)):
        rates = [row.max_rate for row in epochs]
        assert rates[:6] == sorted(rates[:6]) and rates[5:] == sorted(
            rates[5:], reverse=True
        )
        assert rates[5] == 1e-4 and all(
            row.n_steps >= row.n_train / 64 for row in epochs
        )
        assert epochs[-1].train_loss < baseline.train_loss


@pytest.mark.parametrize("wrong", [{"bag_size": None}, {"steps_per_epoch": 2}])
def test_mini_batches_reject_incompatible_settings(wrong):
    with pytest.raises(ValueError, match="Mini-batches need"):
        TrainingSettings(patients_per_step=8, **wrong)
