import json
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from histomill.functions.numerics import sigmoid
from histomill.jobs import train
from histomill.jobs.predict import predict
from histomill.models.bags import Bags, compute_loss_and_gradient
from histomill.models.optimiser import ARCHITECTURES, TrainingSettings
from histomill.operators import bag_parts
from histomill.operators.annotations import build_annotations
from histomill.operators.bag_parts import PartBatch, stored_bag_parts
from histomill.operators.cohorts import training_cohort
from histomill.operators.splits import stratified_folds
from histomill.operators.training import (
    Trial,
    predict_held_out,
    compute_losses_and_gradients,
)
from histomill.operators.training import train as train_trials
from histomill.plans.catalogue import QUERIES
from histomill.sources.runs import RunFolders
from histomill.sources.tables import build_attention_models
from tests import brute_force
from tests.odd_study import ARCHIVE, slide
from tests.support import (
    collect_by_key,
    collect_rows,
    session_settings,
    count_shuffled_rows,
    table,
)

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=3, peak_rate=0.05)


def inputs(tables):
    return (
        tables.training_cohort(),
        tables["tile_features"],
        tables.extractors["vit_large"],
    )


def build_reference_bags(tables):
    cohort, features, extractor = inputs(tables)
    return brute_force.patient_bags(
        collect_rows(cohort), collect_rows(features), extractor
    )


def load_saved_weights(tables, path):
    model_df = tables.spark.read.parquet(str(path))
    assert model_df.dtypes == tables["mil_models"].dtypes
    [model] = build_attention_models(model_df, tables.extractors).values()
    return model.weights


@pytest.mark.parametrize("network", ARCHITECTURES.values(), ids=ARCHITECTURES)
def test_gradients_agree_with_finite_differences(network):
    rng = np.random.default_rng(1)
    weights = {
        k: rng.normal(size=v.shape)
        for k, v in network.initial_weights(3, 4, rng).items()
    }
    sizes = np.array([1, 3, 20, 3])
    bags = Bags(rng.normal(size=(27, 3)), sizes, np.array([0, 1, 1, 0]), rng.random(4))
    _, gradient = compute_loss_and_gradient(network, weights, bags)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_plus, _ = compute_loss_and_gradient(
            network, weights | {name: values + step}, bags
        )
        loss_minus, _ = compute_loss_and_gradient(
            network, weights | {name: values - step}, bags
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-4, abs=1e-14
        )


def test_learning_rate_warms_up_for_first_quarter_then_decays():
    rates = [TrainingSettings().rate(step) for step in range(21)]
    assert (rates[0], rates[5], rates[10], rates[20]) == pytest.approx(
        (4e-6, 1e-4, 7.5e-5, 0)
    )
    assert rates[:6] == sorted(rates[:6]) and rates[5:] == sorted(
        rates[5:], reverse=True
    )


@pytest.mark.usefixtures("any_size")
def test_fine_tuning_matches_reference_even_with_split_bags(odd, tmp_path):
    model = odd.models["large_a"]
    settings = replace(SHORT_TRAINING_SETTINGS, bag_size=None)
    initial_weights = {name: values.copy() for name, values in model.weights.items()}
    folders = RunFolders(odd.spark, str(tmp_path))
    loss_curve = sorted(
        collect_rows(train.fine_tune(*inputs(odd)[:2], model, folders, settings))
    )

    rates = [settings.rate(step) for step in range(3)]
    expected_losses, expected_weights = brute_force.fine_tune(
        initial_weights, build_reference_bags(odd), rates
    )
    assert [row[:2] for row in loss_curve] == list(enumerate([None, *rates]))
    assert [row[2] for row in loss_curve] == pytest.approx(expected_losses, rel=1e-10)
    [model_path] = tmp_path.glob("*/model.parquet")
    brute_force.assert_same_arrays(
        load_saved_weights(odd, model_path), expected_weights, tolerance=1e-10
    )
    brute_force.assert_same_arrays(model.weights, initial_weights, tolerance=0)


def test_bag_parts_store_each_tile_once_and_cap_tiles_per_step(odd):
    with stored_bag_parts(
        *inputs(odd), replace(SHORT_TRAINING_SETTINGS, bag_size=10)
    ) as parts:
        [batch] = parts.rows.toArrow().combine_chunks().to_batches()
        files = [Path(urlparse(uri).path) for uri in parts.rows.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not parts.in_training.is_cached and not any(map(Path.exists, files))
    assert parts.n_split_bags == 1
    expected = [
        vector.tolist()
        for _, bag in build_reference_bags(odd).values()
        for vector in bag.values()
    ]
    assert sorted(PartBatch(batch).vectors.tolist()) == sorted(expected)

    seen = set()
    for iteration in range(10):
        part_batch = PartBatch(batch)
        part_batch.cap(10, np.full(len(batch), iteration))
        assert part_batch.sizes.max() == 10 and part_batch.sizes.sum() == len(
            part_batch.vectors
        )
        seen |= set(map(tuple, part_batch.vectors.tolist()))
    assert seen == set(map(tuple, expected))


def test_invalid_vectors_do_not_affect_trained_weights(odd):
    cohort, features, extractor = inputs(odd)
    null_features = odd.spark.range(20_000).selectExpr(
        f"'{slide(2)}'", "'vit_large'", "int(id)", "9", "NULL"
    )
    settings, trials = replace(SHORT_TRAINING_SETTINGS, bag_size=64), []
    for input_df in (features, features.union(null_features)):
        with stored_bag_parts(cohort, input_df, extractor, settings) as parts:
            trials += train_trials(
                parts, [Trial(settings.fresh_model("m", extractor), settings)]
            )
    brute_force.assert_same_arrays(
        *(trial.model.weights for trial in trials), tolerance=1e-12
    )


@pytest.mark.parametrize(("seed", "bag_size"), [(42, 512), (1, 64), (1, 9999)])
def test_transformer_prediction_on_large_bag_matches_single_process(
    odd, seed, bag_size
):
    rng = np.random.default_rng(0)
    settings = replace(SHORT_TRAINING_SETTINGS, architecture="transmil")
    model = settings.fresh_model("m", odd.extractors["vit_large"])
    model = replace(
        model, weights={k: rng.normal(size=v.shape) for k, v in model.weights.items()}
    )
    tiles = rng.normal(size=(5000, 4)).astype(np.float32).astype(float)

    def run_forward_pass(vectors):
        return model.network.forward(
            model.weights, Bags(vectors, np.array([len(vectors)]))
        )[:2]

    log_odds = Bags(tiles, np.array([5000])).pool(*run_forward_pass(tiles))[1].sum()
    assert not np.allclose(
        run_forward_pass(tiles)[1][:9], run_forward_pass(tiles[:9])[1]
    ), "tiles must see each other"
    rows = [("s", "vit_large", x, 0, vector) for x, vector in enumerate(tiles.tolist())]
    cohort = table(
        odd.spark, "slide string, patient string, driver int", [("s", "p", 1)]
    )
    predict_settings = replace(settings, seed=seed, bag_size=bag_size)
    prediction = predict(
        cohort, table(odd.spark, "tile_features", rows), model, predict_settings
    ).first()
    assert (prediction.n_tiles, prediction.y_pred1) == (
        5000,
        pytest.approx(sigmoid(log_odds), rel=1e-10),
    )


def test_warns_on_stalled_loss_and_fold_with_missing_class(odd, tmp_path, log):
    folders = RunFolders(odd.spark, str(tmp_path))
    low_rate_settings = replace(SHORT_TRAINING_SETTINGS, peak_rate=1e-6)
    train.train_folds(*inputs(odd), folders, {None: low_rate_settings}, folds=5)
    assert "4 of them drivers" in log.text and "hardly fallen" in log.text
    assert log.text.count("lacks a class") == 1
    assert log.text.index("lacks a class") < log.text.index("Epoch 1")


def test_small_bags_use_single_partition(odd):
    with (
        session_settings(odd.spark, {"spark.sql.shuffle.partitions": "200"}),
        stored_bag_parts(*inputs(odd), SHORT_TRAINING_SETTINGS) as parts,
    ):
        assert parts.n_partitions == 1


def test_mean_batch_loss_equals_full_cohort_loss(odd):
    model = odd.models["large_a"]
    settings = replace(SHORT_TRAINING_SETTINGS, steps_per_epoch=3)
    with stored_bag_parts(*inputs(odd), settings) as parts:
        step_results = [
            compute_losses_and_gradients(parts, [Trial(model, settings)], 0, step)[0]
            for step in range(3)
        ]
    cohort_loss = brute_force.weighted_loss(model.weights, build_reference_bags(odd))
    assert np.mean([loss for loss, _ in step_results]) == pytest.approx(cohort_loss)


def test_cross_validation_saves_artifacts_and_does_not_leak_held_out_patients(
    odd, tmp_path, log
):
    cohort, features, extractor = inputs(odd)
    folders = RunFolders(odd.spark, str(tmp_path))
    settings = replace(SHORT_TRAINING_SETTINGS, bag_size=10)
    [run] = train.cross_validate(
        cohort, features, extractor, folders, settings, 3, "first"
    ).runs

    assert run.endswith("_attention_mil_first") and "'fold': 3, 'auc'" in log.text
    assert json.loads((tmp_path / run / "settings.json").read_text())["epochs"] == 3
    assert len(json.loads((tmp_path / run / "summary.json").read_text())["folds"]) == 3
    oof_predictions = collect_by_key(
        folders.pooled([run])["patient", "fold", "y_true", "y_pred0", "y_pred1"]
    )
    folds = collect_by_key(stratified_folds(cohort)["patient", "fold"])
    bags = build_reference_bags(odd)
    assert {k: row[:2] for k, row in oof_predictions.items()} == {
        k: (folds[k], bags[k][0]) for k in bags
    }
    assert folders.fold_predictions([run]).count() == len(bags)

    def load_fold_weights(run_name, fold):
        folder = tmp_path / run_name / f"fold{fold}" / "attention_mil-driver"
        return load_saved_weights(odd, folder / "model.parquet")

    weights_by_fold = {fold: load_fold_weights(run, fold) for fold in (1, 2, 3)}
    for patient, (_, tiles) in bags.items():
        expected_probs = brute_force.class_probabilities(
            weights_by_fold[folds[patient]], np.array([*tiles.values()])
        )
        assert oof_predictions[patient][2:] == pytest.approx(expected_probs)

    held_out_slides = [
        slide_id
        for slide_id, patient, *_ in collect_rows(cohort)
        if folds[patient] == 1
    ]
    train_features = features.where(~features["slide"].isin(held_out_slides))
    [other_run] = train.train_folds(
        cohort, train_features, extractor, folders, {"other": settings}
    ).runs
    brute_force.assert_same_arrays(
        load_fold_weights(other_run, 1), weights_by_fold[1], tolerance=1e-9
    )
    assert not np.allclose(
        load_fold_weights(other_run, 2)["head_w"], weights_by_fold[2]["head_w"]
    )


def test_held_out_predictions_avoid_shuffle_and_are_independent_of_partitioning(
    planted, monkeypatch
):
    settings = replace(
        SHORT_TRAINING_SETTINGS, patients_per_step=2, patients_per_task=2
    )
    results = []
    model = settings.fresh_model("m", planted.extractors["vit_large"])
    for task_bytes in (bag_parts.TASK_BYTES, 1):
        monkeypatch.setattr(bag_parts, "TASK_BYTES", task_bytes)
        with stored_bag_parts(*inputs(planted), settings, folds=2) as parts:
            trials = train_trials(
                parts, [Trial(model, settings, fold) for fold in (1, 2)]
            )
            scores = predict_held_out(parts, trials)["patient", "y_pred1"]
            assert count_shuffled_rows(scores) == 0
            results.append(collect_by_key(scores))
    assert (
        parts.n_partitions > 32
        and results[0].keys() == build_reference_bags(planted).keys()
    )
    assert results[0] == pytest.approx(results[1], rel=1e-9)


def test_failed_evaluation_preserves_models_and_predictions(
    odd, tmp_path, monkeypatch, log
):
    monkeypatch.setattr(train, "evaluate_runs", lambda *_: 1 / 0)
    folders = RunFolders(odd.spark, str(tmp_path))
    result = train.cross_validate(
        *inputs(odd), folders, replace(SHORT_TRAINING_SETTINGS, epochs=1), folds=2
    )
    assert result.evaluation is None and "evaluate it again" in log.text
    assert (
        folders.pooled(result.runs).count()
        == result.n_patients
        == len(build_reference_bags(odd))
    )
    assert len(list(tmp_path.glob("*/fold*/*/model.parquet"))) == 2


def test_rejects_incompatible_trial_settings_and_unknown_architecture(odd, tmp_path):
    folders = RunFolders(odd.spark, str(tmp_path))
    with pytest.raises(ValueError, match="rate and decay only"):
        train.train_folds(
            *inputs(odd),
            folders,
            {
                "a": SHORT_TRAINING_SETTINGS,
                "b": replace(SHORT_TRAINING_SETTINGS, epochs=9),
            },
        )
    with pytest.raises(ValueError, match="Unknown model"):
        TrainingSettings(architecture="forest")


@pytest.mark.parametrize("model", ["mil", "clam_sb", "clam_mb", "transmil"])
def test_every_architecture_meets_held_out_auc_threshold(planted, model):
    predictions = collect_by_key(
        QUERIES[f"cross_validate_{model}"](planted.spark, planted.folder)
    )
    _, labels, probs_0, probs_1 = np.array(list(predictions.values())).T
    assert predictions.keys() == build_reference_bags(planted).keys()
    assert probs_0 + probs_1 == pytest.approx(1)
    assert brute_force.auc(labels, probs_1) >= 0.85


def test_final_model_scores_labelled_and_unlabelled_patients(shared):
    predictions = collect_by_key(
        QUERIES["train_final_model"](shared.spark, shared.folder)
    )
    unlabelled = collect_by_key(
        QUERIES["score_unlabelled_patients"](shared.spark, shared.folder)
    )
    expected = {
        patient: (label, len(tiles))
        for patient, (label, tiles) in build_reference_bags(shared).items()
    }
    labels, _, scores = zip(*(predictions[patient] for patient in expected))
    expected |= {patient: (None, row[0]) for patient, row in unlabelled.items()}
    assert {patient: row[:2] for patient, row in predictions.items()} == expected
    assert brute_force.auc(labels, scores) >= 0.8


def test_hyperparameter_sweep_flags_best_run(shared, tmp_path):
    folders = RunFolders(shared.spark, str(tmp_path))
    sweep = train.sweep_hyperparameters(
        *inputs(shared), folders, [1e-4, 5e-2], [1e-5, 1e-2], SHORT_TRAINING_SETTINGS
    )
    rows = sorted(
        sweep.collect(), key=lambda row: (-row.oof_auc, row.peak_rate, row.weight_decay)
    )
    assert [row.is_best for row in rows] == [True, False, False, False]
    [sweep_path] = tmp_path.glob("_sweeps/*.parquet")
    assert sorted(shared.spark.read.parquet(str(sweep_path)).collect()) == sorted(rows)
    for row in rows:
        [summary_path] = tmp_path.glob(
            f"*rate{row.peak_rate}_decay{row.weight_decay}/summary.json"
        )
        labels, scores = zip(
            *collect_rows(
                folders.pooled([summary_path.parent.name])["y_true", "y_pred1"]
            )
        )
        assert (row.n_patients, row.n_driver) == (len(labels), sum(labels))
        assert row.oof_auc == pytest.approx(brute_force.auc(labels, scores))
        assert row.oof_auprc == pytest.approx(
            brute_force.average_precision(labels, scores)
        )


def test_extractors_are_compared_on_the_same_patients_and_folds(odd, tmp_path):
    folders = RunFolders(odd.spark, str(tmp_path))
    comparison = collect_by_key(
        train.compare_extractors(
            *inputs(odd)[:2], odd.extractors, folders, SHORT_TRAINING_SETTINGS
        )
    )
    assert comparison["vit_giant"][:4] == (7, 7, 4, 16) and comparison["vit_large"][
        :4
    ] == (7, 7, 4, 167)
    first_folds, second_folds = (
        collect_by_key(folders.pooled([run])["patient", "fold"])
        for run in folders.runs()
    )
    assert first_folds == second_folds


def test_sweep_and_comparison_queries_meet_held_out_auc_threshold(planted):
    sweep = QUERIES["mil_option_sweep"](planted.spark, planted.folder).collect()
    [best_run] = [row for row in sweep if row.is_best]
    assert len(sweep) == 6 and best_run.oof_auc == max(row.oof_auc for row in sweep)
    comparison = QUERIES["extractor_comparison"](
        planted.spark, planted.folder
    ).collect()
    assert sorted(row.extractor for row in comparison) == ["vit_giant", "vit_large"]
    for row in (best_run, *comparison):
        assert (
            min(row.n_driver, row.n_patients - row.n_driver) >= 30
            and row.oof_auc >= 0.75
        )


def test_fine_tune_query_matches_reference_loss_curve_over_twenty_epochs(odd):
    epochs, rates, losses = zip(
        *sorted(collect_rows(QUERIES["mil_fine_tune"](odd.spark, odd.folder)))
    )
    assert epochs == tuple(range(21)) and (rates[0], rates[6]) == (
        None,
        pytest.approx(1e-4),
    )
    expected, _ = brute_force.fine_tune(
        odd.models["large_a"].weights, build_reference_bags(odd), rates[1:]
    )
    assert losses == pytest.approx(expected, rel=1e-10)


def test_study_from_folder_uses_only_active_sources(planted):
    active_slides = planted["slide_listing"].where(
        f"gcs_path LIKE '%{ARCHIVE}/lung_main/%'"
    )
    cohort = training_cohort(
        build_annotations(active_slides, planted.reports()), True, dx_only=True
    )
    labels, folds = np.array(collect_rows(stratified_folds(cohort)["y_true", "fold"])).T
    _, features, extractor = inputs(planted)
    bags = brute_force.patient_bags(
        collect_rows(cohort), collect_rows(features), extractor
    )
    rows = sorted(QUERIES["study_from_folder"](planted.spark, planted.folder).collect())
    assert [row.fold for row in rows] == [1, 2, 3]
    for row in rows:
        train_labels = labels[folds != row.fold]
        held_out_labels = labels[folds == row.fold]
        assert row[1:6] == (
            len(train_labels),
            train_labels.sum(),
            len(held_out_labels),
            held_out_labels.sum(),
            False,
        )
        assert (row.n_slides, row.n_scored) == (cohort.count(), len(bags))
        assert min(row.fold_auc, row.oof_auc) >= 0.75
