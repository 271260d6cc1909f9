"""Tests for warm-starting classifier heads from a linear probe of the training bags."""

import numpy as np
import pytest

from histomill.models.linear_probe import MAX_LOG_ODDS, ClassSpread
from histomill.models.optimiser import ARCHITECTURES, TrainingSettings
from histomill.operators.bag_parts import stored_bag_parts
from histomill.operators.training import Trial, predict_held_out, warm_start_trials
from tests import brute_force
from tests.support import collect_by_key
from tests.test_training import inputs, build_reference_bags


@pytest.fixture(scope="module")
def parts(planted):
    with stored_bag_parts(
        *inputs(planted), TrainingSettings(), folds=2
    ) as stored_parts:
        yield stored_parts


def make_warm_started_trials(planted, parts, architecture: str) -> list[Trial]:
    settings = TrainingSettings(architecture)
    model = settings.fresh_model("m", planted.extractors["vit_large"])
    return warm_start_trials(parts, [Trial(model, settings, fold) for fold in (1, 2)])


def power_sums(*classes: np.ndarray) -> np.ndarray:
    return np.array(
        [[(values**power).sum(axis=0) for power in range(3)] for values in classes]
    )


def test_head_matches_linear_discriminant_of_training_fold_mean_vectors(planted):
    with stored_bag_parts(
        *inputs(planted), TrainingSettings(bag_size=None), folds=2
    ) as full_bag_parts:
        trials = make_warm_started_trials(planted, full_bag_parts, "attention_mil")
        fold_by_patient = collect_by_key(full_bag_parts.rows["patient", "fold"])
        bags = build_reference_bags(planted)
    for trial in trials:
        train_bags = [
            bag
            for patient, bag in bags.items()
            if fold_by_patient[patient] != trial.held_out
        ]
        classes = [
            np.array([np.mean([*t.values()], 0) for y, t in train_bags if y == c])
            for c in (0, 1)
        ]
        neg_mean, pos_mean = (means.mean(axis=0) for means in classes)
        within_var = np.mean([means.var(axis=0) for means in classes], axis=0)
        total_var = within_var + (pos_mean - neg_mean) ** 2 / 4
        sampling_var = within_var * sum(1 / (len(means) - 1) for means in classes)
        direction, separation = (pos_mean - neg_mean) / total_var, (
            ((pos_mean - neg_mean) ** 2 - sampling_var) / total_var
        ).sum()
        projected_var = np.mean([(means @ direction).var() for means in classes])
        expected_head = (
            direction
            * separation
            / (projected_var + separation**2 / (2 * MAX_LOG_ODDS))
        )
        weights = trial.model.weights
        assert np.diff(weights["head_w"], axis=0)[0] == pytest.approx(
            expected_head, rel=1e-6
        )
        assert np.diff(weights["head_b"]) == pytest.approx(
            -expected_head @ (neg_mean + pos_mean) / 2, rel=1e-6
        )


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_warm_started_model_ranks_held_out_patients_before_training(
    planted, parts, architecture
):
    predictions = predict_held_out(
        parts, make_warm_started_trials(planted, parts, architecture)
    ).toArrow()
    labels = predictions["y_true"].to_numpy()
    scores = predictions["y_pred1"].to_numpy()
    assert brute_force.auc(labels, scores) >= 0.75 and np.ptp(scores) > 0.5


def test_class_separation_is_negligible_for_high_dimensional_noise_or_missing_class():
    rng = np.random.default_rng(0)
    noise = ClassSpread.of(power_sums(*(rng.normal(size=(n, 1024)) for n in (160, 40))))
    assert noise.honest_gap() < 0.1 * noise.direction() @ noise.gap
    single_class = ClassSpread.of(
        power_sums(rng.normal(3, size=(9, 4)), np.empty((0, 4)))
    )
    assert single_class.honest_gap() == 0 and not single_class.direction().any()
