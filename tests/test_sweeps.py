from dataclasses import replace

from histomill.operators import training
from histomill.operators.bag_parts import PartBatch, stored_bag_parts
from histomill.operators.training import Trial
from tests import brute_force
from tests.test_mini_batches import make_synthetic_cohort
from tests.test_training import SHORT_TRAINING_SETTINGS


def test_sweep_copies_bags_once_per_fold(odd, monkeypatch):
    cohort = make_synthetic_cohort(odd, 24)
    settings = replace(SHORT_TRAINING_SETTINGS, epochs=1, patients_per_step=3)
    model = settings.fresh_model("m", cohort[2])
    copy_count = odd.spark.sparkContext.accumulator(0)
    param_grid = [replace(settings, peak_rate=rate) for rate in (1e-3, 1e-2, 5e-2)]
    trials = [Trial(model, params, fold) for params in param_grid for fold in (1, 2)]
    original_bags = PartBatch.bags

    def counting_bags(*args):
        copy_count.add(1)
        return original_bags(*args)

    with stored_bag_parts(*cohort, settings, folds=2) as parts:
        individual_results = [training.train(parts, [trial])[0] for trial in trials]
        monkeypatch.setattr(PartBatch, "bags", counting_bags)
        sweep_results = training.train(parts, trials)
    assert copy_count.value == 2
    for expected, actual in zip(individual_results, sweep_results, strict=True):
        brute_force.assert_same_arrays(
            expected.model.weights, actual.model.weights, 1e-12
        )
