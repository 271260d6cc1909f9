"""A resumed training run produces exactly the same results as an uninterrupted run."""

from dataclasses import replace

import numpy as np
import pytest

from histomill.jobs import resumable, train
from histomill.jobs.resumable import ResumableTraining
from histomill.models.bags import flatten_weights
from histomill.models.optimiser import TrainingSettings
from histomill.operators import training
from histomill.operators.bag_parts import stored_bag_parts
from histomill.operators.training import Trial
from histomill.sources.files import Folder
from histomill.sources.runs import RunFolders
from tests.test_mini_batches import make_synthetic_cohort

EXACT = TrainingSettings(epochs=4, peak_rate=0.05, steps_per_epoch=2)
MINI_BATCHES = TrainingSettings(
    epochs=4,
    peak_rate=0.05,
    patients_per_step=3,
    patients_per_task=12,
    merge_momentum=0.5,
)


class SimulatedKill(BaseException):
    """Simulates a process kill, which skips error cleanup."""


class EpochRecorder:
    """Records executed epochs and injects the errors scheduled by epoch in `due`."""

    def __init__(self, monkeypatch):
        self.taken, self.due = [], {}
        for name in ("_epoch_of_mini_batches", "_epoch_of_exact_steps"):
            monkeypatch.setattr(training, name, self._watched(getattr(training, name)))

    def _watched(self, run_epoch):
        def wrapper(parts, trials, epoch):
            if epoch in self.due:
                raise self.due.pop(epoch)
            self.taken.append(epoch)
            return run_epoch(parts, trials, epoch)

        return wrapper


@pytest.fixture
def epochs(monkeypatch) -> EpochRecorder:
    return EpochRecorder(monkeypatch)


@pytest.mark.parametrize(
    ("settings", "keep_all"), [(EXACT, False), (MINI_BATCHES, True)]
)
def test_resumed_training_matches_uninterrupted_run(
    odd, tmp_path, monkeypatch, epochs, settings, keep_all
):
    monkeypatch.setattr(resumable, "SECONDS_PER_SNAPSHOT", 0)
    cohort = make_synthetic_cohort(odd, 24)
    root = Folder(odd.spark, str(tmp_path))
    trials = [
        Trial(settings.fresh_model("m", cohort[2]), settings, fold) for fold in (1, 2)
    ]
    with stored_bag_parts(*cohort, settings, folds=2) as parts:
        for epochs.due in ({1: SimulatedKill}, {3: SimulatedKill}):
            with pytest.raises(SimulatedKill):
                ResumableTraining(root, parts, trials, keep_all).run()
        [snapshot_dir] = tmp_path.glob("_snapshots/*")
        (snapshot_dir / "000004-torn").mkdir()
        (snapshot_dir / "000004-torn/000000.npz").write_bytes(b"cut short for the test")
        existing_snapshots = sorted(snapshot_dir.iterdir())

        resumed_run = ResumableTraining(root, parts, trials, keep_all)
        epoch_results = resumed_run.run()
        resumed_run.discard()
        assert (
            epochs.taken == [0, 1, 2, 3]
            and sorted(snapshot_dir.iterdir()) == existing_snapshots
        )
        expected_results = list(training.train_by_epoch(parts, trials))[
            0 if keep_all else -1 :
        ]
    for actual, expected in zip(
        sum(epoch_results, []), sum(expected_results, []), strict=True
    ):
        assert (actual.epochs, actual.losses) == (expected.epochs, expected.losses)
        assert np.array_equal(
            flatten_weights(actual.model.weights),
            flatten_weights(expected.model.weights),
        )


def test_failed_run_resumes_only_with_same_bags_and_settings(
    odd, tmp_path, epochs, log
):
    cohort, vectors, extractor = make_synthetic_cohort(odd, 24)
    folders = RunFolders(odd.spark, str(tmp_path))
    settings = replace(MINI_BATCHES, epochs=2)

    def train_and_record_epochs(vectors, settings) -> list[int]:
        epochs.taken = []
        train.train_final_model(cohort, vectors, extractor, folders, settings)
        return epochs.taken

    epochs.due = {1: OSError("on purpose")}
    with pytest.raises(OSError, match="on purpose"):
        train_and_record_epochs(vectors, settings)
    modified_features = "if(slide = '7', array(0F, 0F, 0F, 1F), features) AS features"
    assert train_and_record_epochs(
        vectors.selectExpr("* EXCEPT (features)", modified_features), settings
    ) == [0, 1]
    assert train_and_record_epochs(vectors, replace(settings, weight_decay=0.1)) == [
        0,
        1,
    ]
    assert train_and_record_epochs(vectors.repartition(3), settings) == [1]
    assert "Resuming after epoch 1" in log.text
