import pytest

from histomill.jobs import study
from histomill.operators import joins
from tests import brute_force
from tests.support import collect_rows, session_settings
from tests.test_extraction import SimulatedCrash, expected_vectors, get_pending_slides
from tests.test_scaling import get_shuffled_columns


def test_existing_bags_of_large_cohort_reach_training_without_shuffle(
    odd, tmp_path, monkeypatch
):
    extractor = odd.extractors["vit_large"]
    captured_args = []

    def capture_args_and_crash(cohort, vectors, *_):
        captured_args.extend([cohort, vectors])
        raise SimulatedCrash

    def get_tiles_by_patient(rows):
        bags = brute_force.patient_bags(collect_rows(captured_args[0]), rows, extractor)
        return {patient: set(tiles) for patient, (_, tiles) in bags.items()}

    monkeypatch.setattr(study, "train_folds", capture_args_and_crash)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with pytest.raises(SimulatedCrash):
        study.run_study(odd, str(tmp_path), extractor)
    vectors = captured_args[1].select(odd["tile_features"].columns)
    with session_settings(odd.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not any(
            "features#" in columns for columns in get_shuffled_columns(vectors)
        )

    new_vectors = expected_vectors(odd, "macenko")
    pending_slides = get_pending_slides(odd)
    expected = [
        row
        for row in collect_rows(odd["tile_features"])
        if row[0] not in pending_slides
    ]
    expected += [
        (name, "vit_large", x, y, list(vector))
        for (name, x, y), vector in new_vectors.items()
    ]
    assert (
        get_tiles_by_patient(collect_rows(vectors))
        == get_tiles_by_patient(expected)
        != {}
    )
