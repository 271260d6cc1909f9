from collections import Counter

import numpy as np
import pytest

from histomill.models.optimiser import TrainingSettings
from histomill.operators import attention
from histomill.operators.bags import capped_bags, filter_slides_with_all_extractors
from tests import brute_force
from tests.odd_study import SPECIAL_CHARS_SLIDE, patient, slide
from tests.support import collect_by_key, collect_rows, table


def expected_patient_bags(tables):
    rows = collect_rows(tables.training_cohort()), collect_rows(tables["tile_features"])
    return brute_force.patient_bags(*rows, tables.extractors["vit_large"])


@pytest.mark.parametrize(("study", "bag_size"), [("shared", 512), ("odd", 3)])
def test_only_oversized_bags_are_downsampled(request, study, bag_size):
    tables = request.getfixturevalue(study)
    inputs = (
        tables.training_cohort(),
        tables["tile_features"],
        tables.extractors["vit_large"],
    )
    sampled_tiles = collect_by_key(capped_bags(*inputs, bag_size), 3)
    bags = expected_patient_bags(tables)
    sizes = Counter(patient_id for patient_id, _ in sampled_tiles.values())
    assert sizes == {
        patient_id: min(len(tiles), bag_size) for patient_id, (_, tiles) in bags.items()
    }
    assert max(len(tiles) for _, tiles in bags.values()) > bag_size
    assert all(
        features == bags[patient_id][1][key].tolist()
        for key, (patient_id, features) in sampled_tiles.items()
    )


def test_sampling_is_uniform_and_depends_only_on_seed(odd, request):
    cohort = table(
        odd.spark, "slide string, patient string", [("s0", "p"), ("s1", "p")]
    )
    features_df = odd.spark.range(4000).selectExpr(
        "if(id < 1000, 's0', 's1') slide",
        "'vit_large' extractor",
        "int(id % 50) grid_x",
        "int(id DIV 50) grid_y",
        "array_repeat(1F, 4) features",
    )

    def sample_tiles(df, seed=42):
        return set(
            collect_by_key(
                capped_bags(cohort, df, odd.extractors["vit_large"], 512, seed), 3
            )
        )

    baseline = sample_tiles(features_df)
    assert 95 <= sum(name == "s0" for name, _, _ in baseline) <= 160
    assert sample_tiles(features_df, seed=1) != baseline
    request.getfixturevalue("as_if_huge")
    assert (
        sample_tiles(
            features_df.union(features_df.where("slide = 's0'")).repartition(7)
        )
        == baseline
    )


def test_filters_to_slides_with_features_from_all_extractors(odd):
    filtered_df = filter_slides_with_all_extractors(
        odd.training_cohort(), odd["tile_features"], list(odd.extractors)
    )
    assert set(collect_by_key(filtered_df)) == {slide(n) for n in (1, 2, 4, 5, 6, 7, 8)}


@pytest.mark.parametrize("name", ["large_a", "large_sharp"])
def test_scores_and_pooled_vectors_match_reference(odd, name):
    model = odd.models[name]
    inputs = (odd.training_cohort(), odd["tile_features"])
    expected = {
        patient_id: brute_force.class_probabilities(
            model.weights, np.array([*tiles.values()])
        )
        for patient_id, (_, tiles) in expected_patient_bags(odd).items()
    }
    scores = attention.score_patients(*inputs, [model])["patient", "y_pred0", "y_pred1"]
    brute_force.assert_same_arrays(collect_by_key(scores), expected, tolerance=1e-9)
    pooled = collect_by_key(
        attention.attention_pool(*inputs, model)["patient", "pooled"]
    )
    probabilities = {
        patient_id: brute_force.class_probabilities(model.weights, np.array([vector]))
        for patient_id, vector in pooled.items()
    }
    brute_force.assert_same_arrays(probabilities, expected, tolerance=1e-9)


def test_attention_scoring_rejects_unsupported_architectures(odd):
    model = TrainingSettings("clam_sb", hidden=4).fresh_model(
        "clam", odd.extractors["vit_large"]
    )
    with pytest.raises(TypeError, match="predict"):
        attention.score_slides(odd["tile_features"], model)


def test_attention_weights_sum_to_one_with_large_logits(odd):
    weights = attention.compute_attention_weights(
        odd["tile_features"], odd.models["large_sharp"]
    )
    assert weights.selectExpr("max(abs(logit))").first()[0] > 1000
    sums = collect_by_key(weights.groupBy("slide").sum("attention"))
    assert list(sums.values()) == pytest.approx([1] * len(sums))
    assert sums[slide(1, kind="BS1")] == 1


@pytest.mark.usefixtures("any_size")
def test_top_tiles_break_ties_by_slide_and_position(odd):
    inputs = odd.training_cohort(), odd["tile_features"], odd.models["large_a"]
    top_tiles = attention.select_top_tiles(*inputs, per_patient=99)
    ranked_tiles = [
        row[2:5] for row in sorted(collect_rows(top_tiles)) if row[0] == patient(2)
    ]
    tied_tiles = [
        (name, 9 - y, y) for name in (SPECIAL_CHARS_SLIDE, slide(2)) for y in range(3)
    ]
    start = ranked_tiles.index(tied_tiles[0])
    assert ranked_tiles[start : start + 6] == tied_tiles
