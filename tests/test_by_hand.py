"""Test reports and metrics against hand-computed values for a small synthetic study."""

import math

from histomill.plans.catalogue import QUERIES
from tests import odd_study
from tests.odd_study import bag_path, day, listing_row, patient, slide
from tests.support import assert_same_rows, collect_rows, write_study
from tests.test_definitions import check_concurrently

# (patient, label, score) rows per fold. Odd-numbered patients are from site B1, the rest from A1.
FOLDS = {
    1: [(1, 1, 0.9), (2, 0, 0.6), (4, 1, 0.4), (9, None, 0.5)],
    3: [(3, 1, 0.7), (2, 0, 0.4), (5, 0, 0.2), (7, 0, 0.1)],
}

TABLES = {
    "slide_listing": [
        *(listing_row(slide(n)) for n in (1, 2, 3, 6)),
        listing_row(slide(1, kind="TS1")),
        listing_row(slide(1), "exon_cases", size=7),
        listing_row(slide(1), "exon_cases", size=8),
    ],
    "driver_mutations": [(1, patient(1), "LUAD", "L1R", "Point", None)],
    "other_mutations": [
        (n, patient(1), "LUSC", "A2V", "Missense", None) for n in (1, 2)
    ],
    "wild_type_patients": [(n, patient(n)) for n in (2, 3, 6)],
    "tile_features": [
        (slide(1), "vit_large", 0, 0, [3.0, 0.0, 0.0, 0.0]),
        (slide(1), "vit_large", 1, 0, [1.0, 0.0, 0.0, 0.0]),
        (slide(2), "vit_large", 0, 0, [0.0] * 4),
        (slide(2), "vit_large", 1, 0, None),
        (slide(3), "vit_large", 0, 0, [1.0, 0.0, 0.0, 0.0]),
    ],
    "store_files": [
        (bag_path(slide(1)), 40, day(1)),
        (bag_path(slide(2)), 30, day(1)),
        (bag_path(slide(3)), 20, day(1)),
        (bag_path(slide(3)), 0, day(2)),
        (bag_path("orphan"), 5, day(1)),
    ],
    "fold_predictions": [
        ("run", f"fold{fold}/predictions.parquet", patient(n), label, 1 - score, score)
        for fold, rows in FOLDS.items()
        for n, label, score in rows
    ],
    "extractors": odd_study.TABLES["extractors"][:1],
    # Attention is uniform, so each bag's log-odds equal the mean of its first feature: 2, 0 and 1.
    "mil_models": [
        (
            "large_a",
            "vit_large",
            [[0.0] * 4],
            [0.0],
            [0.0],
            [[0.0] * 4, [1, 0, 0, 0]],
            [0.0, 0.0],
        )
    ],
}

DRIVER_LOSS = math.log(1 + math.exp(-2))
OTHER_LOSSES = math.log(2) + math.log(1 + math.e)


def roc_rows(curve: str, *points: tuple) -> list[tuple]:
    return [
        ("run", curve, n, *point) for n, point in enumerate([(None, 0.0, 0.0), *points])
    ]


def pr_rows(curve: str, baseline: float, *points: tuple) -> list[tuple]:
    return [
        ("run", curve, n, *p, baseline)
        for n, p in enumerate([(None, 0.0, 1.0), *points])
    ]


EXPECTED = {
    "duplicate_slide_files": [
        (
            listing_row(slide(1), "exon_cases")[0],
            "exon_cases",
            slide(1),
            8,
            listing_row(slide(1))[0],
            "lung_main",
        )
    ],
    "label_conflicts": [(patient(1), 1, 2, 0, "LUAD, LUSC", "driver")],
    "class_weights": [(0, 3, 3, 2 / 3), (1, 1, 2, 2.0)],
    "extraction_progress": [("vit_large", "lung_main", 5, 2, 1, 2, 70)],
    "bag_store_audit": [
        ("vit_large", slide(1), 40, 2, 0, True, True),
        ("vit_large", slide(2), 30, 1, 1, True, False),
        ("vit_large", slide(3), 0, 1, 0, True, False),
        ("vit_large", "orphan", 5, 0, 0, False, False),
    ],
    "mil_validation_loss": [
        (
            "large_a",
            3,
            1,
            (DRIVER_LOSS + OTHER_LOSSES) / 3,
            DRIVER_LOSS / 2 + OTHER_LOSSES / 4,
        )
    ],
    # Fold 2 is missing, patient 2 leaks across folds, patient 3 has a stale label,
    # and patient 6 has no prediction.
    "run_integrity_audit": [("run", 2, 1, 7, 1, 1, 1, 1)],
    "held_out_threshold_metrics": [
        ("run", 1, 0.7, 3, 2 / 3, 0.5, 1.0),
        ("run", 3, 0.4, 4, 2 / 3, 1.0, 2 / 3),
    ],
    "site_metrics": [
        ("run", "A1", 3, 1, 1.4 / 3, 0.25, 1 / 3),
        ("run", "B1", 4, 2, 0.475, 1.0, 1.0),
    ],
    "roc_curves": [
        *roc_rows(
            "oof",
            *[(0.9, 0.0, 1 / 3), (0.7, 0.0, 2 / 3), (0.6, 0.25, 2 / 3)],
            *[(0.4, 0.5, 1.0), (0.1, 1.0, 1.0)],
        ),
        *roc_rows("fold1", (0.9, 0.0, 0.5), (0.6, 1.0, 0.5), (0.4, 1.0, 1.0)),
        *roc_rows("fold3", (0.7, 0.0, 1.0), (0.1, 1.0, 1.0)),
    ],
    "pr_curves": [
        *pr_rows(
            "oof",
            3 / 7,
            *[(0.9, 1 / 3, 1.0), (0.7, 2 / 3, 1.0), (0.6, 2 / 3, 2 / 3)],
            *[(0.4, 1.0, 0.6), (0.2, 1.0, 0.5), (0.1, 1.0, 3 / 7)],
        ),
        *pr_rows("fold1", 2 / 3, (0.9, 0.5, 1.0), (0.6, 0.5, 0.5), (0.4, 1.0, 2 / 3)),
        *pr_rows(
            "fold3",
            0.25,
            (0.7, 1.0, 1.0),
            (0.4, 1.0, 0.5),
            (0.2, 1.0, 1 / 3),
            (0.1, 1.0, 0.25),
        ),
    ],
}


def test_queries_match_hand_computed_values(spark, tmp_path, subtests):
    folder = write_study(tmp_path, TABLES)

    def check_query(name):
        assert_same_rows(collect_rows(QUERIES[name](spark, folder)), EXPECTED[name])

    check_concurrently(EXPECTED, check_query, subtests)
