"""Tests for the contents of bag parts and the data shuffled to build them."""

import numpy as np
import pytest

from histomill.functions.sql import seeded_hash
from histomill.models.optimiser import TrainingSettings
from histomill.operators import joins
from histomill.operators.bag_parts import build_bag_parts
from histomill.operators.tiles import TILE_KEY
from tests.support import (
    final_plan,
    collect_by_key,
    collect_rows,
    count_shuffled_rows,
    table,
)

SETTINGS = TrainingSettings(bag_size=64)
COHORT_SCHEMA = "slide string, patient string, driver int"


def parts_of(tables, cohort, vectors):
    cohort = table(tables.spark, COHORT_SCHEMA, cohort)
    return build_bag_parts(cohort, vectors, tables.extractors["vit_large"], SETTINGS)


def make_tile_vectors(spark, n_tiles, slide_expr):
    features_expr = "array(float(id), 0F, 1F, 2F) AS features"
    key_exprs = (
        f"{slide_expr} AS slide",
        "'vit_large' AS extractor",
        "int(id) AS grid_x",
        "0 AS grid_y",
    )
    return spark.range(0, n_tiles, 1, 2).selectExpr(*key_exprs, features_expr)


@pytest.mark.usefixtures("any_size")
def test_parts_contain_distinct_tiles_in_hash_order_regardless_of_partitioning(odd):
    cohort = [("a", "p", 1), ("b", "p", 0), ("c", "q", 0)]
    rows = [
        (s, "vit_large", x, 0, [x, ord(s), 0.0, 1.0]) for s in "abcd" for x in range(70)
    ]
    rows += [("c", "vit_large", 3, 0, [3.0, -1.0, 0.0, 1.0])]
    rows += rows[::3] + rows[-1:] * 20
    vectors = table(odd.spark, "tile_features", rows)
    hashed_rows = collect_rows(
        vectors.selectExpr(seeded_hash(SETTINGS.seed, *TILE_KEY), "features", "slide")
    )
    patient_info_by_slide, expected = {
        "a": ("p", 1, 2),
        "b": ("p", 1, 2),
        "c": ("q", 0, 1),
    }, {}
    for tile_hash, features, slide in sorted(
        {(h, tuple(f), s) for h, f, s in hashed_rows if s in patient_info_by_slide}
    ):
        patient, label, n_parts = patient_info_by_slide[slide]
        expected.setdefault(
            (patient, label, 0, tile_hash % n_parts, n_parts), []
        ).append(features)
    expected = {
        key: (len(tiles), np.array(tiles, "<f4").tobytes())
        for key, tiles in expected.items()
    }
    for repartitioned in (vectors.coalesce(1), vectors.repartition(7)):
        assert collect_by_key(parts_of(odd, cohort, repartitioned), 5) == expected


def test_vectors_are_packed_without_collect_set(odd):
    parts = parts_of(odd, [("a", "p", 1)], make_tile_vectors(odd.spark, 100, "'a'"))
    assert "collect_set" not in final_plan(parts)


def test_tiles_are_deduplicated_before_shuffle(odd):
    duplicates = (
        make_tile_vectors(odd.spark, 1, "'a'")
        .crossJoin(odd.spark.range(5000))
        .drop("id")
    )
    parts = parts_of(odd, [("a", "p", 1)], duplicates)
    assert count_shuffled_rows(parts) < 100 and collect_rows(
        parts.select("n_tiles")
    ) == [(1,)]


def test_non_cohort_slides_are_not_shuffled_when_cohort_exceeds_broadcast_limit(
    odd, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1)
    cohort = [(str(n), f"p{n}", n % 2) for n in range(10)]
    parts = parts_of(
        odd, cohort, make_tile_vectors(odd.spark, 10_000, "string(id DIV 10)")
    )
    assert count_shuffled_rows(parts) < 1000
    assert collect_by_key(parts.select("patient", "n_tiles")) == {
        patient: 10 for _, patient, _ in cohort
    }
