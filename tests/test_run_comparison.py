from itertools import combinations

import numpy as np
import pytest

from histomill.operators import ordering
from tests.support import collect_by_key, table

SCHEMA = "run string, fold int, patient string, y_true int, y_pred1 double"


def generate_random_runs():
    """Generate runs of varying score cardinality, each with some patients missing and labels flipped."""
    rng, runs = np.random.default_rng(0), {}
    for run_index, n_levels in enumerate([1, 3, 10, 10**9] * 2):
        labels, scores = (np.arange(90) % 3 == 0) ^ (rng.random(90) < 0.1), rng.random(
            90
        )
        scores = (np.floor(scores * n_levels) + 0.5) / n_levels
        patient_indices = np.flatnonzero(rng.random(90) < 0.9)
        runs[f"run {run_index}"] = {
            (f"p{n}", int(labels[n])): float(scores[n]) for n in patient_indices
        }
    return runs


def test_sort_slices_stay_small_with_skewed_scores(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1000)
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, 0.5D, id / 20000) AS score")
    sizes = collect_by_key(
        ordering.with_tie_slices(df, "score", 20_000).groupBy("slice").count()
    )
    assert max(n for slice_id, n in sizes.items() if slice_id % 2) == 10_000
    assert max(n for slice_id, n in sizes.items() if not slice_id % 2) < 1500
