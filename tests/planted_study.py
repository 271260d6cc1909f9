"""The edge-case study plus 120 synthetic patients whose labels are learnable from a few tiles."""

import numpy as np

from tests import odd_study
from tests.odd_study import WIDTHS, listing_row, patient, slide


def tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(11)
    rows_by_table = {
        name: list(base_rows) for name, base_rows in odd_study.TABLES.items()
    }
    for number in range(100, 220):
        is_driver = number % 3 == 0
        rows_by_table["slide_listing"].append(listing_row(slide(number)))
        if is_driver:
            rows_by_table["driver_mutations"].append(
                (number, patient(number), "LUAD", "L1R", "Point", None)
            )
        else:
            rows_by_table["wild_type_patients"].append((number, patient(number)))
        for extractor, feature_dim in WIDTHS.items():
            vectors = rng.normal(0, 0.5, (rng.integers(4, 25), feature_dim))
            vectors[: len(vectors) // 4, :2] += 2 * is_driver
            rows_by_table["tile_features"] += [
                (slide(number), extractor, x, 0, list(vector))
                for x, vector in enumerate(vectors)
            ]
    return rows_by_table
