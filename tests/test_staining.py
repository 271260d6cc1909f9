import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histomill.functions import palettes, reinhard
from histomill.functions.numerics import weighted_percentiles
from histomill.functions.palettes import Palette
from histomill.operators import staining
from tests import brute_force
from tests.odd_study import slide
from tests.support import collect_by_key, collect_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(params=["shared", "odd", "odd as_if_huge"])
def tiles(request):
    study, *_ = map(request.getfixturevalue, request.param.split())
    return study["slide_tiles"]


def test_stain_fits_match_whole_slide_reference(tiles):
    pixels_by_slide = brute_force.slide_pixels(
        brute_force.good_tiles(collect_rows(tiles))
    )
    actual = collect_by_key(staining.fit_macenko_stains(tiles))
    assert actual.keys() == pixels_by_slide.keys()
    for name, pixels in pixels_by_slide.items():
        n_stained, stains, maxima = brute_force.macenko_fit(pixels)
        if stains is None:
            assert actual[name] == (n_stained, *[None] * 8)
        else:
            assert actual[name] == pytest.approx(
                (n_stained, *stains.ravel(), *maxima), rel=1e-7
            )


@pytest.mark.parametrize("method", ["macenko", "reinhard"])
def test_normalised_bytes_match_whole_slide_reference(tiles, method):
    expected = brute_force.NORMALISERS[method](
        brute_force.good_tiles(collect_rows(tiles))
    )
    actual = collect_by_key(
        staining.normalise_tiles(tiles, method).drop("normalised"), 3
    )
    assert actual == {
        key: (len(tile), tile.tobytes()) for key, tile in expected.items()
    }


@pytest.mark.parametrize("method", staining.NORMALISERS)
def test_prepare_tiles_fits_on_all_tiles_and_returns_only_tissue(odd, method):
    valid_tiles = brute_force.good_tiles(collect_rows(odd["slide_tiles"]))
    expected = brute_force.NORMALISERS[method](valid_tiles)
    actual = collect_by_key(
        staining.prepare_tiles(odd["slide_tiles"], method).drop("tile_px"), 3
    )
    assert actual == {
        key: expected[key].tobytes() for key in brute_force.tissue_keys(valid_tiles)
    }


def test_slides_without_two_stains_are_flagged(odd):
    flags = staining.normalise_tiles(odd["slide_tiles"], "macenko")[
        "slide", "normalised"
    ]
    is_normalised = collect_by_key(flags.distinct())
    assert is_normalised[slide(1)]
    assert not any(
        is_normalised[name] for name in (slide(10), slide(11), slide(12), "one stain")
    )


def test_task_summary_buffer_is_bounded_for_many_slides(spark, monkeypatch):
    original_sharded = staining._sharded

    def checked_sharded(summaries):
        if sum(map(len, summaries.values())) > 5000:
            raise MemoryError("too many summaries are held")
        return original_sharded(summaries)

    monkeypatch.setattr(staining, "_sharded", checked_sharded)
    tiles = spark.range(0, 12_000, numPartitions=1).selectExpr(
        *[
            "string(id % 6000) AS slide",
            "int(id) AS grid_x",
            "0 AS grid_y",
            "1 AS tile_px",
        ],
        "unhex(if(id < 6000, '101010', 'F0F0F0')) AS pixels",
    )
    assert collect_by_key(staining.compute_otsu_thresholds(tiles)) == {
        str(n): (2, 16, 0.5) for n in range(6000)
    }


def test_unknown_normalisation_method_raises(odd):
    with pytest.raises(ValueError, match="vahadane"):
        staining.normalise_tiles(odd["slide_tiles"], "vahadane")


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(1, 300)), min_size=1))
def test_weighted_percentiles_match_numpy_on_repeated_values(pairs):
    values, counts = np.array(pairs).T
    expected = np.percentile(values.repeat(counts), [0, 1, 99, 100])
    assert weighted_percentiles(values, counts, 0, 1, 99, 100) == pytest.approx(
        expected, abs=1e-9
    )


def test_merged_partial_palettes_match_full_palette(monkeypatch):
    monkeypatch.setattr(palettes, "_MERGE_AT_ENTRIES", 50)
    pixels = np.random.default_rng(0).integers(253, 256, (90_000, 3), dtype=np.uint8)
    partials = (
        Palette.from_bytes(*Palette.of(chunk).to_bytes())
        for chunk in np.split(pixels, 9)
    )
    assert Palette.merge(partials).to_bytes() == Palette.of(pixels).to_bytes()


def test_palette_shards_are_balanced_and_disjoint():
    palette = Palette.of(
        np.random.default_rng(0).integers(0, 256, (90_000, 3), dtype=np.uint8)
    )
    shards = dict(palette.split(16))
    assert (
        max(len(shard.codes) for shard in shards.values())
        < 1.1 * len(palette.codes) / 16
    )
    assert sum(len(shard.codes) for shard in shards.values()) == len(palette.codes)
    assert Palette.merge(shards.values()).to_bytes() == palette.to_bytes()


def test_merged_partial_moments_match_full_moments():
    pixels = np.sort(
        np.random.default_rng(0).integers(0, 256, (900, 3), dtype=np.uint8), axis=0
    )
    partials = (reinhard.moments(Palette.of(chunk)) for chunk in np.split(pixels, [99]))
    assert reinhard.merge_moments(*partials) == pytest.approx(
        reinhard.moments(Palette.of(pixels)), rel=1e-12
    )
