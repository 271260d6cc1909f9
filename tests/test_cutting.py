"""Test tiling and direct feature extraction from slide files, using synthetic scans."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from histomill.cli import main
from histomill.functions.tiff import UnreadableScanError, read_scan
from histomill.jobs.audit_files import audit_slide_files
from histomill.jobs.predict import predict_from_files
from histomill.operators import cutting
from histomill.operators.cutting import cut_tiles, with_mounted_paths
from tests import brute_force
from tests.odd_study import ARCHIVE, day, patient, slide
from tests.pictures import encode_tiff, stained_scan
from tests.support import collect_by_key, collect_rows, table
from tests.test_images import random_image


def cut(spark, content, **tile_options):
    tiles_df = cut_tiles(table(spark, "slide_files", [("s", content)]), **tile_options)
    return collect_by_key(tiles_df["grid_x", "grid_y", "pixels"], 2)


def crop_tiles(image, size):
    coords = np.ndindex(image.shape[1] // size, image.shape[0] // size)
    return {
        (x, y): image[y * size :, x * size :][:size, :size].tobytes() for x, y in coords
    }


@pytest.mark.parametrize("block_px", [3, 16, 200])
def test_tiles_at_native_resolution_are_exact_crops(spark, block_px):
    image = random_image(47, 150)
    assert cut(spark, encode_tiff(image, 25.6, block_px), tile_px=5) == crop_tiles(
        image, 5
    )


@pytest.mark.parametrize(("mpp", "step_px"), [(0.2463, 519), (0.5, 256), (1.0071, 127)])
def test_tiles_cover_128_microns_at_any_resolution(spark, mpp, step_px):
    colours = random_image(1, 2)
    image = colours.repeat(step_px, axis=0).repeat(step_px, axis=1)
    expected = {(x, 0): colours[0, x].tobytes() * 256**2 for x in range(2)}
    assert cut(spark, encode_tiff(image, mpp, 240)) == expected


def test_only_tiles_overlapping_corrupt_block_have_null_pixels(spark):
    image = random_image(20, 20)
    corrupt_tiles = {(x, y): None for x in (1, 2) for y in (1, 2)}
    actual = cut(spark, encode_tiff(image, 25.6, 7, damaged=(4,)), tile_px=5)
    assert actual == crop_tiles(image, 5) | corrupt_tiles


def test_read_scan_raises_on_truncated_file():
    content = encode_tiff(random_image(4, 9), 0.25, 4)
    assert read_scan(pa.BufferReader(content))[:4] == (9, 4, 0.25, 4)
    for length in range(len(content) - 4):
        with pytest.raises(UnreadableScanError):
            read_scan(pa.BufferReader(content[:length]))


def test_retries_transient_read_error_and_skips_missing_file(
    spark, tmp_path, monkeypatch
):
    image = random_image(10, 20)
    read_span = cutting.read_span

    def fail_on_first_attempt(*span):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the mount is away, on purpose")
        return read_span(*span)

    monkeypatch.setattr(cutting, "read_span", fail_on_first_attempt)
    (tmp_path / "s.svs").write_bytes(encode_tiff(image, 25.6, 8))
    paths = [(name, f"gs://archive.example/{name}.svs") for name in ("s", "lost")]
    listing_df = table(spark, "slide string, gcs_path string", paths)
    tiles_df = cut_tiles(
        with_mounted_paths(listing_df, "gs://archive.example", str(tmp_path)), tile_px=5
    )
    assert collect_by_key(tiles_df["grid_x", "grid_y", "pixels"], 2) == crop_tiles(
        image, 5
    )


def test_downsampling_rounds_half_up(spark):
    image = np.zeros((2, 4, 3), np.uint8)
    image[0] = [[1], [1], [5], [5]]
    actual = cut(spark, encode_tiff(image, 64, 4), tile_px=1)
    assert actual == {(0, 0): bytes([1] * 3), (1, 0): bytes([3] * 3)}


def test_audit_classifies_invalid_files_and_records_quarantine_reasons(
    spark, tmp_path, log
):
    image = random_image(20, 30)
    valid_tiff = encode_tiff(image, 16, 8)

    def replace_tag_value(tag, old, new):
        return valid_tiff.replace(
            *(struct.pack("<HHII", tag, 4, 1, value) for value in (old, new))
        )

    unreadable = {
        "not_tiff": b"no image",
        "big_tiff": b"II+\0" + valid_tiff[4:],
        "broken_directory": valid_tiff[:-9],
        "other_compression": replace_tag_value(259, 8, 7),
        "not_rgb": replace_tag_value(262, 2, 6),
        "odd_blocks": replace_tag_value(323, 8, 16),
    }
    files = {
        "agrees": valid_tiff,
        "differs": valid_tiff,
        "null": None,
        "no bytes": b"",
        "unscaled": encode_tiff(image, None, 8, damaged=(0,)),
        "zero": encode_tiff(image, 0, 8),
        "small": encode_tiff(image, 0.5, 8),
        "coarse": encode_tiff(image, 500, 8),
        "off the grid": encode_tiff(image, 16, 8, damaged=(3, 11)),
    }
    recorded_mpp = {
        "agrees": 16.0,
        "differs": None,
        "unscaled": None,
        "zero": None,
        "not_tiff": 1.0,
    }
    scans_df = table(
        spark,
        "slide_scans",
        [(s, 30, 20, mpp, None) for s, mpp in recorded_mpp.items()],
    )
    files_df = table(spark, "slide_files", (files | unreadable).items())
    actual = collect_by_key(audit_slide_files(files_df, scans_df, str(tmp_path)))
    assert actual == {
        "agrees": ("ok", 30, 20, 16.0, 12, 0, True),
        "differs": ("ok", 30, 20, 16.0, 12, 0, False),
        **dict.fromkeys(["null", "no bytes"], ("empty", *[None] * 6)),
        "unscaled": ("no_mpp", 30, 20, None, 12, 1, True),
        "zero": ("no_mpp", 30, 20, 0.0, 12, 0, False),
        "small": ("no_tiles", 30, 20, 0.5, 12, 0, None),
        "coarse": ("no_tiles", 30, 20, 500.0, 12, 0, None),
        "off the grid": ("damaged", 30, 20, 16.0, 12, 2, None),
        **dict.fromkeys(unreadable, ("unreadable", *[None] * 6)),
    }
    reasons = {
        s: s if s in unreadable else row[0]
        for s, row in actual.items()
        if row[0] != "ok"
    }
    assert (
        collect_by_key(
            spark.read.parquet(str(tmp_path / "quarantine/slide_files.parquet"))
        )
        == reasons
    )
    assert "'unreadable': 6, 'no_mpp': 2" in log.text


def test_listed_but_missing_file_is_quarantined(odd, tmp_path):
    mount_args = "--mount", ARCHIVE, str(tmp_path / "archive")
    main(
        ["audit-files", "--tables", odd.folder, "--output", str(tmp_path), *mount_args]
    )
    reasons = collect_by_key(
        odd.spark.read.parquet(str(tmp_path / "quarantine/slide_files.parquet"))
    )
    assert reasons[slide(1)] == "missing" and len(reasons) == odd.annotations().count()


def test_predict_from_files_scores_patients_and_quarantines_unusable_files(
    odd, tmp_path
):
    model = odd.models["large_a"]
    listing_rows = collect_rows(odd["slide_listing"])
    second_slide = slide(1).replace("DX1", "DX7")
    normal_slide = slide(1).replace("-01Z", "-11A")
    listing_rows += [
        (f"{ARCHIVE}/x/{name}.svs", "x", 1, day(1))
        for name in (second_slide, normal_slide)
    ]
    content = encode_tiff(stained_scan(7, 96), 4.0, 24)
    files = [
        *collect_rows(odd["slide_files"]),
        (second_slide, content),
        (normal_slide, content),
    ]
    listing_df = table(odd.spark, "slide_listing", listing_rows)
    files = table(odd.spark, "slide_files", files)
    predictions_df = predict_from_files(listing_df, files, model, str(tmp_path))

    vectors = brute_force.extract(
        collect_rows(cut_tiles(files)),
        {second_slide, *map(slide, (1, 2, 3))},
        model.extractor,
        "macenko",
    )
    expected = {patient(n): (1, 0, 0, None) for n in (5, 9, 10, 11, 12, 14)}
    for patient_id, n_files in ((patient(1), 2), (patient(2), 1), (patient(3), 1)):
        bag = np.array(
            [vector for key, vector in vectors.items() if key[0].startswith(patient_id)]
        )
        score = pytest.approx(
            brute_force.class_probabilities(model.weights, bag)[1], abs=1e-5
        )
        expected[patient_id] = n_files, n_files, len(bag), score
    assert collect_by_key(predictions_df.drop("model")) == expected
    written_df = odd.spark.read.parquet(str(tmp_path / "predictions/large_a.parquet"))
    assert collect_rows(written_df.select("model")) == [("large_a",)] * len(expected)
    reasons = collect_by_key(
        odd.spark.read.parquet(str(tmp_path / "quarantine/slide_files.parquet"))
    )
    expected_reasons = {
        5: "no_tissue",
        9: "no_tiles",
        10: "no_mpp",
        11: "no_mpp",
        12: "not_tiff",
        14: "empty",
    }
    assert reasons == {slide(n): reason for n, reason in expected_reasons.items()}

    main(
        [
            "predict-files",
            "--tables",
            odd.folder,
            "--output",
            str(tmp_path),
            "--files",
            "table",
        ]
    )
    assert len(list(tmp_path.glob("store/vectors/*"))) == 1
    rescored = collect_by_key(
        odd.spark.read.parquet(str(tmp_path / "predictions/large_a.parquet")), 2
    )
    assert rescored["large_a", patient(2)] == expected[patient(2)]
