"""Tests for decoding thumbnails and reading tile files. All images are synthetic."""

import numpy as np
import pytest

from histomill.functions.png import decode_png, decode_pngs
from histomill.operators.scans import compute_thumbnail_statistics
from histomill.sources.images import read_tile_images
from tests.odd_study import THUMBNAIL, slide
from tests.pictures import encode_png
from tests.support import collect_by_key


def random_image(height, width):
    return np.random.default_rng(width).integers(
        0, 256, (height, width, 3), dtype=np.uint8
    )


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize("shape", [(1, 1), (9, 1), (1, 9), (7, 12), (90, 70)])
def test_png_round_trip(shape, filters):
    image = random_image(*shape)
    np.testing.assert_array_equal(
        decode_png(encode_png(image, filters, n_chunks=3)), image
    )


def test_batch_decoding_handles_mixed_sizes_and_filters():
    images = [random_image(5, 4), random_image(6, 4), 255 - random_image(5, 4)]
    encoded = [
        encode_png(image, filters)
        for image, filters in zip(images, [(4,), (1, 2), (3, 0)])
    ]
    decoded = dict(decode_pngs([*encoded, b"deliberately not an image"]))
    np.testing.assert_equal(decoded, dict(enumerate(images)))


def test_truncated_or_corrupt_png_decodes_to_none():
    data = encode_png(random_image(3, 3))
    for offset in range(len(data)):
        assert decode_png(data[:offset]) is None
        assert (
            decode_png(data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :])
            is None
        )


def test_thumbnail_statistics(odd):
    stats = collect_by_key(compute_thumbnail_statistics(odd["slide_scans"]))
    assert stats.pop(slide(1)) == pytest.approx(
        (True, 4, 5, *THUMBNAIL.mean(axis=(0, 1)))
    )
    assert stats == {slide(n): (False, *[None] * 5) for n in (2, 3, 4)}


def test_tile_files_are_read_as_rgb(spark, tmp_path):
    folder = tmp_path / "a slide+1"
    folder.mkdir()
    (folder / "2_3.png").write_bytes(encode_png(random_image(4, 4)))
    (folder / "0_0.png").write_bytes(b"deliberately not an image")
    (folder / "0_1.png").write_bytes(encode_png(random_image(2, 5)))
    (folder / "notes.txt").write_text("ignored")
    assert collect_by_key(read_tile_images(spark, str(tmp_path)), 3) == {
        ("a slide+1", 2, 3): (4, random_image(4, 4).tobytes()),
        ("a slide+1", 0, 0): (0, None),
        ("a slide+1", 0, 1): (5, None),
    }
