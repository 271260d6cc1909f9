"""Decoder for the 8-bit RGB, non-interlaced PNG images that scanners write as previews."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth, colour type, compression, filter method and interlacing.
_RGB8_HEADER_FIELDS = bytes([8, 2, 0, 0, 0])
_PAETH = 4

_MAX_BATCH_BYTES = 16 << 20


def decode_png(data: bytes) -> np.ndarray | None:
    """Decode a PNG to ``(height, width, 3)`` bytes, or return None if corrupt or unsupported."""
    return dict(decode_pngs([data])).get(0)


def decode_pngs(files: Iterable[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, image)`` for each file that `decode_png` can read, in no guaranteed order.

    Images of the same shape are decoded together, in batches of bounded byte size.
    """
    pending_by_shape, n_bytes = defaultdict(dict), 0
    for index, scanlines in enumerate(map(_read_filtered_scanlines, files)):
        if scanlines is not None:
            pending_by_shape[scanlines.shape][index] = scanlines
            n_bytes += scanlines.size
        if n_bytes >= _MAX_BATCH_BYTES:
            yield from _decode_groups(pending_by_shape.values())
            pending_by_shape, n_bytes = defaultdict(dict), 0
    yield from _decode_groups(pending_by_shape.values())


def _decode_groups(
    groups: Iterable[dict[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    for group in groups:
        yield from zip(group, _unfilter(np.stack(list(group.values()))))


def _read_filtered_scanlines(data: bytes) -> np.ndarray | None:
    try:
        header, compressed = _read_chunks(data)
        width, height = struct.unpack(">II", header[:8])
        if header[8:] != _RGB8_HEADER_FIELDS or not width or not height:
            return None
        scanline_bytes = 1 + 3 * width
        decompressor = zlib.decompressobj()
        raw = decompressor.decompress(compressed, height * scanline_bytes + 1)
        scanlines = np.frombuffer(raw, np.uint8).reshape(height, scanline_bytes)
        return (
            scanlines if decompressor.eof and scanlines[:, 0].max() <= _PAETH else None
        )
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None


def _read_chunks(data: bytes) -> tuple[bytes, bytes]:
    if not data.startswith(_SIGNATURE):
        raise ValueError("not a PNG image")
    payloads = {b"IHDR": [], b"IDAT": []}
    offset, chunk_type = len(_SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", data, end)[0] != zlib.crc32(data[offset + 4 : end]):
            raise ValueError("damaged chunk")
        if chunk_type in payloads:
            payloads[chunk_type].append(data[offset + 8 : end])
        offset = end + 4
    return b"".join(payloads[b"IHDR"]), b"".join(payloads[b"IDAT"])


def _unfilter(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the PNG filters of same-sized images, shaped ``(images, height, scanline bytes)``.

    Each pixel is predicted from its left, upper and upper-left neighbours, so decoding can be
    vectorised over one anti-diagonal of all images at a time. After zero-padding the top and left
    edges and flattening the rows, each anti-diagonal and its neighbours are strided slices.
    """
    n_images, height, width = *scanlines.shape[:2], scanlines.shape[2] // 3
    padded = np.zeros((height + 1, width + 1, n_images, 3), np.uint8)
    padded[1:, 1:] = (
        scanlines[..., 1:].reshape(n_images, height, width, 3).transpose(1, 2, 0, 3)
    )
    flat = padded.reshape(-1, 3 * n_images)
    filter_types = scanlines[..., 0].T.repeat(3, axis=1)
    # Left and upper neighbour weights for the None, Sub, Up and Average filters, in units of 1/2.
    left_weights, up_weights = np.array([[0, 2, 0, 1, 0], [0, 0, 2, 1, 0]], np.int16)[
        :, filter_types
    ]
    is_paeth = filter_types == _PAETH
    for diagonal in range(height + width - 1):
        rows = slice(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        start, length = (rows.start + 1) * width + diagonal + 2, (
            rows.stop - rows.start
        ) * width
        left, up, up_left = (
            flat[start - offset : start - offset + length : width].astype(np.int16)
            for offset in (1, width + 1, width + 2)
        )
        up_delta = up - up_left
        left_delta = left - up_left
        left_dist = np.abs(up_delta)
        up_dist = np.abs(left_delta)
        up_left_dist = np.abs(up_delta + left_delta)
        paeth = up_left + up_delta * (up_dist <= up_left_dist)
        paeth += (left - paeth) * (left_dist <= np.minimum(up_dist, up_left_dist))
        predictor = (
            left * left_weights[rows] + up * up_weights[rows] >> 1
        ) + paeth * is_paeth[rows]
        flat[start : start + length : width] += predictor.astype(np.uint8)
    return padded[1:, 1:].transpose(2, 0, 1, 3)
