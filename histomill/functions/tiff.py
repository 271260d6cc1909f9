"""Read a scan's layout from the first image file directory (IFD) of a tiled, little-endian TIFF."""

import math
import re
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tag numbers from the TIFF 6.0 specification.
_WIDTH, _HEIGHT, _DESCRIPTION = 256, 257, 270
_BLOCK_WIDTH = 322
_BLOCK_HEIGHT = 323
_BLOCK_OFFSETS = 324
_BLOCK_LENGTHS = 325

# Tag, default and supported values: 8-bit RGB, interleaved, Deflate without a predictor.
_ENCODING_TAGS = [
    (258, [1], [8, 8, 8]),
    (259, [1], [8]),
    (262, [], [2]),
    (277, [1], [3]),
    (284, [1], [1]),
    (317, [1], [1]),
]
_COMPRESSION_TAGS = 259, 317

# Magic bytes of unsupported TIFF variants.
_UNSUPPORTED_SIGNATURES = {
    b"MM\0*": "big_endian",
    b"II+\0": "big_tiff",
    b"MM\0+": "big_tiff",
}

# Tasks decode whole blocks in memory, so cap the block size that a header can declare.
MAX_BLOCK_PX = 8192

# The field types ASCII, SHORT and LONG.
_FIELD_TYPES = {2: np.dtype("u1"), 3: np.dtype("<u2"), 4: np.dtype("<u4")}


class Scan(NamedTuple):
    """Layout of the full-resolution image, stored as independently compressed square blocks."""

    width_px: int
    height_px: int
    mpp: float | None
    block_px: int
    block_offsets: list[int]
    block_lengths: list[int]


class UnreadableScanError(Exception):
    """Raised when a file contains no supported scan. The message is a short reason code."""


def read_scan(file: pa.NativeFile) -> Scan:
    """Read the scan's layout. Storage errors propagate and never become `UnreadableScanError`."""
    if not file.size():
        raise UnreadableScanError("empty")
    if (signature := read_span(file, 0, 4)) != b"II*\0":
        raise UnreadableScanError(_UNSUPPORTED_SIGNATURES.get(signature, "not_tiff"))
    try:
        tags = _read_first_ifd(file)
        [width], [height] = tags[_WIDTH], tags[_HEIGHT]
        if _BLOCK_WIDTH not in tags:
            raise UnreadableScanError("not_tiled")
        [block_px], block_arrays = tags[_BLOCK_WIDTH], (
            tags[_BLOCK_OFFSETS],
            tags[_BLOCK_LENGTHS],
        )
        n_blocks = math.ceil(width / block_px) * math.ceil(height / block_px)
    except (KeyError, ValueError, ZeroDivisionError, struct.error):
        raise UnreadableScanError("broken_directory") from None
    for tag, default, expected in _ENCODING_TAGS:
        if tags.get(tag, default) != expected:
            raise UnreadableScanError(
                "other_compression" if tag in _COMPRESSION_TAGS else "not_rgb"
            )
    if {*map(len, block_arrays)} != {n_blocks} or max(width, height) >= 2**31:
        raise UnreadableScanError("broken_directory")
    if tags.get(_BLOCK_HEIGHT) != [block_px] or block_px > MAX_BLOCK_PX:
        raise UnreadableScanError("odd_blocks")
    description = "".join(chr(code & 0xFF) for code in tags.get(_DESCRIPTION, []))
    mpp_match = re.search(r"(?:^|\|)\s*MPP\s*=\s*([0-9]*\.?[0-9]+)", description)
    return Scan(
        width, height, mpp_match and float(mpp_match[1]), block_px, *block_arrays
    )


def read_span(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read up to `length` bytes from `offset`, stopping at the end of the file."""
    offset = min(offset, file.size())
    return file.read_at(min(length, file.size() - offset), offset)


def _read_first_ifd(file: pa.NativeFile) -> dict[int, list[int]]:
    [ifd_offset] = struct.unpack("<I", read_span(file, 4, 4))
    [n_entries], tags = struct.unpack("<H", read_span(file, ifd_offset, 2)), {}
    [entries] = struct.unpack(
        f"{12 * n_entries}s", read_span(file, ifd_offset + 2, 12 * n_entries)
    )
    for tag, field_type, count, data in struct.iter_unpack("<HHI4s", entries):
        if field_type in _FIELD_TYPES:
            if (length := count * _FIELD_TYPES[field_type].itemsize) > len(data):
                data = read_span(file, int.from_bytes(data, "little"), length)
            tags[tag] = np.frombuffer(data, _FIELD_TYPES[field_type], count).tolist()
    return tags
