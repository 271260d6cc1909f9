"""Synthetic tissue images, a PNG encoder supporting all row filters, and a tiled TIFF encoder."""

import struct
import zlib

import numpy as np


def stained_tile(
    rng: np.random.Generator, side: int, tissue: float, tint: float = 0.0
) -> bytes:
    """Return RGB bytes with roughly a `tissue` fraction of two-stain pixels on blank background."""
    stains = np.array([[0.65 + tint, 0.70, 0.29], [0.20, 0.85, 0.45 - tint]])
    concentrations = rng.uniform(0.1, 1.2, (side * side, 2)) * (
        rng.random((side * side, 1)) < tissue
    )
    pixels = 250 * np.exp(-concentrations @ stains) + rng.normal(0, 2, (side * side, 3))
    return pixels.clip(0, 255).astype(np.uint8).tobytes()


def encode_png(
    image: np.ndarray, filters: tuple[int, ...] = (0,), n_chunks: int = 1
) -> bytes:
    height, width, _ = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    current = padded[1:, 1:]
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    up_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, up_left])
    paeth = np.choose(
        np.abs(left + up - up_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * current, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((current - predictors[filter_type])[y] % 256).astype(np.uint8).tobytes()
        )
    idat_parts = np.array_split(
        np.frombuffer(zlib.compress(scanlines), np.uint8), n_chunks
    )
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))]
    chunks += [
        (b"tEXt", b"Comment\0made up"),
        *((b"IDAT", p.tobytes()) for p in idat_parts),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in [*chunks, (b"IEND", b"")]
    )


def encode_tiff(
    image: np.ndarray, mpp: float | None, block_px: int, damaged: tuple = ()
) -> bytes:
    """Encode the image as a tiled TIFF, truncating the blocks whose indices are in `damaged`."""
    height, width, _ = image.shape
    padded = np.pad(image, ((0, -height % block_px), (0, -width % block_px), (0, 0)))
    blocks = [
        zlib.compress(padded[y : y + block_px, x : x + block_px].tobytes())
        for y in range(0, height, block_px)
        for x in range(0, width, block_px)
    ]
    blocks = [
        data[:-5] if index in damaged else data for index, data in enumerate(blocks)
    ]
    lengths = list(map(len, blocks))
    tags = {256: [width], 257: [height], 258: [8, 8, 8], 259: [8], 262: [2], 277: [3]}
    tags |= {
        270: b"made up|AppMag = 20"
        + (f"|MPP = {mpp}\0".encode() if mpp is not None else b"")
    }
    tags |= {
        322: [block_px],
        323: [block_px],
        324: np.cumsum([8, *lengths[:-1]]),
        325: lengths,
    }
    body = b"".join(blocks)
    directory = struct.pack("<H", len(tags))
    for tag, values in sorted(tags.items()):
        field_type, data = (
            (2, values) if tag == 270 else (4, np.array(values, "<u4").tobytes())
        )
        if len(data) > 4:
            data, body = struct.pack("<I", 8 + len(body)), body + data
        directory += struct.pack("<HHI4s", tag, field_type, len(values), data)
    return struct.pack("<4sI", b"II*\0", 8 + len(body)) + body + directory + bytes(4)


def stained_scan(seed: int, side: int) -> np.ndarray:
    """Generate a square scan with tissue in the left half and background in the right half."""
    rng = np.random.default_rng(seed)
    tissue, background = (
        np.frombuffer(stained_tile(rng, side, fraction), np.uint8)
        for fraction in (1, 0)
    )
    is_left = np.arange(side)[:, None] < side / 2
    return np.where(
        is_left, tissue.reshape(side, side, 3), background.reshape(side, side, 3)
    )
