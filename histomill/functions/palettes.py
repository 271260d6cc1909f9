"""Colour palettes: sparse histograms of pixel counts per RGB colour.

All slide-level statistics for tissue detection and stain normalisation can be computed exactly
from a slide's palette. Merging is associative and commutative, so partial palettes can be
aggregated in any order. A palette has at most 2^24 entries regardless of slide size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Luma weights of red, green and blue in thousandths (ITU-R BT.601).
GREY_WEIGHTS = np.array([299, 587, 114], np.float32)

_MERGE_AT_ENTRIES = 1 << 22


@dataclass(frozen=True)
class Palette:
    """Distinct colours, packed as sorted integers, and their pixel counts."""

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, pixels: np.ndarray) -> "Palette":
        """Build a palette from an ``(n, 3)`` array of RGB bytes."""
        # Read 4-byte integers with a 3-byte stride, then mask off the extra byte.
        codes = (
            np.ndarray(len(pixels), "<u4", pixels.tobytes() + b"\0", strides=3)
            & 0xFFFFFF
        )
        codes.sort()
        boundaries = _find_run_boundaries(codes)
        return cls(codes[boundaries[:-1]], boundaries[1:] - boundaries[:-1])

    @classmethod
    def of_greys(cls, pixels: np.ndarray) -> "Palette":
        """Build a greyscale palette of at most 256 entries from RGB pixels."""
        counts = np.bincount(to_greyscale(pixels))
        levels = counts.nonzero()[0]
        return cls((levels * 0x010101).astype("<u4"), counts[levels])

    @classmethod
    def merge(cls, palettes: Iterable["Palette"]) -> "Palette":
        """Merge any number of palettes, keeping a bounded number of entries in memory."""
        pending, n_new_entries = [], 0
        for palette in palettes:
            pending.append(palette)
            n_new_entries += len(palette.codes)
            if n_new_entries >= _MERGE_AT_ENTRIES:
                pending, n_new_entries = [cls._sum(pending)], 0
        return cls._sum(pending)

    @classmethod
    def from_bytes(cls, codes: bytes, counts: bytes) -> "Palette":
        """Deserialise a palette from the output of `to_bytes`."""
        code_array = np.frombuffer(codes, "<u4")
        count_dtype = f"<u{len(counts) // len(code_array)}"
        return cls(code_array, np.frombuffer(counts, count_dtype).astype(np.int64))

    def split(self, n_shards: int) -> Iterator[tuple[int, "Palette"]]:
        """Yield each non-empty shard with its ID. A colour always maps to the same shard."""
        shard_ids = self.planes.sum(axis=0, dtype=np.uint16) % n_shards
        order = shard_ids.argsort(kind="stable")
        for indices in np.split(order, _find_run_boundaries(shard_ids[order])[1:-1]):
            yield int(shard_ids[indices[0]]), Palette(
                self.codes[indices], self.counts[indices]
            )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise codes and counts for the shuffle, using the smallest dtype for the counts."""
        count_dtype = np.min_scalar_type(self.counts.max()).newbyteorder("<")
        return self.codes.tobytes(), self.counts.astype(count_dtype).tobytes()

    @property
    def planes(self) -> np.ndarray:
        """The colours as a ``(3, n)`` array of red, green and blue bytes."""
        return np.ascontiguousarray(self.codes.view(np.uint8).reshape(-1, 4).T[:3])

    @classmethod
    def _sum(cls, palettes: list["Palette"]) -> "Palette":
        if len(palettes) == 1:
            return palettes[0]
        codes = np.concatenate([palette.codes for palette in palettes])
        counts = np.concatenate([palette.counts for palette in palettes])
        order = codes.argsort(kind="stable")
        codes = codes[order]
        starts = _find_run_boundaries(codes)[:-1]
        return cls(codes[starts], np.add.reduceat(counts[order], starts))


def to_greyscale(pixels: np.ndarray) -> np.ndarray:
    """Convert each row of RGB bytes to a grey level, rounding down."""
    # The sums stay below 2^24, so single precision is exact.
    return (pixels.astype(np.float32) @ GREY_WEIGHTS).astype(np.int32) // 1000


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
