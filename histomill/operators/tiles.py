"""Validate raw tiles and deduplicate them without shuffling the unique rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.functions.arrow import flatten_binary
from histomill.functions.sql import named_columns
from histomill.operators.wide_rows import ROW_ID_COLUMNS, deduplicate_by_key

TILE_KEY = ("slide", "grid_x", "grid_y")
TILE_COLUMNS = (*TILE_KEY, "tile_px", "pixels")

IS_VALID_TILE = "tile_px > 0 AND length(pixels) = 3D * tile_px * tile_px"

TILE_DEFECT = f"""
    CASE
        WHEN {IS_VALID_TILE} THEN NULL
        WHEN tile_px <= 0 THEN 'bad_size'
        WHEN pixels IS NULL THEN 'missing'
        ELSE 'wrong_length'
    END
"""


def deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    """Deduplicate tiles on `TILE_KEY`. See `deduplicate_by_key` for details."""
    row_id_columns = [name for name in ROW_ID_COLUMNS if name in tiles.columns]
    return deduplicate_by_key(tiles.select(*TILE_COLUMNS, *row_id_columns), TILE_KEY)


def get_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Return the deduplicated, valid tiles."""
    return deduplicate_tiles(tiles).where(IS_VALID_TILE)


def bad_tiles(tiles: DataFrame) -> DataFrame:
    """Return the invalid rows, with the reason in ``defect``."""
    return tiles.select("*", *named_columns(defect=TILE_DEFECT)).where(
        "defect IS NOT NULL"
    )


class TileGroups:
    """An Arrow batch of valid tiles, sorted into contiguous runs by slide and tile size."""

    def __init__(self, batch: pa.RecordBatch):
        slide_indices = (
            batch["slide"]
            .dictionary_encode("encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        keys = slide_indices << 32 | batch["tile_px"].to_numpy()
        order = keys.argsort(kind="stable")
        self.rows = batch if (np.diff(keys) >= 0).all() else batch.take(order)
        self._edges = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
        self._bytes, self.tile_offsets = flatten_binary(self.rows["pixels"])

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield each run's RGB bytes with shape ``(tiles, pixels per tile, 3)``."""
        byte_spans = pairwise(self.tile_offsets[self._edges].tolist())
        for n_tiles, (start, end) in zip(np.diff(self._edges).tolist(), byte_spans):
            yield self._bytes[start:end].reshape(n_tiles, -1, 3)

    def per_run(self, column: str) -> list:
        """Return one value per run from `column`, which must be constant within a slide."""
        return self.rows[column].take(self._edges[:-1]).to_pylist()
