"""Pack tiles into one row per bag part, serialising the vectors to bytes on the map side.

Each task packs the tiles of a batch into fragments, removing duplicates before the shuffle, so
Spark shuffles and sorts whole fragments without deserialising any vectors. The result is
independent of input order and partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.functions.arrow import (
    Batches,
    Columns,
    flatten_binary,
    map_batches,
    unflatten_binary,
)

_PART_KEY_COLUMNS = ["patient", "y_true", "fold", "part", "n_parts"]
_PARTS_SCHEMA = """
    patient string, y_true int, fold int, part long, n_parts long, n_tiles int, vectors binary
"""


def pack_parts(tiles: DataFrame) -> DataFrame:
    """Pack the deduplicated tiles' ``features`` per ``patient`` and ``part``, ordered by ``draw``.

    Feature vectors must have equal length and contain no nulls. ``y_true``, ``fold`` and
    ``n_parts`` are patient-level columns and are passed through.
    """
    tiles = tiles.select(*_PART_KEY_COLUMNS, "draw", "features")
    fragments = map_batches(tiles, _pack_fragments, f"{_PARTS_SCHEMA}, draws binary")
    sorted_fragments = fragments.repartition("patient", "part").sortWithinPartitions(
        "patient", "part"
    )
    return map_batches(sorted_fragments, _merge_fragments, _PARTS_SCHEMA)


def _pack_fragments(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        values = batch["features"].flatten().to_numpy().astype("<f4", copy=False)
        yield _group_by_part(
            batch, np.arange(len(batch)), batch["draw"].to_numpy(), values
        )


def _merge_fragments(batches: Batches) -> Iterator[Columns]:
    """Merge fragments by part. Input is sorted, so only a batch's last part can span into the next."""
    pending = None
    for batch in batches:
        batch = pa.concat_batches([pending, batch]) if pending else batch
        row_indices = np.arange(len(batch)).repeat(batch["n_tiles"].to_numpy())
        draws, values = (
            flatten_binary(batch[name])[0] for name in ("draws", "vectors")
        )
        columns = _group_by_part(
            batch, row_indices, draws.view("<i8"), values.view("<f4")
        )
        parts = pa.record_batch(columns, schema=batch.schema)
        completed, pending = parts[:-1], parts[-1:]
        if completed:
            yield completed.drop_columns("draws").columns
    if pending:
        yield pending.drop_columns("draws").columns


def _group_by_part(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    draws: np.ndarray,
    values: np.ndarray,
) -> Columns:
    """Build one deduplicated fragment per part. `row_indices` maps each tile to its batch row."""
    patient_codes = (
        batch["patient"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
    )
    part_keys = (patient_codes << 32 | batch["part"].fill_null(0).to_numpy())[
        row_indices
    ]
    vectors = values.reshape(len(row_indices), -1)
    order = _argsort_distinct_tiles(part_keys, draws, vectors)
    offsets = np.flatnonzero(np.diff(part_keys[order], prepend=-1, append=-1))
    packed = (
        unflatten_binary(array[order], offsets * array[0].nbytes)
        for array in (vectors, draws)
    )
    return [
        *batch.select(_PART_KEY_COLUMNS).take(row_indices[order[offsets[:-1]]]).columns,
        np.diff(offsets),
        *packed,
    ]


def _argsort_distinct_tiles(
    part_keys: np.ndarray, draws: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the indices of the distinct tiles sorted by part and draw, breaking ties by vector."""
    for tie_breakers in ((), vectors.T[::-1]):
        order = np.lexsort((*tie_breakers, draws, part_keys))
        tie_indices = np.flatnonzero(
            (np.diff(part_keys[order]) == 0) & (np.diff(draws[order]) == 0)
        )
        is_duplicate = (
            vectors[order[tie_indices]] == vectors[order[tie_indices + 1]]
        ).all(axis=1)
        if is_duplicate.all():
            break
    return np.delete(order, tie_indices[is_duplicate] + 1)
