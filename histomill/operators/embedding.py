"""Run feature extractors on tiles. These transforms are map-only, so they also support streaming.

Input tiles must be valid and deduplicated, as returned by `get_valid_tiles` and `prepare_tiles`:
a forward pass costs far more than the shuffle needed to remove a duplicate.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.functions.arrow import (
    Batches,
    Columns,
    from_matrix,
    flatten_binary,
    map_batches,
    split_by_column,
)
from histomill.models.extractors import Extractor, Forward
from histomill.operators.tiles import TILE_COLUMNS, TILE_KEY

# Pixels per forward pass: 32 tiles of 256x256, or proportionally more for smaller tiles.
PIXELS_PER_PASS = 32 * 256 * 256


def extractor_inputs(tiles: DataFrame, extractors: Iterable[Extractor]) -> DataFrame:
    """Return the network ``inputs`` per extractor and tile, flattened as channels-first RGB."""
    return _run_extractors(
        tiles, extractors, "inputs", lambda extractor: _flatten_planes
    )


def embed_tiles(tiles: DataFrame, extractors: Iterable[Extractor]) -> DataFrame:
    """Compute ``features`` per extractor and tile, loading each network once per worker."""
    return _run_extractors(tiles, extractors, "features", _load_validated_network)


def _run_extractors(
    tiles: DataFrame,
    extractors: Iterable[Extractor],
    output_column: str,
    load_network: Callable[[Extractor], Forward],
) -> DataFrame:
    extractors = list(extractors)
    # Workers reuse their copy of a broadcast value across tasks, so it acts as a per-worker cache.
    network_cache = tiles.sparkSession.sparkContext.broadcast({})

    def embed_batches(batches: Batches) -> Iterator[Columns]:
        networks = network_cache.value
        for tile_px, batch in split_by_column(batches, "tile_px"):
            pixels, _ = flatten_binary(batch["pixels"])
            keys = batch.select(list(TILE_KEY))
            images = pixels.reshape(-1, tile_px, tile_px, 3)
            for extractor in extractors:
                if extractor.name not in networks:
                    networks[extractor.name] = load_network(extractor)
                yield from _run_forward_passes(
                    extractor, networks[extractor.name], keys, images
                )

    schema = f"extractor string, slide string, grid_x int, grid_y int, {output_column} array<float>"
    return map_batches(tiles.select(*TILE_COLUMNS), embed_batches, schema)


def _run_forward_passes(
    extractor: Extractor, forward: Forward, keys: pa.RecordBatch, images: np.ndarray
) -> Iterator[Columns]:
    batch_size = max(
        PIXELS_PER_PASS // max(images.shape[1], extractor.input_px) ** 2, 1
    )
    for start in range(0, len(images), batch_size):
        outputs = forward(extractor.inputs(images[start : start + batch_size])).astype(
            np.float32
        )
        extractor_names = pa.repeat(extractor.name, len(outputs))
        yield extractor_names, *keys.slice(start, batch_size).columns, from_matrix(
            outputs
        )


def _flatten_planes(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(len(planes), -1)


def _load_validated_network(extractor: Extractor) -> Forward:
    forward = extractor.network.load()

    def forward_with_shape_check(inputs: np.ndarray) -> np.ndarray:
        features = forward(inputs)
        if features.shape != (len(inputs), extractor.num_features):
            raise ValueError(
                f"{extractor.name} should give {extractor.num_features} values per tile, "
                f"but gave the shape {features.shape} for {len(inputs)} tiles"
            )
        return features

    return forward_with_shape_check
