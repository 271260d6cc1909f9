"""Read tile image files extracted by an external tool."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from histomill.functions.arrow import Batches, Columns, map_batches
from histomill.functions.sql import literal, named_columns
from histomill.sources.files import decode_uri_sql

_TILE_FILE = literal(r"/([^/]+)/(\d{1,9})_(\d{1,9})\.\w+\z")


def read_tile_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``FOLDER/SLIDE/X_Y.png`` files (or JPEG, TIFF, BMP) into the ``slide_tiles`` schema.

    Spark decodes the images. A corrupt or non-square image yields a row with null ``pixels``.
    """
    files = spark.read.format("image").option("recursiveFileLookup", True).load(folder)
    images = files.select("image.*").where(f"origin RLIKE {_TILE_FILE}")
    tiles = images.select(
        *named_columns(
            slide=decode_uri_sql(f"regexp_extract(origin, {_TILE_FILE}, 1)"),
            grid_x=f"int(regexp_extract(origin, {_TILE_FILE}, 2))",
            grid_y=f"int(regexp_extract(origin, {_TILE_FILE}, 3))",
            tile_px="greatest(width, 0)",
            data="if(width > 0 AND width = height, data, NULL)",
        ),
        "nChannels",
    )
    schema = "slide string, grid_x int, grid_y int, tile_px int, pixels binary"
    return map_batches(tiles, _to_rgb, schema)


def _to_rgb(batches: Batches) -> Iterator[Columns]:
    """Convert the greyscale, BGR or BGRA pixels decoded by Spark to RGB."""
    for batch in batches:
        pixels = []
        for data, n_channels in zip(
            batch["data"].to_pylist(), batch["nChannels"].to_pylist()
        ):
            if data is not None:
                channels = np.frombuffer(data, np.uint8).reshape(-1, n_channels)
                data = channels[
                    :, [2, 1, 0] if n_channels >= 3 else [0, 0, 0]
                ].tobytes()
            pixels.append(data)
        yield *batch.columns[:4], pixels
