"""Cut scanner files into tiles.

Each file is first split into its compressed blocks. Blocks are shuffled to the tile patches they
overlap and decompressed only after the shuffle. This parallelises a large slide across many
tasks and keeps the shuffle size close to the size of the input files.
"""

import zlib
from collections.abc import Iterator
from itertools import product, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.defaults import TILE_PX, TILE_UM
from histomill.functions.arrow import (
    Batches,
    Columns,
    rows_to_column_batches,
    map_batches,
)
from histomill.functions.numerics import resampling_weights
from histomill.functions.sql import literal, named_columns
from histomill.functions.storage import open_storage
from histomill.functions.tiff import Scan, UnreadableScanError, read_scan, read_span
from histomill.operators.scans import compute_grid_shapes, step_px
from histomill.workspace import task_slots

# Maximum side length of a patch (a square group of tiles), in scan pixels and in tiles.
PATCH_PX, PATCH_TILES = 2560, 8

FILE_STATUSES = ("empty", "unreadable", "no_mpp", "no_tiles", "damaged", "ok")

# Round half up, with an epsilon for values that floating-point error puts just below a half.
_ROUNDING_OFFSET = 0.5 + 1e-9

_HEADER_SCHEMA = (
    "slide string, width_px long, height_px long, mpp double, block_px long"
)


def profile_files(
    files: DataFrame, tile_um: float = TILE_UM, with_damage: bool = False
) -> DataFrame:
    """Return each file's scan size, ``mpp``, ``n_blocks`` and expected tile count (``n_cut``).

    `files` needs a ``slide`` column and either ``content`` or ``gcs_path``. ``status`` is the
    first matching entry in `FILE_STATUSES`. Any status other than "ok" has a ``reason``, which
    distinguishes unreadable files: "missing", "not_tiff", "other_compression" and so on. Only
    headers are read, unless `with_damage` is set to compute ``n_damaged_blocks``.
    """

    def profile_scan(slide: str, scan: Scan | str, file: pa.NativeFile) -> tuple:
        if not isinstance(scan, Scan):
            return slide, scan, *[None] * 5
        spans = zip(scan.block_offsets, scan.block_lengths)
        blocks = (
            _decompress_block(read_span(file, *span), 3 * scan.block_px**2)
            for span in spans
        )
        n_damaged = sum(pixels is None for pixels in blocks) if with_damage else None
        return slide, None, *scan[:3], len(scan.block_offsets), n_damaged

    schema = """
        slide string, fault string, width_px int, height_px int, mpp double, n_blocks long,
        n_damaged_blocks long
    """
    headers = map_batches(
        _select_file_sources(files),
        lambda batches: rows_to_column_batches(
            starmap(profile_scan, _open_scans(batches))
        ),
        schema,
    )
    step = f"nullif({step_px(tile_um)}, 0)"
    status = """CASE
        WHEN fault = 'empty' THEN fault
        WHEN fault IS NOT NULL THEN 'unreadable'
        WHEN (mpp > 0) IS NOT TRUE THEN 'no_mpp'
        WHEN n_cut = 0 THEN 'no_tiles'
        WHEN n_damaged_blocks > 0 THEN 'damaged'
        ELSE 'ok' END"""
    n_cut = f"coalesce((width_px DIV {step}) * (height_px DIV {step}), 0)"
    return (
        headers.select("*", *named_columns(n_cut=n_cut))
        .select("*", *named_columns(status=status))
        .select("*", *named_columns(reason="coalesce(fault, nullif(status, 'ok'))"))
        .drop("fault")
    )


def cut_tiles(
    files: DataFrame, tile_px: int = TILE_PX, tile_um: float = TILE_UM
) -> DataFrame:
    """Extract every complete tile of `tile_um` microns, using the ``slide_tiles`` schema.

    See `profile_files` for the columns of `files`. Size and scale are read from each file; files
    that are missing, unreadable or have no scale produce no tiles. Tiles overlapping a corrupt
    block have null ``pixels``. Any other read error fails the task, which Spark then retries.
    """

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        return rows_to_column_batches(
            (slide, *scan[:4], block_index, read_span(file, *span))
            for slide, scan, file in _open_scans(batches)
            if isinstance(scan, Scan)
            for block_index, span in enumerate(
                zip(scan.block_offsets, scan.block_lengths)
            )
        )

    def cut_patches(batches: Batches) -> Iterator[Columns]:
        patches = (
            patch.as_py() for batch in batches for patch in batch.to_struct_array()
        )
        return rows_to_column_batches(
            row for patch in patches for row in _cut_patch(patch, tile_px)
        )

    blocks = map_batches(
        _select_file_sources(files),
        read_blocks,
        f"{_HEADER_SCHEMA}, number long, data binary",
    )
    blocks_per_row = "((width_px + block_px - 1) DIV block_px)"
    positioned_blocks = compute_grid_shapes(blocks, tile_um).select(
        "*",
        *named_columns(
            x=f"number % {blocks_per_row} * block_px",
            y=f"number DIV {blocks_per_row} * block_px",
        ),
        *named_columns(
            side=f"least(greatest({PATCH_PX} DIV step_px, 1), {PATCH_TILES})"
        ),
    )
    for axis, n_tiles in (("x", "n_across"), ("y", "n_down")):
        last_tile = f"least(({axis} + block_px - 1) DIV step_px, {n_tiles} - 1)"
        patch_starts = (
            f"sequence({axis} DIV step_px DIV side * side, {last_tile}, side)"
        )
        positioned_blocks = (
            positioned_blocks.where(f"{axis} < {n_tiles} * step_px")
            .selectExpr("*", f"explode({patch_starts}) AS first_{axis}")
            .selectExpr("*", f"least(first_{axis} + side, {n_tiles}) AS end_{axis}")
        )
    patches = (
        positioned_blocks.repartition(
            task_slots(files.sparkSession), "slide", "first_x", "first_y"
        )
        .groupBy("slide", "first_x", "first_y", "end_x", "end_y", "step_px", "block_px")
        .agg(*named_columns(blocks="collect_list(struct(x, y, data))"))
    )
    schema = "slide string, grid_x int, grid_y int, tile_px int, pixels binary"
    return map_batches(patches, cut_patches, schema)


def with_mounted_paths(
    files: DataFrame, archive_uri: str, mount_point: str
) -> DataFrame:
    """Replace the `archive_uri` prefix of each matching ``gcs_path`` with `mount_point`."""
    archive_prefix, mount_prefix = (
        f"{location.rstrip('/')}/" for location in (archive_uri, mount_point)
    )
    mounted_path = (
        f"concat({literal(mount_prefix)}, substr(gcs_path, {len(archive_prefix) + 1}))"
    )
    path = (
        f"if(startswith(gcs_path, {literal(archive_prefix)}), {mounted_path}, gcs_path)"
    )
    return files.withColumn("gcs_path", F.expr(path))


def _select_file_sources(files: DataFrame) -> DataFrame:
    if "content" in files.columns:
        return files.select("slide", "content")
    return files.select("slide", "gcs_path").repartition(
        task_slots(files.sparkSession), "slide"
    )


def _open_scans(
    batches: Batches,
) -> Iterator[tuple[str, Scan | str, pa.NativeFile | None]]:
    """Yield ``(slide, scan, file)`` per file, with an error reason in place of unreadable scans."""
    for batch in batches:
        for slide, source in zip(*batch.columns):
            if "content" in batch.column_names:
                file = pa.BufferReader(source.as_buffer() or b"")
            else:
                storage, path = open_storage(source.as_py())
                try:
                    file = storage.open_input_file(path)
                except FileNotFoundError:
                    yield slide.as_py(), "missing", None
                    continue
            with file:
                try:
                    scan = read_scan(file)
                except UnreadableScanError as error:
                    scan = str(error)
                yield slide.as_py(), scan, file


def _cut_patch(patch: dict[str, Any], tile_px: int) -> Iterator[tuple]:
    step = patch["step_px"]
    block_px = patch["block_px"]
    blocks = patch["blocks"]
    corners = np.array([(block["y"], block["x"]) for block in blocks])
    origin = corners.min(axis=0)
    canvas = np.zeros((*(corners.max(axis=0) - origin + block_px), 3), np.uint8)
    valid_mask = np.zeros(canvas.shape[:2], bool)
    for (top, left), block in zip(corners - origin, blocks):
        if pixels := _decompress_block(block["data"], 3 * block_px * block_px):
            region = np.s_[top : top + block_px, left : left + block_px]
            canvas[region] = np.frombuffer(pixels, np.uint8).reshape(
                block_px, block_px, 3
            )
            valid_mask[region] = True

    weights = resampling_weights(step, tile_px, start=0, length=step)
    for grid_y, grid_x in product(
        *(range(patch[f"first_{axis}"], patch[f"end_{axis}"]) for axis in "yx")
    ):
        top, left = (grid_y * step, grid_x * step) - origin
        region = np.s_[top : top + step, left : left + step]
        pixels = None
        if valid_mask[region].all():
            planes = np.ascontiguousarray(canvas[region].transpose(2, 0, 1), float)
            tile = (weights @ planes @ weights.T + _ROUNDING_OFFSET).astype(np.uint8)
            pixels = tile.transpose(1, 2, 0).tobytes()
        yield patch["slide"], grid_x, grid_y, tile_px, pixels


def _decompress_block(data: bytes, n_bytes: int) -> bytes | None:
    """Decompress a block, returning None if it is corrupt or does not yield exactly `n_bytes`."""
    decompressor = zlib.decompressobj()
    try:
        pixels = decompressor.decompress(data, n_bytes + 1)
    except zlib.error:
        return None
    return pixels if decompressor.eof and len(pixels) == n_bytes else None
