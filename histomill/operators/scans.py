"""Tile grids, audits of delivered tiles and thumbnail statistics derived from slide headers."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from histomill.defaults import TILE_UM
from histomill.functions.arrow import Batches, Columns, map_batches
from histomill.functions.png import decode_pngs
from histomill.functions.sql import named_columns
from histomill.operators.joins import Lookup
from histomill.operators.tiles import IS_VALID_TILE, TILE_KEY
from histomill.workspace import task_slots

_PATCH_TILES = 128


def step_px(tile_um: float) -> str:
    """Return SQL for the tile side length in pixels, based on the scan's ``mpp``."""
    # Cap the quotient to prevent overflow when mpp is close to zero.
    return f"floor(least(try_divide({float(tile_um)}D, mpp), 1e12))"


def compute_grid_shapes(scans: DataFrame, tile_um: float = TILE_UM) -> DataFrame:
    """Return the scans that fit a full tile, adding ``step_px``, ``n_across`` and ``n_down``."""
    return (
        scans.where("mpp > 0 AND NOT isnan(mpp)")
        .selectExpr("*", f"{step_px(tile_um)} AS step_px")
        .where("step_px > 0 AND width_px >= step_px AND height_px >= step_px")
        .selectExpr(
            "*", "width_px DIV step_px AS n_across", "height_px DIV step_px AS n_down"
        )
    )


def split_grids_into_patches(grid_shapes: DataFrame, patch_size: int) -> DataFrame:
    """Split grids into patches of up to `patch_size` tiles per side and repartition across tasks.

    One header row can represent millions of tiles, so it is split before being exploded into tiles.
    """
    patches = (
        grid_shapes.selectExpr(
            "*", f"explode(sequence(0L, n_down - 1, {patch_size})) AS first_y"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, n_across - 1, {patch_size})) AS first_x"
        )
        .repartition(
            task_slots(grid_shapes.sparkSession), "slide", "first_x", "first_y"
        )
    )
    return patches.selectExpr(
        "*",
        f"least(first_x + {patch_size}, n_across) - 1 AS last_x",
        f"least(first_y + {patch_size}, n_down) - 1 AS last_y",
    )


def build_tile_grid(scans: DataFrame, tile_um: float = TILE_UM) -> DataFrame:
    """Return one row per full tile of `tile_um` microns, starting at each scan's top-left corner."""
    grid_shapes = compute_grid_shapes(scans, tile_um).select(
        "slide", "step_px", "n_across", "n_down"
    )
    return (
        split_grids_into_patches(grid_shapes, _PATCH_TILES)
        .selectExpr("*", "explode(sequence(first_y, last_y)) AS y")
        .selectExpr("*", "explode(sequence(first_x, last_x)) AS x")
        .select(
            "slide",
            *named_columns(grid_x="int(x)", grid_y="int(y)"),
            *named_columns(
                x_px="int(x * step_px)", y_px="int(y * step_px)", step_px="int(step_px)"
            ),
        )
    )


def audit_tiles(
    tiles: DataFrame, scans: DataFrame, tile_um: float = TILE_UM
) -> DataFrame:
    """Report duplicate, corrupt, off-grid and missing tiles for each slide that has tiles."""
    positions = tiles.groupBy(*TILE_KEY).agg(
        *named_columns(n_rows="count(*)", is_good=f"count_if({IS_VALID_TILE}) > 0")
    )
    grid_shapes = compute_grid_shapes(scans, tile_um).select(
        "slide", "n_across", "n_down"
    )
    is_on_grid = (
        "(grid_x BETWEEN 0 AND n_across - 1 AND grid_y BETWEEN 0 AND n_down - 1)"
    )
    n_expected = "coalesce(max(n_across * n_down), 0)"
    return (
        Lookup.of(grid_shapes, "slide")
        .attach(positions, "left", keys_from=tiles)
        .groupBy("slide")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                n_tiles="count(*)",
                n_bad="count_if(NOT is_good)",
                n_expected=n_expected,
                n_off_grid=f"count_if({is_on_grid} IS NOT TRUE)",
                n_missing=f"{n_expected} - count_if(is_good AND {is_on_grid})",
            )
        )
    )


def compute_thumbnail_statistics(scans: DataFrame) -> DataFrame:
    """Compute each thumbnail's size and mean colour, flagging corrupt images instead of failing."""

    def compute_batch_statistics(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = [(False, None, None, None, None, None)] * len(batch)
            for index, image in decode_pngs(batch["thumbnail"].to_pylist()):
                height, width, _ = image.shape
                means = image.sum(axis=0, dtype=int).sum(axis=0) / (width * height)
                rows[index] = True, width, height, *means.tolist()
            yield batch["slide"], *zip(*rows)

    schema = """
        slide string, readable boolean, image_width int, image_height int,
        mean_r double, mean_g double, mean_b double
    """
    thumbnails = scans.where("thumbnail IS NOT NULL").select("slide", "thumbnail")
    return map_batches(thumbnails, compute_batch_statistics, schema)
