"""Tissue detection and stain normalisation, fitted per slide and applied per tile.

For any combination of methods, pixels are scanned twice and never shuffled. In the first pass
each task pre-aggregates its pixels into one summary per slide: a greyscale histogram for Otsu,
seven moments for Reinhard, colour counts for Macenko. Summaries merge exactly, and large ones are
sharded by colour and merged in parallel. The second pass applies the fitted parameters.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from histomill.functions import macenko, otsu, reinhard
from histomill.functions.arrow import (
    Batches,
    Columns,
    rows_to_column_batches,
    map_batches,
    unflatten_binary,
)
from histomill.functions.palettes import Palette
from histomill.functions.sql import named_columns
from histomill.operators.joins import Lookup
from histomill.operators.tiles import (
    IS_VALID_TILE,
    TILE_COLUMNS,
    TILE_DEFECT,
    TILE_KEY,
    TileGroups,
    deduplicate_tiles,
    get_valid_tiles,
)
from histomill.workspace import task_slots

MIN_TISSUE_FRACTION = 0.5

# Number of shards used to merge a slide's summaries. A summary with more than `SHARD_COLOURS`
# colours is sharded by colour, so that the partial aggregates barely overlap.
MERGE_SHARDS = 256
SHARD_COLOURS = 4096

# A task flushes its buffer when the total colour count or the summary count hits these limits.
# The second is needed because a small summary uses far more memory than its colours alone.
HELD_COLOURS = 1 << 23
MAX_BUFFERED_SUMMARIES = 1 << 12

_PIXELS_PER_PALETTE = 1 << 22

# Small enough for the double-precision intermediates to fit in the CPU cache.
_PIXELS_PER_CALL = 4096

_SUMMARY_SCHEMA = "slide string, shard int, codes binary, counts binary, moments binary"

Recolour = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Summary(NamedTuple):
    """Mergeable pixel statistics for fitting. The palette is greyscale unless colours are needed."""

    palette: Palette
    moments: np.ndarray = reinhard.EMPTY_MOMENTS

    @classmethod
    def merge(cls, summaries: Iterable["Summary"]) -> "Summary":
        """Merge partial summaries into one."""
        moments = reinhard.EMPTY_MOMENTS

        def iter_palettes() -> Iterator[Palette]:
            nonlocal moments
            for summary in summaries:
                moments = reinhard.merge_moments(moments, summary.moments)
                yield summary.palette

        return cls(Palette.merge(iter_palettes()), moments)

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        """Serialise to the binary columns of `_SUMMARY_SCHEMA`."""
        return *self.palette.to_bytes(), self.moments.tobytes()


class Normaliser(NamedTuple):
    """A stain normalisation method: functions to summarise pixels, fit a ``mapping`` and apply it."""

    summarise: Callable[[np.ndarray], Summary]
    fit: Callable[[Summary], tuple]
    fit_schema: str
    recolour: Recolour | None


NORMALISERS = {
    "macenko": Normaliser(
        lambda pixels: Summary(Palette.of(pixels)),
        lambda summary: macenko.fit(summary.palette),
        macenko.FIT_SCHEMA,
        macenko.recolour,
    ),
    "reinhard": Normaliser(
        lambda pixels: Summary(
            Palette.of_greys(pixels), reinhard.moments(Palette.of(pixels))
        ),
        lambda summary: reinhard.fit(summary.moments),
        reinhard.FIT_SCHEMA,
        reinhard.recolour,
    ),
    "none": Normaliser(
        lambda pixels: Summary(Palette.of_greys(pixels)),
        lambda summary: (None,),
        "mapping array<double>",
        None,
    ),
}


def compute_otsu_thresholds(tiles: DataFrame) -> DataFrame:
    """Compute each slide's tissue/background grey threshold and its tissue fraction."""
    return _fit_slides(get_valid_tiles(tiles), _with_otsu(NORMALISERS["none"])).drop(
        "mapping"
    )


def filter_tissue_tiles(
    tiles: DataFrame, min_fraction: float = MIN_TISSUE_FRACTION
) -> DataFrame:
    """Return tiles with at least `min_fraction` tissue, based on their slide's Otsu threshold."""

    def compute_tissue_fractions(batches: Batches) -> Iterator[Columns]:
        for runs in map(TileGroups, batches):
            fractions = map(otsu.tissue_shares, runs, runs.per_run("threshold"))
            yield *runs.rows.select(list(TILE_KEY)).columns, np.concatenate(
                list(fractions)
            )

    valid_tiles = get_valid_tiles(tiles)
    fits = _fit_slides(valid_tiles, _with_otsu(NORMALISERS["none"])).where(
        "threshold IS NOT NULL"
    )
    rows = Lookup.of(fits.select("slide", "threshold"), "slide").attach(
        valid_tiles, keys_from=tiles
    )
    fractions = map_batches(
        rows,
        compute_tissue_fractions,
        "slide string, grid_x int, grid_y int, tissue_share double",
    )
    return fractions.where(f"tissue_share >= {float(min_fraction)}D")


def fit_macenko_stains(tiles: DataFrame) -> DataFrame:
    """Fit each slide's haematoxylin (h) and eosin (e) stain vectors and their robust maxima."""
    components = [f"{stain}_{channel}" for stain in "he" for channel in "rgb"]
    return _fit_slides(get_valid_tiles(tiles), NORMALISERS["macenko"]).select(
        "slide",
        "n_stained",
        *named_columns(
            **{name: f"stains[{index}]" for index, name in enumerate(components)}
        ),
        *named_columns(max_h="maxima[0]", max_e="maxima[1]"),
    )


def normalise_tiles(tiles: DataFrame, method: str) -> DataFrame:
    """Stain-normalise every valid tile; ``normalised`` is false if its slide has no fit."""
    normaliser = _get_normaliser(method)
    valid_tiles = get_valid_tiles(tiles)
    fits = _fit_slides(valid_tiles, normaliser).selectExpr(
        "slide", "mapping", "int(NULL) AS threshold"
    )
    rows = Lookup.of(fits, "slide").attach(valid_tiles, keys_from=tiles)
    return _filter_and_normalise(rows, normaliser).drop("defect")


def prepare_tiles(
    tiles: DataFrame,
    method: str,
    min_fraction: float = MIN_TISSUE_FRACTION,
    with_bad: bool = False,
) -> DataFrame:
    """Filter to tissue tiles and normalise them for feature extraction.

    The threshold and stain mapping are fitted together on each slide, before tissue filtering.
    `with_bad` also passes invalid tiles through unchanged, flagged in a ``defect`` column.
    """
    normaliser = _get_normaliser(method)
    unique_tiles = deduplicate_tiles(tiles)
    fits = _fit_slides(unique_tiles.where(IS_VALID_TILE), _with_otsu(normaliser))
    fit_lookup = Lookup.of(fits.select("slide", "mapping", "threshold"), "slide")
    keep_condition = f"if({IS_VALID_TILE}, threshold IS NOT NULL, {with_bad})"
    rows = fit_lookup.attach(unique_tiles, "left", keys_from=tiles).where(
        keep_condition
    )
    return _filter_and_normalise(rows, normaliser, min_fraction).select(
        *TILE_COLUMNS, *["defect"] * with_bad
    )


def _get_normaliser(method: str) -> Normaliser:
    if method not in NORMALISERS:
        raise ValueError(
            f"Unknown normaliser {method!r}; choose from {list(NORMALISERS)}"
        )
    return NORMALISERS[method]


def _with_otsu(normaliser: Normaliser) -> Normaliser:
    return normaliser._replace(
        fit=lambda summary: otsu.fit(summary.palette) + normaliser.fit(summary),
        fit_schema=f"{otsu.FIT_SCHEMA}, {normaliser.fit_schema}",
    )


def _fit_slides(valid_tiles: DataFrame, normaliser: Normaliser) -> DataFrame:
    def summarise(batches: Batches) -> Iterator[Columns]:
        buffer = defaultdict(list)
        n_colours = 0
        n_summaries = 0
        for runs in map(TileGroups, batches):
            for slide, run in zip(runs.per_run("slide"), runs):
                pixels = run.reshape(-1, 3)
                for start in range(0, len(pixels), _PIXELS_PER_PALETTE):
                    summary = normaliser.summarise(
                        pixels[start : start + _PIXELS_PER_PALETTE]
                    )
                    buffer[slide].append(summary)
                    n_colours += len(summary.palette.codes)
                    n_summaries += 1
                if n_colours > HELD_COLOURS or n_summaries >= MAX_BUFFERED_SUMMARIES:
                    yield from rows_to_column_batches(_sharded(buffer))
                    buffer = defaultdict(list)
                    n_colours = 0
                    n_summaries = 0
        yield from rows_to_column_batches(_sharded(buffer))

    def merge(batches: Batches) -> Iterator[Columns]:
        return rows_to_column_batches(
            (slide, 0, *merged.to_bytes()) for slide, merged in _merged(batches)
        )

    def merge_and_fit(batches: Batches) -> Iterator[Columns]:
        return rows_to_column_batches(
            (slide, *normaliser.fit(merged)) for slide, merged in _merged(batches)
        )

    task_summaries = map_batches(
        valid_tiles.select("slide", "tile_px", "pixels"), summarise, _SUMMARY_SCHEMA
    )
    by_shard = task_summaries.repartition("slide", "shard").sortWithinPartitions(
        "slide"
    )
    shard_summaries = map_batches(by_shard, merge, _SUMMARY_SCHEMA)
    # An explicit partition count stops Spark from coalescing these small but CPU-heavy partitions.
    n_tasks = task_slots(valid_tiles.sparkSession)
    by_slide = shard_summaries.repartition(n_tasks, "slide").sortWithinPartitions(
        "slide"
    )
    return map_batches(
        by_slide, merge_and_fit, f"slide string, {normaliser.fit_schema}"
    )


def _sharded(held: dict[str, list[Summary]]) -> Iterator[tuple]:
    """Merge and shard a task's buffered summaries into `_SUMMARY_SCHEMA` rows. Only greyscale
    summaries have moments, and those are never large enough to be split."""
    task_shard = TaskContext.get().partitionId() % MERGE_SHARDS
    for slide, summaries in held.items():
        merged = Summary.merge(summaries)
        if merged.moments.size or len(merged.palette.codes) <= SHARD_COLOURS:
            yield slide, task_shard, *merged.to_bytes()
        else:
            for shard, shard_palette in merged.palette.split(MERGE_SHARDS):
                yield slide, shard, *Summary(shard_palette).to_bytes()


def _merged(batches: Batches) -> Iterator[tuple[str, Summary]]:
    """Merge the summaries of each slide. The partition must be sorted by slide."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for slide, slide_rows in groupby(rows, key=itemgetter(0)):
        yield slide, Summary.merge(
            Summary(Palette.from_bytes(codes, counts), np.frombuffer(moments))
            for _, _, codes, counts, moments in slide_rows
        )


def _filter_and_normalise(
    rows: DataFrame, normaliser: Normaliser, min_fraction: float = 0.0
) -> DataFrame:
    """Filter to tissue tiles using each row's ``threshold`` and apply its ``mapping``, where set."""
    metadata_columns = [*TILE_KEY, "tile_px", "normalised", "defect"]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            if batch["defect"].null_count < len(batch):
                yield batch.filter(batch["defect"].is_valid()).select(
                    [*metadata_columns, "pixels"]
                ).columns
                batch = batch.filter(batch["defect"].is_null())
            if len(batch):
                runs = TileGroups(batch)
                keep_mask, pixels = _filter_and_recolour_runs(
                    runs, normaliser.recolour, min_fraction
                )
                yield *runs.rows.select(metadata_columns).filter(
                    keep_mask
                ).columns, pixels

    flagged = rows.select(
        "*", *named_columns(normalised="mapping IS NOT NULL", defect=TILE_DEFECT)
    )
    return map_batches(
        flagged,
        process_batches,
        flagged.select(*metadata_columns, "pixels").schema.toDDL(),
    )


def _filter_and_recolour_runs(
    runs: TileGroups, recolour: Recolour | None, min_fraction: float
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return a boolean mask of the retained tiles and their recoloured pixels."""
    masks, pixels = [], []
    for run, threshold, mapping in zip(
        runs, runs.per_run("threshold"), runs.per_run("mapping")
    ):
        if threshold is None:
            masks.append(np.ones(len(run), bool))
        else:
            masks.append(otsu.tissue_shares(run, threshold) >= min_fraction)
        pixels.append(run[masks[-1]].reshape(-1, 3))
        if mapping is not None:
            _recolour_in_place(pixels[-1], recolour, np.array(mapping))
    keep_mask = np.concatenate(masks)
    offsets = np.append(0, np.diff(runs.tile_offsets)[keep_mask].cumsum())
    return keep_mask, unflatten_binary(np.concatenate(pixels), offsets)


def _recolour_in_place(
    pixels: np.ndarray, recolour: Recolour, mapping: np.ndarray
) -> None:
    for start in range(0, len(pixels), _PIXELS_PER_CALL):
        channels = pixels[start : start + _PIXELS_PER_CALL].T
        values = recolour(np.ascontiguousarray(channels), mapping)
        for channel, rounded in zip(channels, np.rint(values.clip(0, 255))):
            channel[:] = rounded
