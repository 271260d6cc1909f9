"""Raw tile sources for feature extraction, read one slide range at a time."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from histomill.defaults import TILE_PX, TILE_UM
from histomill.functions.sql import literal, literals, named_columns
from histomill.operators.cutting import cut_tiles, profile_files
from histomill.operators.joins import Lookup, estimate_size_bytes
from histomill.operators.tiles import TILE_COLUMNS
from histomill.operators.wide_rows import ROW_ID_COLUMNS, with_row_ids
from histomill.sources.files import Folder
from histomill.sources.journal import Journal
from histomill.workspace import (
    WIDE_ROW_OPTIONS,
    materialise,
    task_slots,
    temporary_table,
)

log = logging.getLogger(__name__)

# Stage a table if reading it range by range would cost more than this many full scans.
MAX_READS = 2

# Pixels are read twice, so copying the selected rows saves one scan of their range but adds a write
# and two reads of the copy. Below this fraction it is cheaper even if a write costs three reads.
MAX_COPIED_SHARE = 0.2

_STAGED_FILE_BYTES = 64 << 20

# Inclusive (first, last) range of slide names.
NameRange = tuple[str, str]


class TileSource(Protocol):
    """A source of raw tiles, backed by a `rows` table with a ``slide`` column."""

    rows: DataFrame

    def sizes(self, slides: Lookup) -> DataFrame:
        """Return ``n_bytes`` of tiles per ``slide`` for at least `slides`, without decoding pixels.

        Sources that know why a slide has no tiles also return a ``reason`` column.
        """

    def tiles(
        self, rows: DataFrame, share: float = 1.0
    ) -> AbstractContextManager[DataFrame]:
        """Provide the tiles for a subset of rows, cheap to reread within the ``with`` block.

        `share` is an upper bound on the fraction of the scanned data that `rows` selects.
        """


@dataclass(frozen=True)
class TileTable:
    """Tile source for precut tiles with the ``slide_tiles`` schema."""

    rows: DataFrame

    def sizes(self, slides: Lookup) -> DataFrame:
        return self.rows.groupBy("slide").agg(
            *named_columns(n_bytes="sum(3D * tile_px * tile_px)")
        )

    def tiles(
        self, rows: DataFrame, share: float = 1.0
    ) -> AbstractContextManager[DataFrame]:
        if share >= MAX_COPIED_SHARE:
            return nullcontext(rows)
        id_columns = [name for name in ROW_ID_COLUMNS if name in rows.columns]
        return temporary_table(rows.select(*TILE_COLUMNS, *id_columns))


@dataclass(frozen=True)
class ScannerFiles:
    """Tile source for scanner files, each tiled once on demand by `cut_tiles`."""

    rows: DataFrame
    tile_px: int = TILE_PX
    tile_um: float = TILE_UM

    def sizes(self, slides: Lookup) -> DataFrame:
        """Return ``n_bytes``, ``reason`` and the tile count ``n_cut`` for each slide."""
        files = profile_files(slides.attach(self.rows, "left_semi"), self.tile_um)
        n_bytes = f"{3 * self.tile_px**2}D * n_cut"
        return materialise(
            files.select("slide", "reason", "n_cut", *named_columns(n_bytes=n_bytes))
        )

    def tiles(
        self, rows: DataFrame, share: float = 1.0
    ) -> AbstractContextManager[DataFrame]:
        return temporary_table(cut_tiles(rows, self.tile_px, self.tile_um))


def iter_slide_ranges(
    rows: DataFrame,
    ranges: Sequence[NameRange],
    selected_slides: Lookup,
    journal: Journal,
) -> Iterator[DataFrame]:
    """Yield at least the rows of `selected_slides` for each range. `ranges` must be ascending.

    The number of full scans is bounded regardless of the number of ranges. If the table is roughly
    sorted by slide, each range predicate is pushed down to the scan. Otherwise the selected rows
    are staged once, partitioned by range, and each partition is deleted when the next is requested.
    """
    range_no = f"size(filter(array({literals(first for first, _ in ranges)}), s -> s <= slide))"
    if (
        len(ranges) <= MAX_READS
        or _estimate_read_amplification(rows, range_no) <= MAX_READS
    ):
        for first, last in ranges:
            yield rows.where(f"slide BETWEEN {literal(first)} AND {literal(last)}")
        return

    spark = rows.sparkSession
    data_df = rows.drop(*ROW_ID_COLUMNS)
    staging = journal.new_folder(
        "staged_rows", Folder(spark, journal.store / "staging"), "rows"
    )
    log.info("The input is not sorted by slide; staging it in %s", staging.path)
    # Each task writes one file per range, so give each task enough input to avoid small files.
    n_files = min(estimate_size_bytes(rows) // _STAGED_FILE_BYTES, 2**31 - 1)
    n_tasks = max(n_files // len(ranges), task_slots(spark))
    try:
        staged_df = (
            selected_slides.prefilter(data_df)
            .select("*", *named_columns(range_no=range_no))
            .coalesce(n_tasks)
        )
        staged_df.write.options(**WIDE_ROW_OPTIONS).partitionBy("range_no").parquet(
            staging.path
        )
        for partition_no in range(1, len(ranges) + 1):
            partition = f"range_no={partition_no}"
            yield with_row_ids(
                staging.read_parquet(staging.glob(partition), data_df.schema.toDDL())
            )
            staging.discard(partition)
    finally:
        journal.discard(staging)


def _estimate_read_amplification(rows: DataFrame, range_no: str) -> float:
    """Estimate the mean number of range scans per row from each file split's min/max slide."""
    file_columns = [name for name in rows.columns if name == "file_id"]
    splits = (
        rows.select("slide", *file_columns)
        .groupBy(*file_columns, *named_columns(part="spark_partition_id()"))
        .agg(*named_columns(n_rows="count(*)", ends="array(min(slide), max(slide))"))
        .selectExpr("n_rows", f"transform(ends, slide -> {range_no}) AS ends")
    )
    return (
        splits.selectExpr(
            "sum(n_rows * (ends[1] - ends[0] + 1)) / sum(n_rows)"
        ).first()[0]
        or 0
    )
