"""Validate scanner files before processing them."""

import logging

from pyspark.sql import DataFrame

from histomill.defaults import TILE_UM
from histomill.functions.sql import named_columns
from histomill.operators.cutting import FILE_STATUSES, profile_files
from histomill.sources.quarantine import quarantine
from histomill.workspace import materialise_with_metrics

log = logging.getLogger(__name__)

_HEADER_COLUMNS = ("width_px", "height_px", "mpp")


def audit_slide_files(
    files: DataFrame, scans: DataFrame, output_folder: str, tile_um: float = TILE_UM
) -> DataFrame:
    """Return each file's ``status``, header and corrupt block count from `profile_files`.

    ``header_agrees`` compares dimensions and resolution with the slide's row in `scans`, and is
    null if either side is missing. Blocks are decompressed in the task that reads them, so no
    image data is shuffled. Files that are not "ok" are quarantined with their reason.
    """
    profiles, status_counts = materialise_with_metrics(
        profile_files(files, tile_um, with_damage=True),
        **{status: f"count_if(status = '{status}')" for status in FILE_STATUSES},
    )
    log.info("Slide files by status: %s", status_counts)
    quarantine_files(profiles, output_folder)
    header_sql = f"struct({', '.join(_HEADER_COLUMNS)})"
    expected_headers = scans.select("slide", *named_columns(recorded=header_sql))
    matches_sql = f"if(recorded IS NOT NULL AND n_blocks IS NOT NULL, recorded = {header_sql}, NULL)"
    return profiles.join(expected_headers, "slide", "left").select(
        "slide",
        "status",
        *_HEADER_COLUMNS,
        "n_blocks",
        "n_damaged_blocks",
        *named_columns(header_agrees=matches_sql),
    )


def quarantine_files(profiles: DataFrame, output_folder: str) -> int:
    """List the files that have a ``reason`` in ``quarantine/slide_files.parquet``; count them."""
    invalid_files = profiles.where("reason IS NOT NULL").select("slide", "reason")
    return quarantine(invalid_files, output_folder, "slide_files")
