"""Derive extraction progress from file observations in the working store.

The store holds a bag file per extractor and slide, and a tile record per slide. A path may be
observed many times; its current size comes from the latest observation, ties broken by largest size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from histomill.defaults import EXTRACTOR, SLIDES_PER_BATCH, TILE_PX, TILE_UM
from histomill.functions.sql import literal, literals, named_columns, total
from histomill.operators.running_totals import with_running_totals

BAGS_FOLDER = "features"
BAG_SUFFIX = ".pt"
RECORDS_FOLDER = f"tfrecords/{TILE_PX}px_{TILE_UM}um"
RECORD_SUFFIX = ".tfrecords"

_FILE_OBSERVATION_SQL = "struct(modified_at, size_bytes)"


def get_latest_files(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each file path."""
    latest = observations.groupBy("file_path").agg(
        *named_columns(latest=f"max({_FILE_OBSERVATION_SQL})")
    )
    return latest.select("file_path", "latest.size_bytes", "latest.modified_at")


def get_bag_files(observations: DataFrame) -> DataFrame:
    """Return the current size of every bag file, by extractor and slide."""
    path_pattern = literal(rf"\A{BAGS_FOLDER}/([^/]+)/([^/]+)\{BAG_SUFFIX}\z")
    return get_latest_files(
        observations.where(f"file_path RLIKE {path_pattern}")
    ).selectExpr(
        f"regexp_extract(file_path, {path_pattern}, 1) AS extractor",
        f"regexp_extract(file_path, {path_pattern}, 2) AS slide",
        "size_bytes",
    )


def slide_states(observations: DataFrame, extractor: str = EXTRACTOR) -> DataFrame:
    """Return each slide's bag and tile record sizes, with ``is_done`` and ``can_clean`` flags.

    A slide is done when its bag is non-empty; only then can its record be deleted. Supports streaming.
    """
    parsed_paths = observations.select(
        "*",
        *named_columns(
            bag_of=_slide_from_path_sql(f"{BAGS_FOLDER}/{extractor}", BAG_SUFFIX),
            record_of=_slide_from_path_sql(RECORDS_FOLDER, RECORD_SUFFIX),
        ),
    )
    sizes = (
        parsed_paths.selectExpr("*", "coalesce(bag_of, record_of) AS slide")
        .where("slide != '' AND NOT contains(slide, '/')")
        .groupBy("slide")
        .agg(
            *named_columns(
                bag_bytes=f"max(if(bag_of IS NULL, NULL, {_FILE_OBSERVATION_SQL})).size_bytes",
                record_bytes=f"max(if(record_of IS NULL, NULL, {_FILE_OBSERVATION_SQL})).size_bytes",
            )
        )
    )
    is_done = "coalesce(bag_bytes, 0) > 0"
    return sizes.select(
        "*",
        *named_columns(
            is_done=is_done, can_clean=f"{is_done} AND record_bytes IS NOT NULL"
        ),
    )


def next_steps(cohort: DataFrame, progress: DataFrame) -> DataFrame:
    """Determine ``is_done`` and ``next_step`` for every cohort slide.

    `progress` has at most one row per slide, with ``is_done`` and ``has_record``.
    """
    next_step_sql = (
        "if(is_done, if(has_record, 'clean', 'skip'), if(has_record, 'embed', 'tile'))"
    )
    return cohort.join(progress, "slide", "left").select(
        "slide",
        "patient",
        "driver",
        *named_columns(next_step=next_step_sql, is_done="is_done IS TRUE"),
    )


def with_batches(
    steps: DataFrame, slides_per_batch: int = SLIDES_PER_BATCH
) -> DataFrame:
    """Assign a ``batch_no`` to each pending slide in the output of `next_steps`.

    Batches are ordered by slide name, so a batch's tiles can be read with a range filter.
    """
    return with_running_totals(steps, ["is_done"], ["slide"], slides="1").selectExpr(
        "slide",
        "patient",
        "driver",
        "next_step",
        f"if(is_done, NULL, slides_before DIV {slides_per_batch} + 1) AS batch_no",
    )


def estimate_batch_workloads(
    plan: DataFrame, grid_shapes: DataFrame, tile_px: int = TILE_PX
) -> DataFrame:
    """Count the slides to tile in each batch and estimate their records' maximum disk usage.

    `grid_shapes` comes from `compute_grid_shapes`. ``n_unsized`` slides need tiling but have no grid.
    """
    n_tiles = total("if(next_step = 'tile', n_across * n_down, 0)")
    return (
        plan.where("batch_no IS NOT NULL")
        .join(grid_shapes, "slide", "left")
        .groupBy("batch_no")
        .agg(
            *named_columns(
                n_slides="count(*)",
                n_to_tile="count_if(next_step = 'tile')",
                n_unsized="count_if(next_step = 'tile' AND n_across IS NULL)",
                n_grid_tiles=n_tiles,
                max_record_bytes=f"{n_tiles} * {3 * tile_px**2}",
            )
        )
    )


def get_observed_progress(
    observations: DataFrame, extractor: str = EXTRACTOR
) -> DataFrame:
    """Derive the `progress` input for `extraction_plan` from file observations."""
    states = slide_states(observations, extractor)
    return states.selectExpr(
        "slide", "is_done", "record_bytes IS NOT NULL AS has_record"
    )


def removable_records(
    cohort: DataFrame, observations: DataFrame, extractor: str = EXTRACTOR
) -> DataFrame:
    """Return the tile records of cohort slides whose bag is confirmed to be non-empty."""
    path_sql = (
        f"concat({literal(RECORDS_FOLDER)}, '/', slide, {literal(RECORD_SUFFIX)})"
    )
    return (
        slide_states(observations, extractor)
        .where("can_clean")
        .join(cohort, "slide", "left_semi")
        .select(
            "slide",
            *named_columns(record_path=path_sql, freed_bytes="record_bytes"),
            "bag_bytes",
        )
    )


def extraction_progress(
    cohort: DataFrame, observations: DataFrame, extractors: Sequence[str]
) -> DataFrame:
    """Count the cohort's completed, empty and missing bags per extractor and source folder."""
    extractors_sql = f"explode(CAST(array({literals(extractors)}) AS array<string>))"
    path_sql = f"concat({literal(BAGS_FOLDER)}, '/', extractor, '/', slide, {literal(BAG_SUFFIX)})"
    bags = get_latest_files(
        observations.where(f"startswith(file_path, {literal(BAGS_FOLDER)})")
    )
    return (
        cohort.select(
            "slide", "source_bucket", *named_columns(extractor=extractors_sql)
        )
        .select("*", *named_columns(file_path=path_sql))
        .join(bags, "file_path", "left")
        .groupBy("extractor", "source_bucket")
        .agg(
            *named_columns(
                n_slides="count(*)",
                n_done="count_if(size_bytes > 0)",
                n_empty="count_if(size_bytes <= 0)",
                n_missing="count_if(size_bytes IS NULL)",
                bag_bytes=total("greatest(size_bytes, 0)"),
            )
        )
    )


def _slide_from_path_sql(folder: str, suffix: str) -> str:
    prefix = f"{folder}/"
    is_match = f"startswith(file_path, {literal(prefix)}) AND endswith(file_path, {literal(suffix)})"
    name_length = f"length(file_path) - {len(prefix) + len(suffix)}"
    return f"if({is_match}, substr(file_path, {len(prefix) + 1}, {name_length}), NULL)"
