"""Stage 2: extract a feature bag for every cohort slide. The job is resumable at any point."""

import logging
import math
from collections import Counter
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from histomill.defaults import SEED, SLIDES_PER_BATCH
from histomill.functions.sql import literal, named_columns, total
from histomill.jobs.audit_files import quarantine_files
from histomill.models.extractors import Extractor
from histomill.operators.cohorts import select_extraction_cohort
from histomill.operators.embedding import embed_tiles
from histomill.operators.joins import ROW_OVERHEAD_BYTES, Lookup
from histomill.operators.pooling import mean_pool
from histomill.operators.splits import draw_balanced_sample
from histomill.operators.staining import NORMALISERS, prepare_tiles
from histomill.operators.store_files import (
    next_steps,
    get_observed_progress,
    with_batches,
)
from histomill.sources.bag_store import BagStore, ConfirmationResult
from histomill.sources.csv_files import read_annotations, write_annotations
from histomill.sources.files import safe_name
from histomill.sources.quarantine import quarantine, read_quarantine
from histomill.sources.tile_records import RECORDS_SCHEMA, TileRecords, is_in_store
from histomill.sources.tile_sources import TileSource, TileTable, iter_slide_ranges
from histomill.workspace import (
    materialise,
    materialise_with_metrics,
    run_concurrently,
    create_small_dataframe,
)

log = logging.getLogger(__name__)


class ExtractorError(RuntimeError):
    """Raised when an extractor produces only unusable vectors, to avoid wasting cluster time."""


@dataclass(frozen=True)
class ExtractionOptions:
    """Feature extraction settings.

    `sample` limits a pilot run to that many slides per class. Batches are processed and committed
    in groups of up to `commit_gb` of raw tiles, with at least one and at most `batches_per_commit`
    batches per group. This bounds both the disk usage of tile records and the work lost in a
    crash.
    """

    normaliser: str = "macenko"
    sample: int | None = None
    seed: int = SEED
    slides_per_batch: int = SLIDES_PER_BATCH
    commit_gb: float = 500.0
    batches_per_commit: int = 1000
    dry_run: bool = False

    def __post_init__(self) -> None:
        if self.normaliser not in NORMALISERS:
            raise ValueError(
                f"Unknown normaliser {self.normaliser!r}; use one of {[*NORMALISERS]}"
            )
        if self.batches_per_commit < 1 or not self.commit_gb > 0:
            raise ValueError("A commit needs room for at least one batch")


@dataclass(frozen=True)
class CommitGroup:
    """Consecutive batches committed together, with their slide name range and maximum byte size.

    `share` is an upper bound on the group's fraction of the bytes of all slides in the range.
    `n_bytes` is None if sizing was skipped because each batch needs its own commit anyway.
    """

    first_batch: int
    last_batch: int
    first_slide: str
    last_slide: str
    n_bytes: float | None
    share: float = 1.0


@dataclass(frozen=True)
class ExtractionPlan:
    """The `next_steps` for all slides, progress counts, and the name range of pending slides."""

    steps: DataFrame
    n_done: int
    n_remaining: int
    n_stale_records: int
    n_batches: int
    slides_per_batch: int
    name_bytes: int
    first_slide: str | None
    last_slide: str | None

    @cached_property
    def slides(self) -> DataFrame:
        """The steps with each slide's ``batch_no``. Requires a sort that a single commit avoids."""
        return materialise(with_batches(self.steps, self.slides_per_batch))

    def batches(self, first_batch: int, last_batch: int) -> Lookup:
        """Return a lookup of the slide names in an inclusive range of batches."""
        if first_batch <= 1 and last_batch >= self.n_batches:
            slides = self.steps.where("NOT is_done").select("slide")
        else:
            slides = self.slides.where(
                f"batch_no BETWEEN {first_batch} AND {last_batch}"
            ).select("slide")
        n_rows = min(
            (last_batch - first_batch + 1) * self.slides_per_batch, self.n_remaining
        )
        return Lookup.at_most(
            n_rows * (ROW_OVERHEAD_BYTES + self.name_bytes), slides, "slide"
        )

    def commits(
        self, sizes: DataFrame, options: ExtractionOptions
    ) -> list[CommitGroup]:
        """Group consecutive batches into commits within the size and batch limits in `options`."""
        if self.n_batches <= options.batches_per_commit:
            single_commit = self._as_one_commit(sizes)
            if single_commit.n_bytes <= options.commit_gb * 1e9:
                return [single_commit]
        slides = self.slides.where("batch_no IS NOT NULL")
        size_sql = "double(NULL)"
        # Sizes require a scan of the source and are only needed when batches can share a commit.
        if options.batches_per_commit > 1:
            slides = slides.join(sizes, "slide", "left")
            size_sql = total("n_bytes")
        batches = slides.groupBy("batch_no").agg(
            *named_columns(first="min(slide)", last="max(slide)", n_bytes=size_sql)
        )
        commits = []
        for batch_no, first_slide, last_slide, n_bytes in (
            batches.coalesce(1).sort("batch_no").toLocalIterator()
        ):
            commit = CommitGroup(batch_no, batch_no, first_slide, last_slide, n_bytes)
            if (
                commits
                and batch_no - commits[-1].first_batch < options.batches_per_commit
                and commits[-1].n_bytes + n_bytes <= options.commit_gb * 1e9
            ):
                previous = commits.pop()
                n_bytes += previous.n_bytes
                commit = replace(
                    previous,
                    last_batch=batch_no,
                    last_slide=last_slide,
                    n_bytes=n_bytes,
                )
            commits.append(commit)
        return commits

    def _as_one_commit(self, sizes: DataFrame) -> CommitGroup:
        first_slide = self.first_slide
        last_slide = self.last_slide
        pending = self.batches(1, self.n_batches)
        pending = replace(
            pending, rows=pending.rows.selectExpr("slide", "true AS is_wanted")
        )
        range_sizes = sizes.where(
            f"slide BETWEEN {literal(first_slide)} AND {literal(last_slide)}"
        )
        n_bytes, range_bytes = (
            pending.attach(range_sizes, "left", keys_from=pending.rows)
            .selectExpr(total("if(is_wanted, n_bytes, 0)"), total("n_bytes"))
            .first()
        )
        byte_fraction = n_bytes / range_bytes if range_bytes else 1.0
        return CommitGroup(
            1, self.n_batches, first_slide, last_slide, n_bytes, byte_fraction
        )


@dataclass(frozen=True)
class ExtractionResult:
    """The initial plan, source `sizes` and outcome counts of an extraction run.

    Recovered bags were written by an interrupted run; the plan counts them as done.
    """

    plan: ExtractionPlan
    sizes: DataFrame | None = None
    n_new_bags: int = 0
    n_recovered_bags: int = 0
    n_refused_bags: int = 0
    n_bad_tiles: int = 0
    n_bad_files: int = 0


def plan_extraction(
    cohort: DataFrame, progress: DataFrame, slides_per_batch: int = SLIDES_PER_BATCH
) -> ExtractionPlan:
    """Materialise and log a plan of the remaining work without modifying any store."""
    if slides_per_batch < 1:
        raise ValueError(f"A batch needs at least one slide, not {slides_per_batch}")
    steps, metrics = materialise_with_metrics(
        next_steps(cohort, progress),
        n_done="count_if(is_done)",
        n_remaining="count_if(NOT is_done)",
        n_stale_records="count_if(next_step = 'clean')",
        name_bytes="coalesce(max(octet_length(slide)), 0)",
        first_slide="min(if(is_done, NULL, slide))",
        last_slide="max(if(is_done, NULL, slide))",
    )
    metrics["n_batches"] = math.ceil(metrics["n_remaining"] / slides_per_batch)
    log.info(
        "%(n_done)d slides are done, %(n_stale_records)d of them with a stale tile record; "
        "%(n_remaining)d remain, in %(n_batches)d batches",
        metrics,
    )
    return ExtractionPlan(steps, slides_per_batch=slides_per_batch, **metrics)


def extract_features(
    annotations: DataFrame,
    tiles: DataFrame | TileSource,
    extractor: Extractor,
    store: BagStore,
    file_observations: DataFrame | None = None,
    options: ExtractionOptions = ExtractionOptions(),
) -> ExtractionResult:
    """Run `extract_slides` on the labelled primary tumour slides, or a balanced sample of them."""
    cohort = select_extraction_cohort(annotations)
    if options.sample is not None:
        cohort = draw_balanced_sample(cohort, options.sample, options.seed)
        if not options.dry_run:
            path = write_annotations(cohort, store.folder.path, "sampled_annotations")
            cohort = read_annotations(annotations.sparkSession, path)
    source = TileTable(tiles) if isinstance(tiles, DataFrame) else tiles
    return extract_slides(cohort, source, extractor, store, file_observations, options)


def extract_slides(
    cohort: DataFrame,
    source: TileSource,
    extractor: Extractor,
    store: BagStore,
    file_observations: DataFrame | None = None,
    options: ExtractionOptions = ExtractionOptions(),
) -> ExtractionResult:
    """Filter, normalise and embed the tiles of each cohort slide that has no bag yet.

    A slide is done if its bag is committed to the store, or if `file_observations` show one in an
    existing file store. All other state of an interrupted run is recovered from the store alone.
    A store is rejected if its bags for this extractor used a different configuration. Raises
    `ExtractorError` if a commit rejects at least a full batch of bags and accepts none; otherwise
    every slide is attempted.
    """
    records = TileRecords(
        store.journal, f"records/{safe_name(extractor.name)}/{options.normaliser}"
    )
    counts = Counter()
    if not options.dry_run:
        store.register(extractor, options.normaliser)
        counts["n_recovered_bags"] = store.recover().n_confirmed
    progress = _progress(store, records, file_observations, extractor.name)
    plan = plan_extraction(cohort, progress, options.slides_per_batch)
    if options.dry_run:
        return ExtractionResult(plan)

    records.remove_finished(store.manifest(extractor.name))
    existing_sets = records.sets()
    pending = plan.batches(1, plan.n_batches)
    sizes = source.sizes(pending)
    if "reason" in sizes.columns:
        counts["n_bad_files"] = quarantine_files(sizes, store.folder.path)
    commits = plan.commits(sizes, options) if plan.n_remaining else []
    ranges = [(commit.first_slide, commit.last_slide) for commit in commits]
    with closing(
        iter_slide_ranges(source.rows, ranges, pending, store.journal)
    ) as range_dfs:
        for commit, range_df in zip(commits, range_dfs):
            slides = plan.batches(commit.first_batch, commit.last_batch)
            commit_counts = _extract_and_commit(
                slides,
                range_df,
                commit.share,
                source,
                extractor,
                store,
                records,
                existing_sets,
                options,
            )
            counts.update(commit_counts)
            if (
                commit_counts["n_refused_bags"] >= plan.slides_per_batch
                and not commit_counts["n_new_bags"]
            ):
                raise ExtractorError(
                    f"{extractor.name} gave {commit_counts['n_refused_bags']} unusable bags and no good one "
                    f"in the batches {commit.first_batch} to {commit.last_batch}; mend it and resume"
                )
            log.info(
                "Confirmed the batches up to %d of %d",
                commit.last_batch,
                plan.n_batches,
            )
    if existing_sets:
        records.remove_finished(store.manifest(extractor.name))
    result = ExtractionResult(plan, sizes, **counts)
    log.info(
        "Made %d bags, %d in total; %d slides stay to do, %d of them for unusable vectors",
        result.n_new_bags,
        plan.n_done + result.n_new_bags,
        plan.n_remaining - result.n_new_bags,
        result.n_refused_bags,
    )
    return result


def find_stale_folders(store: BagStore) -> DataFrame:
    """Return the ``kind`` and ``path`` of orphaned folders left in a store by interrupted runs.

    A run only deletes its own output, so the store's owner must delete these while no job is
    running. Resume the extraction first so that completed writes are committed instead of listed.
    """
    rows = [("vectors", path) for path in store.unused_writes()]
    for kind, folder, _ in store.journal.unfinished():
        if kind != "vectors" and not (
            kind == "tile_records" and is_in_store(store.folder, folder)
        ):
            rows.append((kind, store.folder / folder))
    return create_small_dataframe(store.folder.spark, rows, "kind string, path string")


def get_slide_outcomes(
    plan: ExtractionPlan, store: BagStore, extractor_name: str
) -> DataFrame:
    """Return each planned slide's ``outcome`` and its new bag's tile count and mean vector norm.

    The outcome is "done" (before this run), "extracted", "refused" (its bag had an unusable
    vector) or "empty" (no tiles passed filtering).
    """
    rejected = store.tombstones(extractor_name).where("tombstone = 'refused'")[
        "slide", "tombstone"
    ]
    outcome_sql = (
        "if(is_done, 'done', nvl2(n_tiles, 'extracted', nvl(tombstone, 'empty')))"
    )
    return (
        plan.steps.join(store.manifest(extractor_name), "slide", "left")
        .join(rejected.distinct(), "slide", "left")
        .select(
            "slide",
            "driver",
            *named_columns(
                outcome=outcome_sql,
                n_tiles="if(is_done, 0, coalesce(n_tiles, 0))",
                mean_norm="if(is_done, NULL, mean_norm)",
            ),
        )
    )


def get_file_outcomes(
    extraction: ExtractionResult, store: BagStore, extractor: Extractor
) -> DataFrame:
    """Return each planned slide's file processing outcome and the mean vector of its new bag.

    ``outcome`` takes the values from `get_slide_outcomes` plus "no_file" and "no_tiles", whose
    reasons are recorded in the quarantine. ``n_damaged`` is the number of the ``n_cut`` tiles
    that failed to decode.
    """
    plan = extraction.plan
    bad_tile_counts = (
        read_quarantine(store.folder, "tiles", RECORDS_SCHEMA).groupBy("slide").count()
    )
    vectors = plan.batches(1, plan.n_batches).prefilter(store.vectors(extractor.name))
    means = mean_pool(vectors, [extractor])["slide", "mean_features"]
    file_stats = extraction.sizes.join(bad_tile_counts, "slide", "left").join(
        means, "slide", "left"
    )
    outcome_sql = """CASE
        WHEN outcome != 'empty' THEN outcome
        WHEN n_cut IS NULL OR reason = 'missing' THEN 'no_file'
        WHEN n_cut = 0 THEN 'no_tiles'
        ELSE outcome END"""
    outcome_columns = named_columns(
        outcome=outcome_sql, n_cut="coalesce(n_cut, 0)", n_damaged="coalesce(count, 0)"
    )
    slides = get_slide_outcomes(plan, store, extractor.name).join(
        file_stats, "slide", "left"
    )
    return slides.select("slide", *outcome_columns, "n_tiles", "mean_features")


def _extract_and_commit(
    slides: Lookup,
    range_df: DataFrame,
    byte_fraction: float,
    source: TileSource,
    extractor: Extractor,
    store: BagStore,
    records: TileRecords,
    existing_sets: list[str],
    options: ExtractionOptions,
) -> Counter:
    """Write tile records, embed, commit, then clean up, so a crash loses no committed data."""
    slides_to_tile = slides
    valid_dfs = []
    rejected_dfs = []
    if existing_sets:
        valid_dfs.append(slides.attach(records.read(existing_sets), "left_semi"))
        rejected_dfs.append(
            slides.attach(records.bad_tiles(existing_sets), "left_semi")
        )
        tiled_slides = valid_dfs[0].select("slide").distinct()
        slides_to_tile = Lookup.of(
            slides.rows.join(tiled_slides, "slide", "left_anti"), "slide"
        )
    with source.tiles(
        slides_to_tile.attach(range_df, "left_semi"), byte_fraction
    ) as raw_tiles:
        new_set, n_tiles, n_bad = records.write(
            prepare_tiles(raw_tiles, options.normaliser, with_bad=True)
        )

    def quarantine_bad_tiles() -> int:
        bad_tiles = reduce(DataFrame.union, rejected_dfs, records.bad_tiles([new_set]))
        return (
            quarantine(bad_tiles, store.folder.path, "tiles")
            if n_bad or rejected_dfs
            else 0
        )

    def embed_and_commit() -> ConfirmationResult:
        if not n_tiles and not valid_dfs:
            return ConfirmationResult(0, 0)
        prepared_tiles = reduce(DataFrame.union, valid_dfs, records.read([new_set]))
        return store.put(
            embed_tiles(prepared_tiles, [extractor]), extractor, options.normaliser
        )

    n_bad_tiles, bag_counts = run_concurrently(
        store.folder.spark, quarantine_bad_tiles, embed_and_commit
    )
    if bag_counts.n_refused and n_tiles:
        committed_slides = Lookup.of(
            store.manifest(extractor.name).select("slide"), "slide"
        )
        records.write(committed_slides.attach(records.read([new_set]), "left_anti"))
    records.remove([new_set])
    return Counter(
        n_new_bags=bag_counts.n_confirmed,
        n_refused_bags=bag_counts.n_refused,
        n_bad_tiles=n_bad_tiles,
    )


def _progress(
    store: BagStore,
    records: TileRecords,
    file_observations: DataFrame | None,
    extractor_name: str,
) -> DataFrame:
    if file_observations is not None and store.is_empty() and not records.sets():
        return get_observed_progress(file_observations, extractor_name)
    progress_dfs = [
        store.manifest(extractor_name).selectExpr(
            "slide", "n_tiles > 0 is_done", "false has_record"
        ),
        records.read().selectExpr("slide", "false", "true"),
    ]
    if file_observations is not None:
        progress_dfs.append(get_observed_progress(file_observations, extractor_name))
    per_slide = reduce(DataFrame.union, progress_dfs).groupBy("slide")
    return per_slide.agg(
        *named_columns(is_done="any(is_done)", has_record="any(has_record)")
    )
