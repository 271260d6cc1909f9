"""Subcommand handlers that translate parsed CLI options into job arguments."""

from argparse import Namespace
from contextlib import AbstractContextManager, nullcontext
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import SOURCE_PRIORITY
from histomill.jobs import annotate as annotation
from histomill.jobs import evaluate as evaluation
from histomill.jobs import extract as extraction
from histomill.jobs import maintain
from histomill.jobs import predict as prediction
from histomill.jobs import train as training
from histomill.jobs.audit_files import audit_slide_files, quarantine_files
from histomill.jobs.project import set_up_study
from histomill.jobs.repair import repair_store, verify_store
from histomill.jobs.rescore import PooledSlides
from histomill.jobs.study import run_study
from histomill.models.attention import AttentionMil
from histomill.models.extractors import Extractor, build_pretrained_extractor
from histomill.models.optimiser import ARCHITECTURES, TrainingSettings
from histomill.operators.cohorts import training_cohort, select_unlabelled_cohort
from histomill.operators.cutting import cut_tiles, profile_files, with_mounted_paths
from histomill.operators.inventory import deduplicate_slides
from histomill.operators.joins import Lookup
from histomill.operators.store_files import get_observed_progress
from histomill.plans.catalogue import QUERIES
from histomill.sources.bag_store import BagStore
from histomill.sources.csv_files import read_annotations, write_annotations
from histomill.sources.files import Folder, ManagedFolder, qualify_path, safe_name
from histomill.sources.images import read_tile_images
from histomill.sources.runs import RunFolders, read_model
from histomill.sources.study_folder import StudyFolder
from histomill.sources.tables import StudyTables
from histomill.sources.tile_sources import ScannerFiles, TileSource
from histomill.streaming import features, listing, predictions
from histomill.streaming.feed import Feed
from histomill.workspace import WIDE_ROW_OPTIONS, temporary_table

Settings = TypeVar("Settings")

# Slide files are read from the paths in the annotations or from the slide_files table.
FILES = ("archive", "table")

STREAMS = {
    "slide-intake": lambda feed, tables, args: listing.queue_new_slides(feed),
    "annotations": lambda feed, tables, args: listing.maintain_annotations(
        feed, tables.reports()
    ),
    "daily-intake": lambda feed, tables, args: listing.track_daily_intake(feed),
    "cleanup": lambda feed, tables, args: features.track_cleanup(feed, args.extractor),
    "tiles": lambda feed, tables, args: features.embed_arriving_tiles(
        feed, _load_extractor(tables, args)
    ),
    "scores": lambda feed, tables, args: features.maintain_slide_scores(
        feed, tables.models[args.model]
    ),
    "confusion": lambda feed, tables, args: predictions.monitor_confusion(feed),
}


def setup(spark: SparkSession, args: Namespace) -> None:
    """Write a study folder's settings, sources and primary dataset, and count its slide files."""
    tables = StudyTables(spark, args.tables)
    set_up_study(tables.config(), tables["slide_listing"], args.study_folder).show(
        truncate=False
    )


def annotate(spark: SparkSession, args: Namespace) -> None:
    """Write annotations.csv: one row per slide, labelled from the mutation sheets."""
    tables = StudyTables(spark, args.tables)
    sources = dict(args.source or [])
    slide_listing = (
        annotation.scan_archive(spark, sources) if sources else tables["slide_listing"]
    )
    if args.output:
        priority = list(sources) or SOURCE_PRIORITY
        annotation.annotate(
            slide_listing,
            _load_reports(tables, args, args.output),
            args.output,
            priority,
        )
    else:
        folder = _get_study_folder(spark, args, "--output")
        annotation.annotate_study(
            folder, slide_listing, _load_reports(tables, args, args.study_folder)
        )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a new slide listing and the current sheets into the annotations table, then export it."""
    tables = StudyTables(spark, args.tables)
    annotations_table = annotation.AnnotationsTable(spark, f"{args.output}/annotations")
    annotations_table.merge(
        tables["slide_listing"], _load_reports(tables, args, args.output)
    )
    write_annotations(annotations_table.read(), args.output)


def audit_files(spark: SparkSession, args: Namespace) -> None:
    """Validate every slide file and all its blocks, and report invalid files with the reasons."""
    tables = StudyTables(spark, args.tables)
    files = _resolve_slide_files(
        tables, deduplicate_slides(tables["slide_listing"]), args
    )
    audit = audit_slide_files(files, tables["slide_scans"], args.output)
    audit.write.parquet(f"{args.output}/slide_file_audit.parquet")


def cut(spark: SparkSession, args: Namespace) -> None:
    """Tile the cohort's slide files and write a new slide_tiles table."""
    cohort = annotation.load_extraction_cohort(
        spark, _resolve_annotations_path(spark, args)
    )
    files = _resolve_slide_files(StudyTables(spark, args.tables), cohort, args)
    cohort_files = Lookup.of(cohort.select("slide"), "slide").attach(files, "left_semi")
    quarantine_files(profile_files(cohort_files, args.tile_um), args.output)
    tiles = cut_tiles(cohort_files, args.tile_px, args.tile_um)
    tiles.write.options(**WIDE_ROW_OPTIONS).parquet(
        f"{args.output}/slide_tiles.parquet"
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Report completed and pending slide counts based on the working store's files."""
    cohort = annotation.load_extraction_cohort(
        spark, _resolve_annotations_path(spark, args)
    )
    progress = get_observed_progress(
        StudyTables(spark, args.tables)["store_files"], args.extractor
    )
    extraction.plan_extraction(cohort, progress, args.slides_per_batch)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a feature bag for every slide in the cohort. Rerun to resume."""
    tables = StudyTables(spark, args.tables)
    annotations = read_annotations(spark, _resolve_annotations_path(spark, args))
    with _open_raw_tiles(tables, annotations, args) as tiles:
        extraction.extract_features(
            annotations,
            tiles,
            _load_extractor(tables, args),
            BagStore(
                spark,
                args.store or _get_study_folder(spark, args, "--store").store_path,
            ),
            tables["store_files"] if "store_files" in tables else None,
            _settings(extraction.ExtractionOptions, args),
        )


def leftovers(spark: SparkSession, args: Namespace) -> None:
    """List a bag store's stale folders, which readers no longer need, for manual deletion."""
    for row in extraction.find_stale_folders(BagStore(spark, args.store)).collect():
        print(row.path)


def import_vectors(spark: SparkSession, args: Namespace) -> None:
    """Validate the tile_features table and import it into a bag store."""
    tables = StudyTables(spark, args.tables)
    maintain.import_vectors(
        tables.vectors(), tables.extractors, BagStore(spark, args.store)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a bag store into a new one, dropping superseded bags and optionally unlisted slides."""
    source = BagStore(spark, args.store)
    target = BagStore(spark, args.output)
    listed_slides = (
        deduplicate_slides(StudyTables(spark, args.tables)["slide_listing"])
        if args.tables
        else None
    )
    maintain.compact_store(source, target, listed_slides).write.parquet(
        target.folder / "compaction.parquet"
    )


def repack(spark: SparkSession, args: Namespace) -> None:
    """Compact a bag store's small and partly superseded writes in place; run leftovers afterwards."""
    maintain.repack_store(
        BagStore(spark, args.store), args.max_dead_share, args.min_write_gb
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Verify a bag store and remove corrupt bags so that extract regenerates them."""
    store = BagStore(spark, args.store)
    bags = verify_store(store) if args.dry_run else repair_store(store)
    bags.groupBy("extractor", "state").count().sort("extractor", "state").show(
        truncate=False
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Remove tile records with a confirmed bag from the catalogue, and list them for deletion."""
    catalogue = maintain.FileCatalogue(spark, f"{args.output}/catalogue")
    catalogue.update(StudyTables(spark, args.tables)["store_files"])
    cohort = annotation.load_extraction_cohort(spark, args.annotations)
    removed = catalogue.clean_tile_records(cohort, args.extractor, args.dry_run)
    if not args.dry_run:
        removed.write.mode("append").parquet(f"{args.output}/removed_records.parquet")


def train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a MIL model, and write the fold models, predictions, curves and summary."""
    options = (
        _settings(TrainingSettings, args),
        args.folds,
        args.run_name,
        args.learning_curves,
    )
    training.cross_validate(*_load_training_inputs(spark, args), *options)


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Run a cross-validated grid search over learning rates and weight decays."""
    grid = (args.peak_rates, args.weight_decays)
    settings = _settings(TrainingSettings, args)
    results = training.sweep_hyperparameters(
        *_load_training_inputs(spark, args), *grid, settings, args.folds
    )
    results.show(results.count())


def train_final(spark: SparkSession, args: Namespace) -> None:
    """Train one model on the whole cohort and save it."""
    settings = _settings(TrainingSettings, args)
    training.train_final_model(
        *_load_training_inputs(spark, args), settings, args.run_name
    )


def fine_tune(spark: SparkSession, args: Namespace) -> None:
    """Fine-tune a saved attention model on full bags and save the result."""
    tables = StudyTables(spark, args.tables)
    model = tables.models[args.model]
    folders = RunFolders(spark, _resolve_runs_path(spark, args))
    settings = _settings(TrainingSettings, args, bag_size=None)
    curve = training.fine_tune(
        *_load_bags(tables, args, model.extractor), model, folders, settings
    )
    curve.show(curve.count())


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score the cohort and the unlabelled patients with a model saved by a training run."""
    tables = StudyTables(spark, args.tables)
    settings = _settings(TrainingSettings, args)
    network = ARCHITECTURES[settings.architecture]
    model = read_model(spark, args.model_folder, network, _load_extractor(tables, args))
    cohort, vectors = _load_bags(tables, args, model.extractor)
    unlabelled = select_unlabelled_cohort(
        read_annotations(spark, _resolve_annotations_path(spark, args))
    )
    scores = prediction.predict(cohort.union(unlabelled), vectors, model, settings)
    scores.write.parquet(f"{args.output}/scores.parquet")


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh an attention model's scores, reading only changed bags."""
    tables = StudyTables(spark, args.tables)
    output = Folder(spark, args.output)
    if args.model_folder:
        model = read_model(
            spark, args.model_folder, AttentionMil(), _load_extractor(tables, args)
        )
    else:
        model = tables.models[args.model]
    slides = PooledSlides(spark, output / "pooled_slides", model)
    slides.refresh(BagStore(spark, args.store))
    annotations = read_annotations(spark, args.annotations)
    cohort = training_cohort(annotations, args.all_cancer_types, args.dx_only)
    staging = ManagedFolder(output, "_staging")
    slides.score_patients(
        cohort.union(select_unlabelled_cohort(annotations))
    ).write.parquet(staging.path)
    output.publish(staging.name, f"scores/{safe_name(model.name)}.parquet")


def predict_files(spark: SparkSession, args: Namespace) -> None:
    """Score patients directly from their slide files, without annotations. Rerun to resume."""
    tables = StudyTables(spark, args.tables)
    if args.model_folder:
        network = ARCHITECTURES[args.architecture]
        model = read_model(
            spark, args.model_folder, network, _load_extractor(tables, args)
        )
    else:
        model = tables.models[args.model]
    slide_listing = tables["slide_listing"]
    options = _settings(extraction.ExtractionOptions, args)
    files = _resolve_slide_files(tables, deduplicate_slides(slide_listing), args)
    prediction.predict_from_files(slide_listing, files, model, args.output, options)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write pooled predictions, curves and a summary for one run or for all runs in a folder."""
    if args.tables:
        folders = RunFolders(spark, _resolve_runs_path(spark, args))
        fold_predictions = StudyTables(spark, args.tables)["fold_predictions"]
        runs = evaluation.pool_runs(folders, fold_predictions, args.model_tag)
        evaluation.evaluate_runs(folders, runs, args.model_tag)
    else:
        evaluation.evaluate_folder(
            spark, _resolve_runs_path(spark, args), args.model_tag
        )


def study(spark: SparkSession, args: Namespace) -> None:
    """Run a study end to end: annotate, extract, cross-validate and evaluate."""
    tables = StudyTables(spark, args.tables)
    options = _settings(extraction.ExtractionOptions, args), _settings(
        TrainingSettings, args
    )
    cohort_options = args.folds, args.all_cancer_types, args.dx_only
    run_study(
        tables, args.output, _load_extractor(tables, args), *options, *cohort_options
    ).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    feed = Feed(spark, args.inbox, args.output, args.files_per_batch, args.interval)
    STREAMS[args.name](feed, StudyTables(spark, args.tables), args).wait()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _settings(
    settings_cls: type[Settings], args: Namespace, **fixed_values: object
) -> Settings:
    cli_values = {
        field.name: getattr(args, field.name)
        for field in fields(settings_cls)
        if field.name in args
    }
    if cli_values.get("steps_per_epoch"):
        cli_values["patients_per_step"] = None
    return settings_cls(
        **{name: value for name, value in cli_values.items() if value is not None},
        **fixed_values,
    )


def _get_study_folder(
    spark: SparkSession, args: Namespace, alternative_flag: str
) -> StudyFolder:
    if not args.study_folder:
        raise SystemExit(f"Give {alternative_flag} or --study-folder")
    return StudyFolder(spark, args.study_folder)


def _resolve_annotations_path(spark: SparkSession, args: Namespace) -> str:
    return (
        args.annotations
        or _get_study_folder(spark, args, "--annotations").annotations_path
    )


def _resolve_runs_path(spark: SparkSession, args: Namespace) -> str:
    return args.output or _get_study_folder(spark, args, "--output").runs_path


def _load_reports(
    tables: StudyTables, args: Namespace, output_folder: str
) -> DataFrame:
    if args.sheets:
        return annotation.load_sheet_exports(tables.spark, args.sheets, output_folder)
    return tables.reports()


def _resolve_slide_files(
    tables: StudyTables, annotations: DataFrame, args: Namespace
) -> DataFrame:
    if args.files == "table":
        return tables["slide_files"]
    return with_mounted_paths(annotations, *args.mount) if args.mount else annotations


def _open_raw_tiles(
    tables: StudyTables, annotations: DataFrame, args: Namespace
) -> AbstractContextManager[DataFrame | TileSource]:
    if args.files:
        return nullcontext(
            ScannerFiles(_resolve_slide_files(tables, annotations, args))
        )
    if args.tile_images:
        # Extraction reads the tiles more than once, so materialise them to decode each image once.
        return temporary_table(read_tile_images(tables.spark, args.tile_images))
    return nullcontext(tables.tiles())


def _load_extractor(tables: StudyTables, args: Namespace) -> Extractor:
    if args.onnx:
        return build_pretrained_extractor(
            args.extractor, qualify_path(tables.spark, args.onnx)
        )
    return tables.extractors[args.extractor]


def _load_bags(
    tables: StudyTables, args: Namespace, extractor: Extractor
) -> tuple[DataFrame, DataFrame]:
    annotations = read_annotations(
        tables.spark, _resolve_annotations_path(tables.spark, args)
    )
    cohort = training_cohort(annotations, args.all_cancer_types, args.dx_only)
    if args.store:
        return cohort, BagStore(tables.spark, args.store).vectors(extractor.name)
    if args.study_folder:
        store = BagStore(
            tables.spark, StudyFolder(tables.spark, args.study_folder).store_path
        )
        if not store.is_empty():
            return cohort, store.vectors(extractor.name)
    return cohort, tables["tile_features"]


def _load_training_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Extractor, RunFolders]:
    tables = StudyTables(spark, args.tables)
    extractor = _load_extractor(tables, args)
    return (
        *_load_bags(tables, args, extractor),
        extractor,
        RunFolders(spark, _resolve_runs_path(spark, args)),
    )
