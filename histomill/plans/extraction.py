"""Queries that plan, run and check feature extraction and its stores."""

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import EXTRACTOR, MODEL
from histomill.jobs import extract, maintain
from histomill.jobs.predict import predict_from_files
from histomill.operators import store_files
from histomill.operators.cohorts import select_extraction_cohort
from histomill.operators.embedding import embed_tiles
from histomill.operators.inventory import parse_slide_lines
from histomill.operators.scans import compute_grid_shapes
from histomill.operators.staining import prepare_tiles
from histomill.operators.vectors import audit_bags
from histomill.plans.cohort import PILOT_SLIDES_PER_CLASS
from histomill.sources.bag_store import BagStore
from histomill.sources.csv_files import read_annotations, write_annotations
from histomill.sources.tables import StudyTables
from histomill.sources.tile_sources import ScannerFiles
from histomill.workspace import scratch_folder


def extraction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run plan: each cohort slide's next step, and its batch if it has no bag."""
    tables = StudyTables(spark, data_dir)
    progress = store_files.get_observed_progress(tables["store_files"])
    return extract.plan_extraction(
        select_extraction_cohort(tables.annotations()), progress
    ).slides


def extraction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tiling workload and tile record disk usage of each planned batch."""
    shapes = compute_grid_shapes(StudyTables(spark, data_dir)["slide_scans"])
    return store_files.estimate_batch_workloads(
        extraction_plan(spark, data_dir), shapes
    )


def extraction_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, empty and missing bags per extractor and source folder."""
    tables = StudyTables(spark, data_dir)
    extractor_names = [extractor.name for extractor in tables.extractors]
    cohort = select_extraction_cohort(tables.annotations())
    return store_files.extraction_progress(
        cohort, tables["store_files"], extractor_names
    )


def extract_feature_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the missing bags into a new store and return the stored vectors."""
    store, _ = _run_extraction(
        StudyTables(spark, data_dir), extract.ExtractionOptions()
    )
    return store.vectors(EXTRACTOR).drop("extractor")


def extract_sampled_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a balanced pilot sample without stain normalisation and report per-slide outcomes."""
    options = extract.ExtractionOptions(
        normaliser="none", sample=PILOT_SLIDES_PER_CLASS
    )
    store, extraction = _run_extraction(StudyTables(spark, data_dir), options)
    return extract.get_slide_outcomes(extraction.plan, store, EXTRACTOR)


def slide_files_to_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract missing bags directly from scanner files and report each cohort slide's outcome."""
    tables = StudyTables(spark, data_dir)
    files = ScannerFiles(tables["slide_files"])
    store, extraction = _run_extraction(tables, extract.ExtractionOptions(), files)
    return extract.get_file_outcomes(extraction, store, tables.extractors[EXTRACTOR])


def feature_bag_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all tile vectors, import them into a new bag store and return its manifest."""
    return _import_bag_store(StudyTables(spark, data_dir)).manifest().drop("write_id")


def bag_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all tissue tiles and upsert the resulting bags into the imported store."""
    tables = StudyTables(spark, data_dir)
    return _merge_fresh_bags(tables, _import_bag_store(tables))


def bag_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the upserted store bag by bag into a new one, omitting replaced or unlisted bags."""
    tables = StudyTables(spark, data_dir)
    source_store = _import_bag_store(tables)
    target_store = BagStore(spark, scratch_folder(spark, "store"))
    _merge_fresh_bags(tables, source_store)
    return maintain.compact_store(
        source_store, target_store, parse_slide_lines(tables["slide_listing"])
    )


def bag_store_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge replaced bags from the upserted store in place, repacking only the affected writes."""
    tables = StudyTables(spark, data_dir)
    store = _import_bag_store(tables)
    _merge_fresh_bags(tables, store)
    return maintain.repack_store(store, max_dead_share=0, min_write_gb=0).drop(
        "mean_norm"
    )


def predict_from_slide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's driver score directly from scanner files using the main model."""
    tables = StudyTables(spark, data_dir)
    folder = scratch_folder(spark, "prediction")
    listing = tables["slide_listing"]
    files = tables["slide_files"]
    return predict_from_files(listing, files, tables.models[MODEL], folder).drop(
        "model"
    )


def tile_record_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue the working store and remove tile records whose bag was stored successfully."""
    tables = StudyTables(spark, data_dir)
    catalogue = maintain.FileCatalogue(spark, scratch_folder(spark, "catalogue"))
    catalogue.update(tables["store_files"])
    return catalogue.clean_tile_records(select_extraction_cohort(tables.annotations()))


def bag_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bag files, stored vectors and the inventory to find corrupt or orphaned bags."""
    tables = StudyTables(spark, data_dir)
    files = store_files.get_bag_files(tables["store_files"])
    slides = parse_slide_lines(tables["slide_listing"])
    return audit_bags(tables["tile_features"], files, slides, tables.extractors)


def _run_extraction(
    tables: StudyTables,
    options: extract.ExtractionOptions,
    files: ScannerFiles | None = None,
) -> tuple[BagStore, extract.ExtractionResult]:
    folder = scratch_folder(tables.spark, "extraction")
    path = write_annotations(tables.annotations(), folder)
    store = BagStore(tables.spark, f"{folder}/store")
    return store, extract.extract_features(
        read_annotations(tables.spark, path),
        files or tables.tiles(),
        tables.extractors[EXTRACTOR],
        store,
        tables["store_files"],
        options,
    )


def _import_bag_store(tables: StudyTables) -> BagStore:
    store = BagStore(tables.spark, scratch_folder(tables.spark, "store"))
    maintain.import_vectors(tables.vectors(), tables.extractors, store)
    return store


def _merge_fresh_bags(tables: StudyTables, store: BagStore) -> DataFrame:
    extractor = tables.extractors[EXTRACTOR]
    new_vectors = embed_tiles(prepare_tiles(tables.tiles(), "none"), [extractor])
    return maintain.replace_bags(new_vectors, store, extractor, "none")
