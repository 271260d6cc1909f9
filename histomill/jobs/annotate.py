"""Stage 1: build the annotations for downstream stages from the archive and mutation sheets."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import SOURCE_PRIORITY
from histomill.functions.sql import total
from histomill.operators import annotations as summaries
from histomill.operators import inventory
from histomill.operators.annotations import compute_annotation_upserts
from histomill.operators.cohorts import select_extraction_cohort
from histomill.operators.joins import Lookup
from histomill.operators.labels import HAS_PATIENT, resolve_patient_labels, union_sheets
from histomill.sources import schemas
from histomill.sources.archive import list_slide_files
from histomill.sources.csv_files import (
    read_annotations,
    read_sheets,
    write_annotations,
    write_csv,
)
from histomill.sources.quarantine import quarantine
from histomill.sources.study_folder import StudyFolder
from histomill.sources.upsert_table import UpsertTable
from histomill.workspace import (
    materialise_with_metrics,
    observe_metrics,
    run_concurrently,
)

log = logging.getLogger(__name__)

# Cancer types are entered manually in the sheets, so their cardinality is unbounded.
MAX_LOGGED_CANCER_TYPES = 50


@dataclass(frozen=True)
class AnnotationResult:
    """The annotations' output path, the rows read back from it, and summary metrics."""

    path: str
    rows: DataFrame
    summary: dict[str, Any]
    n_copies_dropped: int


def annotate(
    listing: DataFrame,
    reports: DataFrame,
    output_folder: str,
    priority: Sequence[str] = SOURCE_PRIORITY,
    file_name: str = "annotations.csv",
) -> AnnotationResult:
    """Deduplicate and label slides, overwrite the annotations, and log cohort statistics.

    Label counts by cancer type are written to ``cancer_types.csv`` if there are too many to log.
    """
    spark = listing.sparkSession
    deduplicated = inventory.deduplicate_slides(
        listing, priority, n="count(DISTINCT gcs_path, source_bucket)"
    )
    (slides, metrics), labels = run_concurrently(
        spark,
        lambda: materialise_with_metrics(deduplicated, n_copies=total("n - 1")),
        lambda: Lookup.of(resolve_patient_labels(reports), "patient"),
    )
    annotations = summaries.label_slides(slides, labels)
    cancer_type_counts = summaries.count_labels_by_cancer_type(annotations)
    path, totals, by_slide_type, by_cancer_type = run_concurrently(
        spark,
        lambda: write_annotations(annotations, output_folder, file_name, suffix=""),
        lambda: summaries.summarise_annotations(annotations).first(),
        lambda: summaries.count_labels_by_slide_type(annotations).collect(),
        lambda: cancer_type_counts.sort("cancer_type").take(
            MAX_LOGGED_CANCER_TYPES + 1
        ),
    )
    summary = totals.asDict()
    n_duplicates = metrics["n_copies"]
    if totals.n_unmatched:
        log.warning(
            "%d slides have no label and will not be trained on", totals.n_unmatched
        )
    log.info("Wrote %s, dropping %d redundant copies: %s", path, n_duplicates, summary)
    for row in sorted(by_slide_type) + by_cancer_type[:MAX_LOGGED_CANCER_TYPES]:
        log.info("Primary tumour slides: %s", row.asDict())
    if len(by_cancer_type) > MAX_LOGGED_CANCER_TYPES:
        log.info(
            "All types are in %s",
            write_csv(cancer_type_counts, output_folder, "cancer_types"),
        )
    return AnnotationResult(path, read_annotations(spark, path), summary, n_duplicates)


def annotate_study(
    study: StudyFolder, listing: DataFrame, reports: DataFrame
) -> AnnotationResult:
    """Run `annotate` on a study's active sources, writing to its configured annotations path."""
    folder, _, file_name = study.annotations_path.rpartition("/")
    return annotate(study.active_lines(listing), reports, folder, file_name=file_name)


def load_extraction_cohort(spark: SparkSession, annotations_path: str) -> DataFrame:
    """Load the labelled primary tumour slides from an annotations file and log the class counts."""
    cohort = select_extraction_cohort(read_annotations(spark, annotations_path))
    class_counts = cohort.selectExpr(
        "count_if(driver = 1)", "count_if(driver = 0)"
    ).first()
    log.info("The cohort has %d driver and %d wild-type slides", *class_counts)
    return cohort


def scan_archive(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """List the slide files under the tagged source folders and log the file count per source."""
    listing = list_slide_files(spark, sources)
    counts = dict(listing.groupBy("source_bucket").count().collect())
    for tag, folder in sources.items():
        log.info("%s (%s) holds %d slide files", tag, folder, counts.get(tag, 0))
    return listing


def audit_listing(listing: DataFrame, output_folder: str) -> DataFrame:
    """Quarantine lines that are not study slides and return a per-folder ingestion report."""
    quarantine(inventory.find_rejected_lines(listing), output_folder, "listing_lines")
    return inventory.build_ingestion_report(listing)


def load_sheet_exports(
    spark: SparkSession, sheets_folder: str, output_folder: str
) -> DataFrame:
    """Load the reports from the three CSV exports, quarantining rows without a patient."""
    reports = union_sheets(read_sheets(spark, sheets_folder))
    quarantine(reports.where(f"NOT {HAS_PATIENT}"), output_folder, "sheet_rows")
    return reports.where(HAS_PATIENT)


class AnnotationsTable:
    """Annotations table that supports incremental upserts without rereading the full listing."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.ANNOTATIONS}, change_kind string"
        self._table = UpsertTable(spark, path, schema, keys=["slide"])

    def merge(
        self,
        new_lines: DataFrame,
        reports: DataFrame,
        priority: Sequence[str] = SOURCE_PRIORITY,
    ) -> dict[str, int]:
        """Upsert from new listing lines and current reports; return insert and update counts."""
        existing = self._table.read().drop("change_kind")
        upserts, observation = observe_metrics(
            compute_annotation_upserts(existing, new_lines, reports, priority),
            inserted="count_if(change_kind = 'inserted')",
            updated="count_if(change_kind = 'updated')",
        )
        self._table.upsert(upserts)
        log.info("Merged a delivery into the annotations: %s", observation.get)
        return observation.get

    def read(self) -> DataFrame:
        """Read the annotations with each slide's ``change_kind`` from the latest merge."""
        latest_version = self._table.latest_version() or 0
        return self._table.read_with_versions().selectExpr(
            *schemas.ANNOTATION_COLUMNS,
            f"if(version = {latest_version}, change_kind, 'unchanged') AS change_kind",
        )
