"""Build and summarise the annotations table, which has one labelled row per slide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from histomill.defaults import (
    MAIN_CANCER_TYPE,
    PRIMARY_TUMOUR,
    SECOND_CANCER_TYPE,
    SOURCE_PRIORITY,
)
from histomill.functions.sql import literal, named_columns, total
from histomill.operators.inventory import INVENTORY_COLUMNS, deduplicate_slides
from histomill.operators.joins import Lookup
from histomill.operators.labels import resolve_patient_labels

IS_PRIMARY = f"sample_type_code = {literal(PRIMARY_TUMOUR)}"
IS_MAIN_TYPE = f"cancer_type = {literal(MAIN_CANCER_TYPE)}"

# Default values for slides whose patient appears in no mutation report.
UNLABELLED_DEFAULTS = {
    "cancer_type": "Unknown",
    "driver": -1,
    "mutated": -1,
    "protein_change": "",
    "driver_category": "",
    "mutation_class": "Unknown",
}


def build_annotations(
    listing: DataFrame, reports: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Deduplicate the listing to one file per slide and label it from the mutation reports."""
    labels = Lookup.of(resolve_patient_labels(reports), "patient")
    return label_slides(deduplicate_slides(listing, priority), labels)


def label_slides(slides: DataFrame, labels: Lookup) -> DataFrame:
    """Join `resolve_patient_labels` output to slides. A matched null cancer type stays null."""
    label_exprs = {
        name: f"if(driver IS NULL, {literal(v)}, {name})"
        for name, v in UNLABELLED_DEFAULTS.items()
    }
    return labels.attach(slides, "left").select(
        *INVENTORY_COLUMNS, *named_columns(**label_exprs)
    )


def compute_annotation_upserts(
    existing: DataFrame,
    new_listing: DataFrame,
    reports: DataFrame,
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> DataFrame:
    """Return the rows to insert or update, given new listing entries and the current reports.

    Existing files are deduplicated together with the new entries, so the old listing is not needed.
    """
    file_columns = ["gcs_path", "source_bucket"]
    candidates = existing.select(*file_columns).union(new_listing.select(*file_columns))
    current = build_annotations(candidates, reports, priority)
    row_struct = f"struct({', '.join(current.columns)})"
    return (
        current.join(
            existing.selectExpr("slide", f"{row_struct} AS old"), "slide", "left"
        )
        .where(f"NOT ({row_struct} <=> old)")
        .selectExpr(
            *current.columns, "if(old IS NULL, 'inserted', 'updated') AS change_kind"
        )
    )


def find_unmatched_patients(annotations: DataFrame) -> DataFrame:
    """Return unlabelled patients, with counts of their slides excluded from training."""
    return (
        annotations.where("driver = -1")
        .groupBy("patient")
        .agg(
            *named_columns(
                n_slides="count(*)", n_primary_slides=f"count_if({IS_PRIMARY})"
            )
        )
    )


def summarise_annotations(annotations: DataFrame) -> DataFrame:
    """Return one row of slide, patient and class counts, with the positive class weight."""
    is_primary_main_type = f"{IS_PRIMARY} AND {IS_MAIN_TYPE}"
    patient_counts = annotations.groupBy("patient").agg(
        *named_columns(
            slides="count(*)",
            unmatched="count_if(driver = -1)",
            tumour=f"count_if({IS_PRIMARY})",
            main_type=f"count_if({is_primary_main_type})",
            second_type=f"count_if({IS_PRIMARY} AND cancer_type = {literal(SECOND_CANCER_TYPE)})",
            positive=f"count_if({is_primary_main_type} AND driver = 1)",
            negative=f"count_if({is_primary_main_type} AND driver = 0)",
        )
    )
    return patient_counts.agg(
        *named_columns(
            n_slides=total("slides"),
            n_patients="count(*)",
            n_unmatched=total("unmatched"),
            n_primary=total("tumour"),
            n_primary_luad=total("main_type"),
            n_primary_lusc=total("second_type"),
            n_pos_slides=total("positive"),
            n_pos_patients="count_if(positive > 0)",
            n_neg_slides=total("negative"),
            n_neg_patients="count_if(negative > 0)",
            pos_weight="try_divide(sum(negative), sum(positive))",
        )
    )


def count_labels_by_slide_type(annotations: DataFrame) -> DataFrame:
    """Count primary slides of the main cancer type by slide type and label."""
    slides = annotations.where(f"{IS_PRIMARY} AND {IS_MAIN_TYPE}")
    return _count_labels(slides, "slide_type", n_wt=0, n_driver=1)


def count_labels_by_cancer_type(annotations: DataFrame) -> DataFrame:
    """Count primary slides by cancer type and label."""
    slides = annotations.where(f"{IS_PRIMARY} AND cancer_type IS NOT NULL")
    return _count_labels(slides, "cancer_type", n_unknown=-1, n_wt=0, n_driver=1)


def _count_labels(slides: DataFrame, group_column: str, **labels: int) -> DataFrame:
    count_exprs = {
        name: f"count_if(driver = {label})" for name, label in labels.items()
    }
    return slides.groupBy(group_column).agg(*named_columns(**count_exprs))
