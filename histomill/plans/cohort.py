"""Queries on the archive listing, the mutation sheets and the cohorts derived from them."""

from pyspark.sql import DataFrame, SparkSession

from histomill.jobs import annotate, project
from histomill.operators import annotations, cohorts, inventory, labels, splits
from histomill.sources.csv_files import write_annotations
from histomill.sources.tables import StudyTables
from histomill.workspace import materialise, scratch_folder

PILOT_SLIDES_PER_CLASS = 100


def setup_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a study folder and count the slide files in each registered source."""
    tables = StudyTables(spark, data_dir)
    folder = scratch_folder(spark, "study")
    return project.set_up_study(tables.config(), tables["slide_listing"], folder)


def build_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annotations file, one labelled row per slide, and return the written rows."""
    tables = StudyTables(spark, data_dir)
    folder = scratch_folder(spark, "annotations")
    return annotate.annotate(tables["slide_listing"], tables.reports(), folder).rows


def annotations_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction cohort as the downstream job reads it, after a CSV round trip."""
    annotations_df = StudyTables(spark, data_dir).annotations()
    path = write_annotations(annotations_df, scratch_folder(spark, "annotations"))
    return annotate.load_extraction_cohort(spark, path)


def slide_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed slide file with patient, sample and slide fields parsed from its name."""
    return inventory.slide_inventory(StudyTables(spark, data_dir)["slide_listing"])


def listing_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion outcomes of listing rows per source folder and quarantine rejected rows."""
    listing = StudyTables(spark, data_dir)["slide_listing"]
    return annotate.audit_listing(listing, scratch_folder(spark, "intake"))


def duplicate_slide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate slide files, each with the copy that is used instead."""
    return inventory.find_redundant_copies(
        StudyTables(spark, data_dir)["slide_listing"]
    )


def approx_inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct slide and patient counts by folder and slide type for a quick overview."""
    return inventory.approximate_counts(StudyTables(spark, data_dir)["slide_listing"])


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one label per patient by priority: driver, then other mutation, then wild type."""
    return labels.resolve_patient_labels(StudyTables(spark, data_dir).reports())


def mutation_sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's rows, distinct patients and overrides by a higher-priority sheet."""
    return labels.summarise_sheets(StudyTables(spark, data_dir).reports())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with conflicting labels across sheets for review by a curator."""
    return labels.label_conflicts(StudyTables(spark, data_dir).reports())


def unmatched_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scanned patients with no label and the slides excluded from training as a result."""
    return annotations.find_unmatched_patients(
        StudyTables(spark, data_dir).annotations()
    )


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with slide and patient counts, class sizes and the positive class weight."""
    return annotations.summarise_annotations(StudyTables(spark, data_dir).annotations())


def slide_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary LUAD slides by slide type and label."""
    return annotations.count_labels_by_slide_type(
        StudyTables(spark, data_dir).annotations()
    )


def cancer_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary tumour slides by cancer type and label."""
    return annotations.count_labels_by_cancer_type(
        StudyTables(spark, data_dir).annotations()
    )


def training_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labelled primary LUAD tumour slides used for training."""
    return StudyTables(spark, data_dir).training_cohort()


def cohort_option_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cohort sizes when including all cancer types or only diagnostic slides."""
    return cohorts.summarise_cohort_options(StudyTables(spark, data_dir).annotations())


def dataset_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slides in each configured dataset with their class names."""
    tables = StudyTables(spark, data_dir)
    return project.select_datasets(tables.config(), tables.annotations())


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and loss weight of each class."""
    return cohorts.class_weights(training_cohort(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a seeded pilot sample with equal numbers of driver and wild-type slides."""
    cohort = cohorts.select_extraction_cohort(
        StudyTables(spark, data_dir).annotations()
    )
    slides = cohort.select("slide", "patient", "driver")
    return splits.draw_balanced_sample(slides, PILOT_SLIDES_PER_CLASS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training patient to a stratified cross-validation fold."""
    return splits.stratified_folds(training_cohort(spark, data_dir))


def fold_slide_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split slides into training and validation sets per fold, with no patient in both."""
    cohort = materialise(training_cohort(spark, data_dir))
    return splits.assign_train_val_splits(cohort, splits.stratified_folds(cohort))


def fold_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by class in each fold's training and validation sets."""
    return splits.fold_sizes(stratified_folds(spark, data_dir))
