"""End-to-end study pipeline: annotate, extract, cross-validate, evaluate."""

from pyspark.sql import DataFrame

from histomill.defaults import FOLDS
from histomill.jobs.annotate import annotate, annotate_study
from histomill.jobs.evaluate import evaluate_folder, evaluate_runs
from histomill.jobs.extract import ExtractionOptions, extract_features
from histomill.jobs.train import train_folds
from histomill.models.extractors import Extractor
from histomill.models.optimiser import DEFAULT_TRAINING, TrainingSettings
from histomill.operators.cohorts import training_cohort
from histomill.operators.joins import Lookup
from histomill.operators.vectors import filter_by_extractors
from histomill.operators.wide_rows import anti_join_without_shuffle
from histomill.sources.bag_store import BagStore
from histomill.sources.runs import RunFolders
from histomill.sources.study_folder import StudyFolder
from histomill.sources.tables import StudyTables
from histomill.workspace import create_small_dataframe

_METRICS = (
    "oof_auc",
    "oof_auprc",
    "oof_f1",
    "oof_sensitivity",
    "oof_specificity",
    "opt_threshold",
)


def run_study(
    tables: StudyTables,
    output_folder: str,
    extractor: Extractor,
    extraction: ExtractionOptions = ExtractionOptions(),
    training: TrainingSettings = DEFAULT_TRAINING,
    folds: int = FOLDS,
    all_cancer_types: bool = False,
    dx_only: bool = False,
) -> DataFrame:
    """Run all four stages, each on the previous stage's output, and return a one-row summary.

    Vectors of slides already processed in the working store are read from ``tile_features``. All
    other slides are extracted into ``store`` under the output folder, which is reused on restart.
    """
    annotated = annotate(tables["slide_listing"], tables.reports(), output_folder)

    store = BagStore(tables.spark, f"{output_folder}/store")
    plan = extract_features(
        annotated.rows,
        tables.tiles(),
        extractor,
        store,
        tables["store_files"],
        extraction,
    ).plan
    extracted_bags = store.manifest(extractor.name)
    precomputed_slides = plan.steps.where("is_done").join(
        extracted_bags, "slide", "left_anti"
    )
    cohort = training_cohort(annotated.rows, all_cancer_types, dx_only)
    # Unlike joining on the slides to keep, this anti join never shuffles vectors at any size.
    excluded_slides = Lookup.of(
        cohort.select("slide").join(precomputed_slides, "slide", "left_anti"), "slide"
    )
    precomputed_vectors = anti_join_without_shuffle(
        filter_by_extractors(tables.vectors(), [extractor]), excluded_slides
    )
    vectors = store.vectors(extractor.name).unionByName(precomputed_vectors)

    folders = RunFolders(tables.spark, f"{output_folder}/runs")
    trained = train_folds(cohort, vectors, extractor, folders, {None: training}, folds)
    evaluation = evaluate_runs(folders, trained.runs, trained.model_tag)

    summary = evaluation.by_run.get(trained.runs[0], {})
    counts = {
        "n_annotated": annotated.summary["n_slides"],
        "n_new_bags": extracted_bags.count(),
        "n_patients": trained.n_patients,
        "n_driver": trained.n_driver,
        "n_wt": trained.n_patients - trained.n_driver,
        "n_tiles": trained.n_tiles,
    }
    schema = [f"{name} long" for name in counts] + [
        f"{name} double" for name in _METRICS
    ]
    row = *counts.values(), *map(summary.get, _METRICS)
    return create_small_dataframe(tables.spark, [row], ", ".join(schema))


def run_from_folder(
    tables: StudyTables,
    study: StudyFolder,
    extractor: Extractor,
    training: TrainingSettings = DEFAULT_TRAINING,
    folds: int = FOLDS,
    all_cancer_types: bool = False,
    dx_only: bool = False,
) -> DataFrame:
    """Annotate, cross-validate on ``tile_features`` and evaluate, as configured in a study folder.

    Returns each fold's sizes as reported before training, with its AUC and the pooled out-of-fold
    AUC. ``n_scored`` counts the patients who have a bag.
    """
    annotated = annotate_study(study, tables["slide_listing"], tables.reports())
    cohort = training_cohort(annotated.rows, all_cancer_types, dx_only)
    folders = RunFolders(tables.spark, study.runs_path)
    vectors = tables["tile_features"]
    trained = train_folds(cohort, vectors, extractor, folders, {None: training}, folds)
    [run], summary = trained.runs, {}
    if trained.n_patients:
        summary = evaluate_folder(
            tables.spark, folders.folder / run, trained.model_tag
        ).by_run[run]

    fold_aucs = {fold["fold"]: fold["auc"] for fold in summary.get("folds", [])}
    rows = [
        (
            *fold_size,
            trained.n_patients,
            fold_aucs.get(fold_size.fold),
            summary.get("oof_auc"),
        )
        for fold_size in trained.fold_sizes
    ]
    schema = """
        fold int, n_train long, n_train_driver long, n_val long, n_val_driver long,
        lacks_class boolean, n_slides long, n_scored long, fold_auc double, oof_auc double
    """
    return create_small_dataframe(tables.spark, rows, schema)
