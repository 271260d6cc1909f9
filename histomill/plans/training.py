"""Queries that train models. Each leaves its run folders in the shared scratch space."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import EXTRACTOR, MODEL
from histomill.jobs import train
from histomill.jobs.predict import predict
from histomill.jobs.project import set_up_study
from histomill.jobs.study import run_from_folder, run_study
from histomill.models.optimiser import TrainingSettings
from histomill.operators.cohorts import training_cohort, select_unlabelled_cohort
from histomill.sources.runs import RunFolders
from histomill.sources.study_folder import StudyFolder
from histomill.sources.tables import StudyTables
from histomill.workspace import materialise, scratch_folder

# The default learning rate suits many thousands of steps; a few hundred need a much higher one.
TRAINING = TrainingSettings(peak_rate=2e-2, patients_per_step=32)
DEEP_TRAINING = replace(TRAINING, peak_rate=5e-3)
LOW_LR_TRAINING = TrainingSettings(peak_rate=1e-4, patients_per_step=64)

SWEEP_RATES = (1e-4, 1e-2, 5e-2)
SWEEP_DECAYS = (1e-5, 1e-2)


def cross_validate_mil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attention model's out-of-fold predictions from three patient-level folds."""
    return _run_cross_validation(spark, data_dir, TRAINING)


def cross_validate_clam_sb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of the clustering-constrained model with a single branch."""
    return _run_cross_validation(
        spark, data_dir, replace(DEEP_TRAINING, architecture="clam_sb")
    )


def cross_validate_clam_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of the clustering-constrained model with per-class branches."""
    return _run_cross_validation(
        spark, data_dir, replace(DEEP_TRAINING, architecture="clam_mb")
    )


def cross_validate_transmil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions of the transformer model with self-attention across tiles."""
    return _run_cross_validation(
        spark, data_dir, replace(DEEP_TRAINING, architecture="transmil")
    )


def mil_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss per fold and epoch (learning rate 1e-4, batch size 64)."""
    tables = StudyTables(spark, data_dir)
    folders = _create_run_folders(spark)
    inputs = (
        tables.training_cohort(),
        tables["tile_features"],
        tables.extractors[EXTRACTOR],
    )
    result = train.train_folds(
        *inputs, folders, {None: LOW_LR_TRAINING}, with_curves=True
    )
    return folders.learning_curves(result.runs[0])


def mil_option_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search learning rate and weight decay by cross-validated AUC, flagging the best pair."""
    tables = StudyTables(spark, data_dir)
    return train.sweep_hyperparameters(
        tables.training_cohort(),
        tables["tile_features"],
        tables.extractors[EXTRACTOR],
        _create_run_folders(spark),
        SWEEP_RATES,
        SWEEP_DECAYS,
        TRAINING,
    )


def extractor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extractors by cross-validated AUC on the same slides and folds."""
    tables = StudyTables(spark, data_dir)
    return train.compare_extractors(
        tables.training_cohort(),
        tables["tile_features"],
        tables.extractors,
        _create_run_folders(spark),
        TRAINING,
    )


def mil_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the main saved model for 20 exact-gradient epochs and return the loss curve."""
    tables = StudyTables(spark, data_dir)
    return train.fine_tune(
        tables.training_cohort(),
        tables["tile_features"],
        tables.models[MODEL],
        _create_run_folders(spark),
    )


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole cohort, and score labelled and unlabelled patients with that model."""
    tables = StudyTables(spark, data_dir)
    annotations = materialise(tables.annotations())
    vectors = tables["tile_features"]
    cohort = training_cohort(annotations)
    model = train.train_final_model(
        cohort,
        vectors,
        tables.extractors[EXTRACTOR],
        _create_run_folders(spark),
        TRAINING,
    )
    return predict(cohort.union(select_unlabelled_cohort(annotations)), vectors, model)


def slides_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end from the listing, sheets and raw tiles, and return a summary row."""
    tables = StudyTables(spark, data_dir)
    folder = scratch_folder(spark, "study")
    return run_study(tables, folder, tables.extractors[EXTRACTOR], training=TRAINING)


def study_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a study from its folder on DX slides of all cancer types; return fold sizes and AUCs."""
    tables = StudyTables(spark, data_dir)
    folder = scratch_folder(spark, "study")
    set_up_study(tables.config(), tables["slide_listing"], folder)
    inputs = tables, StudyFolder(spark, folder), tables.extractors[EXTRACTOR]
    return run_from_folder(*inputs, TRAINING, all_cancer_types=True, dx_only=True)


def _run_cross_validation(
    spark: SparkSession, data_dir: str, settings: TrainingSettings
) -> DataFrame:
    tables = StudyTables(spark, data_dir)
    folders = _create_run_folders(spark)
    extractor = tables.extractors[EXTRACTOR]
    result = train.cross_validate(
        tables.training_cohort(), tables["tile_features"], extractor, folders, settings
    )
    return folders.pooled(result.runs).select(
        "patient", "fold", "y_true", "y_pred0", "y_pred1"
    )


def _create_run_folders(spark: SparkSession) -> RunFolders:
    return RunFolders(spark, scratch_folder(spark, "runs"))
