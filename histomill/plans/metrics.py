"""Queries on the predictions of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession

from histomill.jobs import evaluate
from histomill.operators import predictions, ranking, run_comparison, thresholds
from histomill.operators.approximate_ranking import approximate_ranking_metrics
from histomill.operators.labels import resolve_patient_labels
from histomill.operators.ordering import Ordered
from histomill.sources.runs import RunFolders
from histomill.sources.tables import StudyTables
from histomill.workspace import scratch_folder


def fold_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one prediction file per run and fold."""
    return predictions.select_fold_files(
        StudyTables(spark, data_dir)["fold_predictions"]
    )


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each run's out-of-fold predictions into its run folder and return the stored rows."""
    folders, runs = _pool_run_predictions(spark, data_dir)
    return folders.pooled(runs)


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's curves and summary, and return the unrounded summaries."""
    return evaluate.evaluate_runs(*_pool_run_predictions(spark, data_dir)).rows


def oof_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and prevalence per run."""
    return ranking.compute_ranking_metrics(_sweep_scores_by_run(spark, data_dir))


def auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC with a 95% confidence interval.

    With few driver patients, small differences in AUC are noise.
    """
    return ranking.auc_intervals(_sweep_scores_by_run(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of runs for a significant difference in ranking quality on shared patients."""
    return run_comparison.compare_runs(_load_oof_predictions(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per run without sorting."""
    return approximate_ranking_metrics(_load_oof_predictions(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision and counts per fold."""
    return ranking.compute_fold_metrics(_load_oof_predictions(spark, data_dir))


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per tissue source site to detect site bias."""
    return ranking.site_metrics(_load_oof_predictions(spark, data_dir))


def cumulative_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts at every possible threshold."""
    return ranking.compute_confusion_counts(_sweep_scores_by_run(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each run's pooled and per-fold ROC curves."""
    return ranking.compute_roc_points(
        ranking.sweep_curves(_load_oof_predictions(spark, data_dir))
    )


def pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each run's pooled and per-fold precision-recall curves."""
    return ranking.compute_precision_recall_points(
        ranking.sweep_curves(_load_oof_predictions(spark, data_dir))
    )


def roc_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's pooled ROC curve for plotting."""
    return ranking.downsample_roc_points(_sweep_scores_by_run(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 in each run, with its sensitivity and specificity."""
    return thresholds.best_f1_points(_sweep_scores_by_run(spark, data_dir))


def patient_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each prediction at its run's best threshold and flag misclassifications."""
    return thresholds.classify_predictions(_load_oof_predictions(spark, data_dir))


def held_out_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's error rates at a threshold selected on the other folds."""
    return thresholds.held_out_threshold_metrics(_load_oof_predictions(spark, data_dir))


def run_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for missing folds, invalid rows, leakage, stale labels and unscored patients."""
    tables = StudyTables(spark, data_dir)
    labels = resolve_patient_labels(tables.reports())
    return predictions.audit_runs(
        tables["fold_predictions"], labels, tables.training_cohort()
    )


def _load_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.get_oof_predictions(
        StudyTables(spark, data_dir)["fold_predictions"]
    )


def _sweep_scores_by_run(spark: SparkSession, data_dir: str) -> Ordered:
    return ranking.sweep_scores(_load_oof_predictions(spark, data_dir), ["run"])


def _pool_run_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[RunFolders, list[str]]:
    folders = RunFolders(spark, scratch_folder(spark, "runs"))
    return folders, evaluate.pool_runs(
        folders, StudyTables(spark, data_dir)["fold_predictions"]
    )
