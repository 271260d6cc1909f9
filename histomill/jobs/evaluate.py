"""Stage 4: pool the fold predictions of training runs, and write their curves and summaries."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import MODEL_TAG
from histomill.functions.sql import literal, literals, named_columns
from histomill.operators import ranking
from histomill.operators.ordering import Ordered
from histomill.operators.predictions import select_fold_rows
from histomill.operators.thresholds import best_f1_point_sql, with_error_rates
from histomill.sources.files import Folder
from histomill.sources.runs import RunFolders, is_run_folder
from histomill.workspace import materialise, run_concurrently

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"
SUMMARY_DIGITS = 4


@dataclass(frozen=True)
class EvaluationResult:
    """Unrounded summaries of runs with usable predictions. Only `by_run` has per-fold metrics."""

    rows: DataFrame
    by_run: dict[str, dict[str, Any]]


def evaluate_folder(
    spark: SparkSession, path: str, model_tag: str = MODEL_TAG
) -> EvaluationResult:
    """Pool and evaluate the run at `path`, or all runs under it if it is not a run folder.

    Raises `FileNotFoundError` without writing a summary if there are no usable predictions.
    """
    folder = Folder(spark, path)
    if is_run_folder(folder):
        parent, _, run = folder.path.rpartition("/")
        folders, runs = RunFolders(spark, parent), [run]
    else:
        folders = RunFolders(spark, path)
        runs = folders.runs()
    if runs:
        evaluation = evaluate_runs(
            folders, pool_runs(folders, None, model_tag, runs), model_tag
        )
        if evaluation.by_run:
            return evaluation
    raise FileNotFoundError(f"{folder.path} holds no predictions; train a model first")


def pool_runs(
    folders: RunFolders,
    predictions: DataFrame | None = None,
    model_tag: str = MODEL_TAG,
    runs: list[str] | None = None,
) -> list[str]:
    """Write any missing pooled predictions for `runs` (default: all) and return the run names.

    Reads from `predictions` if given, otherwise from the fold files in the run folders. Runs
    that are already pooled are skipped.
    """
    if runs is None and predictions is None:
        runs = folders.runs()
    elif runs is None:
        runs = sorted(
            predictions.agg(*named_columns(runs="collect_set(run)")).first().runs
        )
    if unpooled := folders.without_pooled(runs):
        if predictions is None:
            predictions = folders.fold_predictions(unpooled)
        unpooled_predictions = predictions.where(f"run IN ({literals(unpooled)})")
        folders.write_pooled(
            select_fold_rows(unpooled_predictions, model_tag), unpooled
        )
    log.info(
        "Pooled the folds of %d runs and reused %d",
        len(unpooled),
        len(runs) - len(unpooled),
    )
    return runs


def evaluate_runs(
    folders: RunFolders, runs: Sequence[str], model_tag: str = MODEL_TAG
) -> EvaluationResult:
    """Write ROC and PR curves and a JSON summary per run from the stored pooled predictions."""
    sweep = ranking.sweep_curves(folders.pooled(runs)).settled()
    summaries, *_ = run_concurrently(
        folders.spark,
        lambda: materialise(_summarise_runs(sweep, model_tag)),
        lambda: folders.write_curves(
            ranking.compute_roc_points(sweep), runs, "roc_curves"
        ),
        lambda: folders.write_curves(
            ranking.compute_precision_recall_points(sweep), runs, "pr_curves"
        ),
    )
    by_run = {row.run: row.asDict(recursive=True) for row in summaries.collect()}
    for run in runs:
        if run not in by_run:
            log.warning("The run %s has no usable predictions", run)
            continue
        summary = _round_metric(by_run[run])
        folders.write_document(run, SUMMARY_FILE, summary)
        for fold in summary.pop("folds"):
            log.info("%s: %s", run, fold)
        log.info("Pooled over folds: %s", summary)
    return EvaluationResult(summaries.drop("folds"), by_run)


def _summarise_runs(sweep: Ordered, model_tag: str) -> DataFrame:
    curve_metrics = with_error_rates(
        ranking.compute_ranking_metrics(sweep, best=best_f1_point_sql()), "best"
    )
    is_pooled = f"curve = '{ranking.POOLED_CURVE}'"
    pooled_columns = {
        "n_patients": "n_rows",
        "n_driver": "n_pos",
        "n_wt": "n_neg",
        "oof_auc": "auc",
        "oof_auprc": "auprc",
        "oof_f1": "f1",
        "oof_sensitivity": "sensitivity",
        "oof_specificity": "specificity",
        "opt_threshold": "threshold",
    }
    fold_sql = "struct(int(substr(curve, 5)) fold, auc, auprc, n_rows n_patients, n_pos n_driver)"
    return curve_metrics.groupBy("run").agg(
        *named_columns(model=literal(model_tag), n_folds=f"count_if(NOT {is_pooled})"),
        *named_columns(
            **{k: f"max(if({is_pooled}, {v}, NULL))" for k, v in pooled_columns.items()}
        ),
        *named_columns(
            folds=f"sort_array(collect_list(if({is_pooled}, NULL, {fold_sql})))"
        ),
    )


def _round_metric(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _round_metric(entry) for key, entry in value.items()}
    if isinstance(value, list):
        return [_round_metric(entry) for entry in value]
    return round(value, SUMMARY_DIGITS) if isinstance(value, float) else value
