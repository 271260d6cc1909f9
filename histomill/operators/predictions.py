"""Build and audit pooled out-of-fold predictions from the prediction files of training runs.

Input rows have ``run``, ``file_path`` relative to the run, ``patient``, ``y_true`` and both class
probabilities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.defaults import MODEL_TAG
from histomill.functions.sql import literal, named_columns
from histomill.operators.joins import Lookup

PREDICTIONS_FILE = "predictions.parquet"
OOF_COLUMNS = ("run", "fold", "patient", "y_true", "y_pred0", "y_pred1")

# Spark treats NaN as greater than any number, so the range check excludes it.
IS_USABLE = "((y_true IN (0, 1) AND y_pred1 >= 0 AND y_pred1 <= 1) IS TRUE)"

_FOLD_FOLDER_PATTERN = literal(r"\Afold([0-9]{1,9})/")


def select_fold_files(predictions: DataFrame, model_tag: str = MODEL_TAG) -> DataFrame:
    """Select one prediction file for each run and fold.

    Retries can leave several files. Prefer one whose parent directory name contains the model
    tag, then the lexicographically smallest path.
    """
    parent_dir = "substring_index(substring_index(file_path, '/', -2), '/', 1)"
    candidates = (
        predictions.where(f"endswith(file_path, '/{PREDICTIONS_FILE}')")
        .groupBy("run", "file_path")
        .agg(*named_columns(n_rows="count(*)"))
        .where(f"file_path RLIKE {_FOLD_FOLDER_PATTERN}")
        .select(
            "*",
            *named_columns(
                fold=f"int(regexp_extract(file_path, {_FOLD_FOLDER_PATTERN}))",
                untagged=f"NOT contains({parent_dir}, {literal(model_tag)})",
            ),
        )
    )
    return (
        candidates.groupBy("run", "fold")
        .agg(
            *named_columns(
                best="min(struct(untagged, file_path, n_rows))", n_candidates="count(*)"
            )
        )
        .select("*", "best.*")
        .selectExpr(
            "run",
            "fold",
            "file_path",
            "NOT untagged AS tagged",
            "n_rows",
            "n_candidates",
        )
    )


def select_fold_rows(predictions: DataFrame, model_tag: str = MODEL_TAG) -> DataFrame:
    """Return all rows, valid or not, of the files chosen by `select_fold_files`, with their fold."""
    files = select_fold_files(predictions, model_tag).select("run", "file_path", "fold")
    return Lookup.of(files, "run", "file_path").attach(predictions).select(*OOF_COLUMNS)


def get_oof_predictions(
    predictions: DataFrame, model_tag: str = MODEL_TAG
) -> DataFrame:
    """Return the selected rows with a label of 0 or 1 and a score in [0, 1], keeping duplicates."""
    return select_fold_rows(predictions, model_tag).where(IS_USABLE)


def audit_runs(
    predictions: DataFrame,
    labels: DataFrame,
    cohort: DataFrame,
    model_tag: str = MODEL_TAG,
) -> DataFrame:
    """Count missing folds, invalid rows, and leaked, mislabelled or missing patients per run."""
    fold_rows = select_fold_rows(predictions, model_tag)
    fold_stats = (
        fold_rows.groupBy("run", "fold")
        .agg(*named_columns(n_all="count(*)", n_rows=f"count_if({IS_USABLE})"))
        .groupBy("run")
        .agg(
            *named_columns(
                n_folds="count(*)",
                n_missing_folds="max(fold) - count_if(fold >= 1)",
                n_rows="sum(n_rows)",
                n_rejected="sum(n_all - n_rows)",
            )
        )
    )
    cohort_patients = cohort.selectExpr("patient", "true AS in_cohort").distinct()
    patient_stats = (
        fold_rows.where(f"{IS_USABLE} AND patient IS NOT NULL")
        .groupBy("run", "patient")
        .agg(
            *named_columns(
                is_leaked="min(fold) < max(fold)", low="min(y_true)", high="max(y_true)"
            )
        )
        .join(labels.select("patient", "driver"), "patient", "left")
        .join(cohort_patients, "patient", "left")
        .groupBy("run")
        .agg(
            *named_columns(
                n_leaked="count_if(is_leaked)",
                n_outdated="count_if(low != driver OR high != driver)",
                n_covered="count(in_cohort)",
            )
        )
    )
    cohort_size = cohort_patients.selectExpr("count(*)").scalar()
    return (
        predictions.select("run")
        .distinct()
        .join(fold_stats, "run", "left")
        .join(patient_stats, "run", "left")
        .fillna(0)
        .withColumn("n_uncovered", cohort_size - F.col("n_covered"))
        .drop("n_covered")
    )
