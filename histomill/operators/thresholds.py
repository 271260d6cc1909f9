"""Operating points: threshold selection, classification and error rates."""

from pyspark.sql import DataFrame

from histomill.defaults import CLASS_NAMES
from histomill.functions.sql import decode, literal, named_columns
from histomill.operators.joins import Lookup
from histomill.operators.ordering import Ordered
from histomill.operators.predictions import IS_USABLE
from histomill.operators.ranking import sweep_scores

ERROR_RATES = {
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
    "sensitivity": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
}

# F1 / 2 to 25 digits, enough to distinguish any two different fractions for up to 10^12 rows.
_EXACT_F1 = "CAST(tp AS decimal(25, 12)) / CAST(tp + fp + tp_total AS decimal(13, 0))"

POINT_COLUMNS = ("threshold", "tp", "fp", "fn", "tn")


def best_f1_point_sql(reported_tp: str = "tp", reported_fp: str = "fp") -> str:
    """Build a SQL aggregate that selects a sweep's highest F1, breaking ties by lowest threshold.

    Adding only negatives never improves F1, so the candidates are the scores of positives,
    plus the lowest score for groups without any. The result includes confusion counts derived
    from the `reported_tp` and `reported_fp` running totals.
    """
    tp, fp = reported_tp, reported_fp
    counts = f"{tp} AS tp, {fp} AS fp, {tp}_total - {tp} AS fn, {fp}_total - {fp} AS tn"
    is_candidate = "pos > 0 OR (neg > 0 AND fp = fp_total)"
    return f"max(if({is_candidate}, struct({_EXACT_F1}, -threshold, threshold, {counts}), NULL))"


def best_f1_points(sweep: Ordered) -> DataFrame:
    """Return the threshold that maximises F1 for each group.

    It is selected and evaluated on the same rows, so its metrics are optimistically biased.
    """
    best_points = sweep.rows.groupBy(*sweep.group).agg(
        *named_columns(best=best_f1_point_sql())
    )
    return with_error_rates(best_points, "best")


def with_error_rates(df: DataFrame, point_column: str) -> DataFrame:
    """Expand a `best_f1_point_sql` struct into its threshold, confusion counts and error rates."""
    unpacked = df.selectExpr("*", *(f"{point_column}.{name}" for name in POINT_COLUMNS))
    return unpacked.drop(point_column).select("*", *named_columns(**ERROR_RATES))


def classify_predictions(oof: DataFrame) -> DataFrame:
    """Classify each prediction at its run's best threshold and label it TP, FP, TN or FN."""
    thresholds = best_f1_points(sweep_scores(oof, ["run"])).select("run", "threshold")
    return (
        Lookup.of(thresholds, "run")
        .attach(oof)
        .selectExpr(
            "* EXCEPT (y_pred0, threshold)", "int(y_pred1 >= threshold) AS y_binary"
        )
        .select(
            "*",
            *named_columns(
                class_name=decode("y_binary", CLASS_NAMES),
                outcome="concat(if(y_binary = y_true, 'T', 'F'), if(y_binary = 1, 'P', 'N'))",
            ),
        )
    )


def held_out_threshold_metrics(oof: DataFrame) -> DataFrame:
    """Compute each fold's error rates at the threshold selected on the run's other folds.

    Each run is swept once per fold, with separate counts for the held-out fold and the rest, so
    the selected row already contains the held-out fold's confusion counts.
    """
    folds = (
        oof.groupBy("run")
        .agg(*named_columns(folds="collect_set(fold)"))
        .where("size(folds) > 1")
    )
    counts = (
        Lookup.of(folds, "run")
        .attach(oof)
        .selectExpr("*", "explode(folds) AS held_out")
        .groupBy("run", "held_out", *named_columns(threshold="y_pred1"))
        .agg(
            *named_columns(
                pos="count_if(fold != held_out AND y_true = 1)",
                neg="count_if(fold != held_out AND y_true = 0)",
                own_pos="count_if(fold = held_out AND y_true = 1)",
                own_neg="count_if(fold = held_out AND y_true = 0)",
            )
        )
    )
    sweep = Ordered.by(counts, ["run", "held_out"], "-threshold").with_running(
        tp="pos", fp="neg", own_tp="own_pos", own_fp="own_neg"
    )
    best_points = sweep.rows.groupBy("run", "held_out").agg(
        *named_columns(best=best_f1_point_sql("own_tp", "own_fp"))
    )
    return with_error_rates(best_points, "best").selectExpr(
        "run",
        "held_out AS fold",
        "threshold",
        "tp + fp + fn + tn AS n_rows",
        *ERROR_RATES,
    )


def confusion_by_file(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute confusion counts and error rates per prediction file. Supports streaming."""
    predicted_positive = f"y_pred1 >= {literal(float(threshold))}"
    counts = predictions.groupBy("run", "file_path").agg(
        *named_columns(
            n_rejected=f"count_if(NOT {IS_USABLE})",
            tp=f"count_if({IS_USABLE} AND y_true = 1 AND {predicted_positive})",
            fp=f"count_if({IS_USABLE} AND y_true = 0 AND {predicted_positive})",
            fn=f"count_if({IS_USABLE} AND y_true = 1 AND NOT {predicted_positive})",
            tn=f"count_if({IS_USABLE} AND y_true = 0 AND NOT {predicted_positive})",
        )
    )
    return counts.select("*", *named_columns(**ERROR_RATES))
