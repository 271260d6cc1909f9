"""Exact ranking metrics and curves, for any grouping of labelled scores.

All results derive from a threshold *sweep*: for each group and distinct score, the positive and
negative counts at that score (``pos``, ``neg``), at or above it (``tp``, ``fp``) and in total
(``tp_total``, ``fp_total``). Tied scores are aggregated before the first shuffle and running
totals are computed in slices, so neither large groups nor clustered scores cause task skew.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from histomill.functions.barcodes import tissue_site
from histomill.functions.sql import literal, named_columns
from histomill.operators.ordering import Ordered

POOLED_CURVE = "oof"
CURVE_KEY = ("run", "curve")
MAX_PLOT_POINTS = 500

CLASS_COUNTS = {"pos": "count_if(y_true = 1)", "neg": "count_if(y_true = 0)"}

# Aggregates over a sweep. Tied pairs count as 0.5 in the AUC, and precision is not interpolated.
RANKING_METRICS = {
    "n_rows": "sum(pos + neg)",
    "n_pos": "sum(pos)",
    "n_neg": "sum(neg)",
    "prevalence": "sum(pos) / sum(pos + neg)",
    "auc": "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
    "auprc": "try_divide(sum(pos * (tp / (tp + fp))), sum(pos))",
}


def sweep_scores(predictions: DataFrame, keys: Sequence[str]) -> Ordered:
    """Build the sweep for each group of valid predictions, in descending ``threshold`` order."""
    counts = predictions.groupBy(*keys, *named_columns(threshold="y_pred1")).agg(
        *named_columns(**CLASS_COUNTS)
    )
    ordered = Ordered.by(counts, keys, "-threshold")
    return ordered.with_running(
        look_ahead=["pos", "neg"], tp="pos", fp="neg", place="1"
    )


def sweep_curves(oof: DataFrame) -> Ordered:
    """Build sweeps for each run as a whole ("oof") and for each of its folds ("fold1", ...)."""
    curve_expr = f"explode(array('{POOLED_CURVE}', concat('fold', fold))) AS curve"
    return sweep_scores(oof.selectExpr("*", curve_expr), CURVE_KEY)


def compute_ranking_metrics(sweep: Ordered, **extra_metrics: str) -> DataFrame:
    """Compute class counts, ROC AUC and average precision per group.

    A metric is null if a class it requires is missing.
    """
    return sweep.rows.groupBy(*sweep.group).agg(
        *named_columns(**RANKING_METRICS, **extra_metrics)
    )


def compute_fold_metrics(oof: DataFrame) -> DataFrame:
    """Compute counts and ranking metrics for each run and fold."""
    return compute_ranking_metrics(sweep_scores(oof, ["run", "fold"])).selectExpr(
        "run", "fold", "n_rows AS n_patients", "n_pos AS n_driver", "auc", "auprc"
    )


def site_metrics(oof: DataFrame) -> DataFrame:
    """Compute ranking metrics per run and tissue site, to detect models confounded by site."""
    sweep = sweep_scores(
        oof.select("*", *named_columns(site=tissue_site("patient"))), ["run", "site"]
    )
    metrics = compute_ranking_metrics(
        sweep, mean_score="sum(threshold * (pos + neg)) / sum(pos + neg)"
    )
    return metrics.selectExpr(
        "run", "site", "n_rows", "n_pos AS n_driver", "mean_score", "auc", "auprc"
    )


def auc_intervals(sweep: Ordered, confidence: float = 0.95) -> DataFrame:
    """Compute each group's AUC, standard error and confidence interval (DeLong et al. 1988).

    The variance is based on each row's placement value: the fraction of the other class it is
    ranked correctly against. Tied rows of a class share a placement value, so the sweep is
    sufficient. The standard error is null unless both classes have at least two rows.
    """
    placements = {
        "pos": "try_divide(fp_total - fp + neg / 2, fp_total)",
        "neg": "try_divide(tp - pos / 2, tp_total)",
    }
    sums_of_squares = {
        f"{label}_squares": f"sum({label} * pow({expr}, 2))"
        for label, expr in placements.items()
    }
    variance = " + ".join(
        f"try_divide(try_divide({label}_squares, n_{label}) - auc * auc, n_{label} - 1)"
        for label in placements
    )
    margin = f"{literal(NormalDist().inv_cdf((1 + confidence) / 2))} * std_error"
    return (
        compute_ranking_metrics(sweep, **sums_of_squares)
        .select(
            *sweep.group,
            "n_pos",
            "n_neg",
            "auc",
            *named_columns(std_error=f"sqrt(abs({variance}))"),
        )
        .selectExpr(
            "*",
            f"if(auc - {margin} < 0, 0, auc - {margin}) AS auc_low",
            f"if(auc + {margin} > 1, 1, auc + {margin}) AS auc_high",
        )
    )


def compute_confusion_counts(sweep: Ordered) -> DataFrame:
    """Compute the confusion matrix counts at every threshold."""
    return sweep.rows.selectExpr(
        *sweep.group,
        "threshold",
        "tp",
        "fp",
        "tp_total - tp AS fn",
        "fp_total - fp AS tn",
    )


def compute_roc_points(sweep: Ordered) -> DataFrame:
    """Compute ROC curve points for groups with both classes, numbered from the origin.

    A point between two identical steps does not affect the curve and is dropped.
    """
    vertices = (
        sweep.where("tp_total > 0 AND fp_total > 0")
        .where("place = 1 OR NOT (pos <=> next_pos AND neg <=> next_neg)")
        .settled()
        .with_running(point_no="1")
    )
    axes = {"fpr": ("0D", "fp / fp_total"), "tpr": ("0D", "tp / tp_total")}
    return _prepend_start_point(vertices.rows, sweep.group, **axes)


def compute_precision_recall_points(sweep: Ordered) -> DataFrame:
    """Compute precision-recall curve points and the chance baseline for groups with positives."""
    baseline = "tp_total / (tp_total + fp_total)"
    return _prepend_start_point(
        sweep.rows.where("tp_total > 0").withColumnRenamed("place", "point_no"),
        sweep.group,
        recall=("0D", "tp / tp_total"),
        ppv=("1D", "tp / (tp + fp)"),
        baseline=(baseline, baseline),
    )


def downsample_roc_points(
    sweep: Ordered, max_points: int = MAX_PLOT_POINTS
) -> DataFrame:
    """Downsample each ROC curve to at most `max_points` points, including both endpoints.

    Along a curve, fpr + tpr increases from 0 to 2. That range is split into equal-width bins and
    the last point of each is kept, so every point is within one bin width of a retained point
    in both rates.
    """
    keys = sweep.group
    sampled_points = (
        sweep.rows.where("tp_total > 0 AND fp_total > 0")
        .selectExpr(*keys, "fp / fp_total AS fpr", "tp / tp_total AS tpr")
        .groupBy(
            *keys, *named_columns(cell=f"ceil((fpr + tpr) / 2 * {max_points - 1})")
        )
        .agg(*named_columns(fpr="max(fpr)", tpr="max(tpr)", threshold="double(NULL)"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY cell) AS point_no",
        )
    )
    return _prepend_start_point(
        sampled_points, keys, fpr=("0D", "fpr"), tpr=("0D", "tpr")
    ).drop("threshold")


def _prepend_start_point(
    points: DataFrame, keys: Sequence[str], **axes: tuple[str, str]
) -> DataFrame:
    """Prepend point 0 to each curve. Each axis is (SQL for point 0, SQL for the other points)."""
    start_point = ", ".join(
        f"{start_expr} AS {name}" for name, (start_expr, _) in axes.items()
    )
    current_point = ", ".join(
        f"{point_expr} AS {name}" for name, (_, point_expr) in axes.items()
    )
    start_point = f"struct(0 AS point_no, double(NULL) AS threshold, {start_point})"
    current_point = f"struct(point_no, threshold, {current_point})"
    point_array = f"if(point_no = 1, array({start_point}, {current_point}), array({current_point}))"
    return points.selectExpr(*keys, f"inline({point_array})")
