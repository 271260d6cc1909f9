"""Approximate ROC AUC and average precision in two scans, without shuffling or sorting scores."""

from pyspark.sql import DataFrame

from histomill.functions.sql import named_columns
from histomill.operators.joins import Lookup
from histomill.operators.ordering import quantile_probabilities_sql, with_bucket_index
from histomill.operators.ranking import CLASS_COUNTS, RANKING_METRICS

BINS = 1000


def approximate_ranking_metrics(oof: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute exact counts, approximate AUC and approximate average precision for each run.

    The first scan sketches quantiles of the positive-class scores. The second counts both classes
    at each quantile boundary and within each bin. Ties at a boundary are therefore exact, and only
    the order within a bin is unknown. Each bin holds about 1/bins of the positives regardless of
    the score distribution. This bounds the error at about 1/bins for AUC and ln(bins)/bins for
    average precision, even when scores are tightly clustered or positives are rare.
    """
    quantiles = (
        f"approx_percentile(y_pred1, {quantile_probabilities_sql(bins)}, {4 * bins})"
    )
    boundaries = (
        oof.where("y_true = 1").groupBy("run").agg(*named_columns(cuts=quantiles))
    )
    scores = Lookup.of(boundaries, "run").attach(
        oof.select("run", "y_true", "y_pred1"), "left"
    )
    is_on_boundary = "(get(cuts, passed - 1) = y_pred1) IS TRUE"
    window = "(PARTITION BY run ORDER BY passed DESC, on_cut ROWS UNBOUNDED PRECEDING)"
    binned = (
        with_bucket_index(scores, "y_pred1", "cuts", bins + 1, "passed")
        .groupBy("run", "passed", *named_columns(on_cut=is_on_boundary))
        .agg(*named_columns(**CLASS_COUNTS))
        .select(
            "*",
            *named_columns(tp=f"sum(pos) OVER {window}", fp=f"sum(neg) OVER {window}"),
        )
    )
    # Within a bin, assume that half of the other rows rank above a typical positive.
    midpoint_tp = "(tp - (pos - 1) / 2)"
    midpoint_fp = "(fp - neg / 2)"
    precision = (
        f"if(on_cut, tp / (tp + fp), {midpoint_tp} / ({midpoint_tp} + {midpoint_fp}))"
    )
    return binned.groupBy("run").agg(
        *named_columns(
            n_rows=RANKING_METRICS["n_rows"],
            n_pos=RANKING_METRICS["n_pos"],
            approx_auc=RANKING_METRICS["auc"],
            approx_auprc=f"try_divide(sum(pos * {precision}), sum(pos))",
        )
    )
