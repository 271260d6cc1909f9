import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from histomill.jobs.evaluate import evaluate_runs, pool_runs
from histomill.operators import ranking
from histomill.operators.approximate_ranking import approximate_ranking_metrics
from histomill.operators.predictions import get_oof_predictions
from histomill.operators.thresholds import best_f1_point_sql
from histomill.plans.catalogue import QUERIES
from histomill.plans.definitions import read_definition
from histomill.sources.runs import RunFolders
from tests import brute_force
from tests.support import assert_matches_sql, collect_by_key, collect_rows, table


@pytest.fixture(scope="module")
def large_runs(spark):
    """Generate synthetic runs with score distributions that naive binning handles poorly."""
    rng, n_rows = np.random.default_rng(3), 40_000
    base_labels, rare_labels = (
        rng.random(n_rows) < prevalence for prevalence in (0.3, 0.001)
    )
    base_scores = 1 / (1 + np.exp(-rng.normal(base_labels, 1)))
    runs = {
        "usual": (base_labels, base_scores),
        "reversed": (base_labels, 1 - base_scores),
        "crowded": (base_labels, 0.5 + 1e-11 * base_scores),
        "tiny": (base_labels, base_scores**200),
        "tied": (base_labels, base_scores.round(1)),
        "one score": (base_labels, np.full(n_rows, 0.5)),
        "wall of negatives": (
            base_labels,
            np.where(base_labels, base_scores, np.quantile(base_scores, 0.9999)),
        ),
        "rare": (rare_labels, 1 / (1 + np.exp(-rng.normal(3.0 * rare_labels, 1)))),
        "no positives": (np.zeros(n_rows), base_scores),
        "no negatives": (np.ones(n_rows), base_scores),
    }
    columns = {
        "run": np.repeat(list(runs), n_rows),
        "y_true": np.concatenate([labels for labels, _ in runs.values()]).astype(
            np.int32
        ),
        "y_pred1": np.concatenate([scores for _, scores in runs.values()]),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(8).checkpoint()


@pytest.mark.usefixtures("any_size")
def test_ranking_metrics_match_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 300).tolist()
    scores = rng.random(300).round(2).tolist()
    df = table(
        spark, "run string, y_true int, y_pred1 double", zip("r" * 300, labels, scores)
    )
    metrics = ranking.compute_ranking_metrics(ranking.sweep_scores(df, ["run"])).first()
    assert metrics.auc == pytest.approx(brute_force.auc(labels, scores))
    assert metrics.auprc == pytest.approx(brute_force.average_precision(labels, scores))


@pytest.mark.parametrize("study", ["shared", "odd"])
def test_auc_intervals_match_pairwise_delong(request, study):
    tables = request.getfixturevalue(study)
    actual = collect_by_key(QUERIES["auc_intervals"](tables.spark, tables.folder))
    for run, rows in (
        get_oof_predictions(tables["fold_predictions"]).toPandas().groupby("run")
    ):
        positives, negatives = (
            rows.y_pred1[rows.y_true == label].values for label in (1, 0)
        )
        n_pos, n_neg, _, *interval = actual.pop(run)
        assert (n_pos, n_neg) == (len(positives), len(negatives))
        if min(n_pos, n_neg) < 2:
            assert interval == [None] * 3
            continue
        concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
        std_error = np.sqrt(
            concordance.mean(1).var(ddof=1) / n_pos
            + concordance.mean(0).var(ddof=1) / n_neg
        )
        ci_bounds = (
            concordance.mean() + np.array([-1.959964, 1.959964]) * std_error
        ).clip(0, 1)
        assert interval == pytest.approx([std_error, *ci_bounds], abs=1e-7)
    assert not actual


def test_best_f1_distinguishes_values_beyond_double_precision(spark):
    tp, n_pos = 10**11, 15 * 10**10 + 1
    points = [(0.9, tp + 1, 5 * 10**10), (0.1, tp + 2, 5 * 10**10 + 2)]
    assert len({2 * tp / (tp + fp + n_pos) for _, tp, fp in points}) == 1
    sweep_df = table(spark, "threshold double, tp long, fp long", points).selectExpr(
        "*", "1 pos", "0 neg", f"{n_pos} tp_total", f"{n_pos} fp_total"
    )
    assert sweep_df.selectExpr(f"{best_f1_point_sql()}.threshold").first()[0] == 0.9


def test_approximate_metrics_are_within_tolerance_across_score_distributions(
    large_runs,
):
    exact_df = ranking.compute_ranking_metrics(
        ranking.sweep_scores(large_runs, ["run"])
    )
    estimates = collect_by_key(approximate_ranking_metrics(large_runs))
    for row in exact_df.collect():
        n_rows, n_pos, auc, auprc = estimates.pop(row.run)
        assert (n_rows, n_pos) == (row.n_rows, row.n_pos)
        assert auc == pytest.approx(row.auc, abs=0.001), row.run
        assert auprc == pytest.approx(row.auprc, abs=0.005), row.run
    assert not estimates


def test_downsampled_roc_approximates_full_curve(large_runs):
    sweep = ranking.sweep_scores(large_runs, ["run"])
    full_roc = sweep.rows.where("tp_total > 0 AND fp_total > 0")
    full_roc = full_roc.selectExpr(
        "run", "fp / fp_total fpr", "tp / tp_total tpr"
    ).toPandas()
    downsampled_roc = (
        ranking.downsample_roc_points(sweep).toPandas().sort_values("point_no")
    )
    assert set(downsampled_roc.run) == set(full_roc.run) and len(set(full_roc.run)) == 8
    for run, curve in downsampled_roc.groupby("run"):
        sampled = curve[["fpr", "tpr"]].values
        all_points = full_roc[full_roc.run == run][["fpr", "tpr"]].values
        assert list(curve.point_no) == list(range(len(sampled))) and len(sampled) <= 500
        assert sampled[0].tolist() == [0, 0] and sampled[-1].tolist() == [1, 1]
        assert (np.diff(sampled.sum(axis=1)) > 0).all()
        assert set(map(tuple, sampled[1:])) <= set(map(tuple, all_points))
        next_sampled = sampled[sampled.sum(axis=1).searchsorted(all_points.sum(axis=1))]
        assert np.abs(next_sampled - all_points).max() <= 0.005


def test_evaluation_writes_predictions_curves_and_summaries(odd, tmp_path, log):
    root = tmp_path / "my runs [1]"
    folders = RunFolders(odd.spark, str(root))
    runs = pool_runs(folders, odd["fold_predictions"])
    evaluation = evaluate_runs(folders, runs)

    assert_matches_sql(evaluation.rows, read_definition("evaluate_runs"), odd.folder)
    assert "all bad has no usable" in log.text and "no folds has no usable" in log.text
    assert [path.name for path in tmp_path.iterdir()] == [root.name]
    assert len(list(root.glob("*/summary.json"))) == 4 and not list(
        root.glob("_staging*")
    )
    summary = json.loads((root / "plain/summary.json").read_text())
    assert summary["oof_auc"] == round(evaluation.by_run["plain"]["oof_auc"], 4)
    assert [fold["fold"] for fold in summary["folds"]] == [1, 2, 10]
    last_fold = {"fold": 10, "auc": None, "auprc": None, "n_patients": 3, "n_driver": 0}
    assert summary["folds"][-1] == last_fold
    assert pq.read_table(root / "plain/rejected_predictions.parquet").num_rows == 7

    evaluate_runs(folders, ["plain"])
    for name in ("roc_curves", "pr_curves"):
        assert_matches_sql(
            folders.curves(runs, name), read_definition(name), odd.folder
        )
        assert len(list(root.glob(f"_previous/*/plain/{name}.parquet"))) == 1


def test_stored_pooled_predictions_are_reused(odd, tmp_path, log):
    folders = RunFolders(odd.spark, str(tmp_path))
    predictions_df = odd["fold_predictions"]
    pool_runs(
        folders, predictions_df.where("run = 'negatives' AND file_path LIKE 'fold1/%'")
    )
    runs = pool_runs(folders, predictions_df)
    assert "reused 1" in log.text
    row_counts = collect_by_key(folders.pooled(runs).groupBy("run").count())
    assert (row_counts["negatives"], row_counts["tied f1"]) == (2, 8)


def test_discovers_fold_files_written_by_external_tool(spark, tmp_path):
    files = {
        "fold1/0-other/predictions.parquet": 0.125,
        "fold1/1-clam_sb-driver/predictions.parquet": 0.25,
        "fold12/predictions.parquet": 0.5,
        "fold12/train_predictions.parquet": 0.625,
        "eval/predictions.parquet": 0.75,
    }
    for name, score in files.items():
        path = tmp_path / "run (old)" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"y_true": [1], "y_pred1": pa.array([score], pa.float32())}), path
        )
        path.with_name("weights.bin").write_text("not Parquet")
    folders = RunFolders(spark, str(tmp_path))
    for _ in range(2):
        runs = pool_runs(folders, model_tag="clam_sb-driver")
        pooled = sorted(collect_rows(folders.pooled(runs)["run", "fold", "y_pred1"]))
        assert pooled == [("run (old)", 1, 0.25), ("run (old)", 12, 0.5)]
    assert (tmp_path / "run (old)/oof_predictions.parquet").exists()
