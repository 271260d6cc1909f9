"""Compute training and validation loss per fold and epoch to show underfitting and overfitting."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from histomill.functions.sql import named_columns
from histomill.models.bags import flatten_weights
from histomill.models.replica import Epoch
from histomill.operators.attention import compute_validation_loss
from histomill.operators.bag_parts import BagParts, Scorer, predict_stored_bags
from histomill.operators.ranking import compute_ranking_metrics, sweep_scores
from histomill.operators.training import Trial
from histomill.workspace import materialise, create_small_dataframe

# Size budget for the model weights sent to tasks in one pass over the bags.
WEIGHT_BYTES_PER_PASS = 64 << 20

CURVE_SCHEMA = """
    fold int, epoch int, n_patients long, n_train long, n_val long, n_steps long, max_rate double,
    train_loss double, val_loss double, val_auc double
"""


def learning_curves(parts: BagParts, stages: Sequence[Trial]) -> DataFrame:
    """Return ``model`` and the `CURVE_SCHEMA` columns for each fold model checkpoint in `stages`.

    Losses are class-weighted, and both losses and AUC use whole bags. Checkpoints from all epochs
    are scored in shared passes over the bags. Only validation scores are materialised, for the AUC;
    training losses are aggregated on the fly. Folds lacking training or validation bags are omitted.
    """
    val_scores = _materialise_and_union(_score_stages(parts, stages, is_held_out=True))
    train_score_batches = _score_stages(parts, stages, is_held_out=False)
    losses_by_split = {
        "train": _materialise_and_union(
            compute_validation_loss(scores, ["stage"]) for scores in train_score_batches
        ),
        "val": compute_validation_loss(val_scores, ["stage"]),
    }
    train_losses, val_losses = (
        losses.selectExpr(
            "stage", f"n_patients AS n_{split}", f"weighted_loss AS {split}_loss"
        )
        for split, losses in losses_by_split.items()
    )
    return (
        train_losses.join(val_losses, "stage")
        .join(compute_ranking_metrics(sweep_scores(val_scores, ["stage"])), "stage")
        .join(_build_stage_metadata(parts, stages), "stage")
        .selectExpr(
            *[
                "model",
                "fold",
                "epoch",
                "n_train + n_val AS n_patients",
                "n_train",
                "n_val",
            ],
            *["n_steps", "max_rate", "train_loss", "val_loss", "auc AS val_auc"],
        )
    )


def _score_stages(
    parts: BagParts, stages: Sequence[Trial], is_held_out: bool
) -> Iterator[DataFrame]:
    """Score each ``stage`` on its validation or training bags, yielding one DataFrame per pass."""
    folds = sorted({size.fold for size in parts.class_sizes})
    scorers = []
    for stage in stages:
        split_folds = [
            fold for fold in folds if (fold == stage.held_out) == is_held_out
        ]
        scorers.append(Scorer(stage.model.network, stage.model.weights, split_folds))
    stages_per_pass = max(
        WEIGHT_BYTES_PER_PASS // flatten_weights(stages[0].model.weights).nbytes, 1
    )
    for start in range(0, len(stages), stages_per_pass):
        predictions = predict_stored_bags(
            parts, scorers[start : start + stages_per_pass]
        )
        yield predictions.selectExpr(
            f"scorer + {start} AS stage", "y_true", "y_pred1", "log_odds"
        )


def _materialise_and_union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), map(materialise, dfs))


def _build_stage_metadata(parts: BagParts, stages: Sequence[Trial]) -> DataFrame:
    rows = []
    for stage_index, stage in enumerate(stages):
        last_epoch = stage.epochs[-1] if stage.epochs else Epoch()
        metadata = (
            stage.model.name,
            stage.held_out,
            len(stage.epochs),
            last_epoch.n_steps,
            last_epoch.max_rate,
        )
        rows.append((stage_index, *metadata))
    schema = (
        "stage int, model string, fold int, epoch int, n_steps long, max_rate double"
    )
    return create_small_dataframe(parts.rows.sparkSession, rows, schema)
