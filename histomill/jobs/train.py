"""Stage 3: cross-validate bag models, compare settings and extractors, and train final models."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, Row

from histomill.defaults import FOLDS, LABEL_COLUMN
from histomill.functions.sql import decode, named_columns
from histomill.jobs.evaluate import EvaluationResult, evaluate_runs
from histomill.jobs.resumable import ResumableTraining
from histomill.models.bags import BagModel
from histomill.models.extractors import Extractor
from histomill.models.optimiser import DEFAULT_TRAINING, TrainingSettings
from histomill.operators.bag_parts import stored_bag_parts
from histomill.operators.bags import filter_slides_with_all_extractors
from histomill.operators.learning_curves import learning_curves
from histomill.operators.splits import build_fold_report
from histomill.operators.training import (
    Trial,
    predict_held_out,
    compute_losses_and_gradients,
)
from histomill.sources.runs import RunFolders, read_model
from histomill.workspace import (
    materialise,
    materialise_with_metrics,
    run_concurrently,
    create_small_dataframe,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedFolds:
    """Runs with saved models and predictions, and the size of their training data."""

    runs: list[str]
    model_tag: str
    n_patients: int
    n_driver: int
    n_tiles: int
    fold_sizes: list[Row]
    evaluation: EvaluationResult | None = None


def train_folds(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    folders: RunFolders,
    named_settings: Mapping[str | None, TrainingSettings],
    folds: int = FOLDS,
    with_curves: bool = False,
) -> TrainedFolds:
    """Train one run per named setting, saving fold models, fold predictions and pooled predictions.

    The settings may differ only in learning rate and weight decay. All models train together.
    `with_curves` also scores the models of every epoch, and saves each fold's learning curve.
    As with all training in this module, repeating an interrupted call resumes it.
    """
    base_settings = {
        replace(s, peak_rate=0.0, weight_decay=0.0) for s in named_settings.values()
    }
    if len(base_settings) != 1:
        raise ValueError("Give one or more settings that differ in rate and decay only")
    common_settings = base_settings.pop()
    model_tag = f"{common_settings.architecture}-{LABEL_COLUMN}"
    cohort = materialise(cohort)
    fold_sizes = _report_folds(cohort, folds, common_settings.seed)

    runs, trial_runs, trials = [], [], []
    for name, settings in named_settings.items():
        run = _start_run(folders, name, settings, extractor, folds=folds)
        runs.append(run)
        for fold in range(1, folds + 1):
            trial_runs.append(run)
            model = settings.fresh_model(f"{run}_fold{fold}", extractor)
            trials.append(Trial(model, settings, held_out=fold))

    with stored_bag_parts(cohort, vectors, extractor, common_settings, folds) as parts:
        training = ResumableTraining(
            folders.folder, parts, trials, keep_all=with_curves
        )
        snapshots = training.run()
        trials = snapshots[-1]
        if with_curves:
            run_folds = {
                t.model.name: (run, t.held_out) for run, t in zip(trial_runs, trials)
            }
            curves = learning_curves(parts, list(chain.from_iterable(snapshots)))
            folders.write_learning_curves(curves, run_folds, model_tag)
        run = decode("scorer", dict(enumerate(trial_runs)))
        predictions = materialise(
            predict_held_out(parts, trials).select("*", *named_columns(run=run))
        )
    models = {
        (run, trial.held_out): trial.model for run, trial in zip(trial_runs, trials)
    }
    for run in runs:
        _record_epochs(
            folders,
            run,
            [t for trial_run, t in zip(trial_runs, trials) if trial_run == run],
        )
    run_concurrently(
        folders.spark,
        lambda: folders.write_fold_models(models, model_tag),
        lambda: folders.write_fold_predictions(predictions, models, model_tag),
        lambda: folders.write_pooled(predictions, runs),
    )
    training.discard()
    return TrainedFolds(
        runs, model_tag, parts.n_patients, parts.n_driver, parts.n_tiles, fold_sizes
    )


def cross_validate(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    folders: RunFolders,
    settings: TrainingSettings = DEFAULT_TRAINING,
    folds: int = FOLDS,
    run_name: str | None = None,
    with_curves: bool = False,
) -> TrainedFolds:
    """Train and evaluate one run. If evaluation fails, log the error and keep the trained run."""
    named_settings = {run_name: settings}
    trained = train_folds(
        cohort, vectors, extractor, folders, named_settings, folds, with_curves
    )
    try:
        return replace(
            trained, evaluation=evaluate_runs(folders, trained.runs, trained.model_tag)
        )
    except Exception:
        log.exception(
            "Models and predictions of %s are saved; evaluate it again", trained.runs[0]
        )
        return trained


def sweep_hyperparameters(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    folders: RunFolders,
    peak_rates: Sequence[float],
    weight_decays: Sequence[float],
    settings: TrainingSettings = DEFAULT_TRAINING,
    folds: int = FOLDS,
) -> DataFrame:
    """Grid-search learning rate and weight decay, using the same folds and initial weights.

    ``is_best`` marks the highest AUC; ties go to the lower rate, then the lower decay. Each run
    matches `cross_validate` with the same settings. The results are also written to ``_sweeps``.
    """
    grid = sorted(set(product(peak_rates, weight_decays)))
    named_settings = {
        f"rate{rate}_decay{decay}": replace(
            settings, peak_rate=rate, weight_decay=decay
        )
        for rate, decay in grid
    }
    trained = train_folds(cohort, vectors, extractor, folders, named_settings, folds)
    scores = _get_auc_and_auprc(folders, trained.runs, trained.model_tag)
    aucs = [-1.0 if auc is None else auc for auc, _ in scores]
    rows = [
        (
            *params,
            trained.n_patients,
            trained.n_driver,
            *score,
            index == aucs.index(max(aucs)),
        )
        for index, (params, score) in enumerate(zip(grid, scores))
    ]
    schema = """
        peak_rate double, weight_decay double, n_patients long, n_driver long, oof_auc double,
        oof_auprc double, is_best boolean
    """
    results = create_small_dataframe(folders.spark, rows, schema)
    results.coalesce(1).write.parquet(
        folders.folder / f"_sweeps/{trained.runs[0]}.parquet"
    )
    return results


def compare_extractors(
    cohort: DataFrame,
    vectors: DataFrame,
    extractors: Iterable[Extractor],
    folders: RunFolders,
    settings: TrainingSettings = DEFAULT_TRAINING,
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each extractor on the slides common to all extractors, with the same folds."""
    extractors = list(extractors)
    common_slides, counts = materialise_with_metrics(
        filter_slides_with_all_extractors(cohort, vectors, extractors),
        n_slides="count(*)",
    )
    training_jobs = (
        partial(
            train_folds,
            common_slides,
            vectors,
            extractor,
            folders,
            {extractor.name: settings},
            folds,
        )
        for extractor in extractors
    )
    trained = run_concurrently(folders.spark, *training_jobs)
    scores = _get_auc_and_auprc(
        folders, [t.runs[0] for t in trained], trained[0].model_tag
    )
    rows = [
        (
            extractor.name,
            counts["n_slides"],
            t.n_patients,
            t.n_driver,
            t.n_tiles,
            *score,
        )
        for extractor, t, score in zip(extractors, trained, scores)
    ]
    schema = """
        extractor string, n_slides long, n_patients long, n_driver long, n_tiles long,
        oof_auc double, oof_auprc double
    """
    return create_small_dataframe(folders.spark, rows, schema)


def train_final_model(
    cohort: DataFrame,
    vectors: DataFrame,
    extractor: Extractor,
    folders: RunFolders,
    settings: TrainingSettings = DEFAULT_TRAINING,
    run_name: str = "final",
) -> BagModel:
    """Train one model on the full cohort, save it with its settings, and return the saved model."""
    run = _start_run(folders, run_name, settings, extractor)
    with stored_bag_parts(cohort, vectors, extractor, settings) as parts:
        initial_trial = Trial(settings.fresh_model(run, extractor), settings)
        training = ResumableTraining(folders.folder, parts, [initial_trial])
        [[trial]] = training.run()
    _record_epochs(folders, run, [trial])
    folder = folders.write_model(run, trial.model)
    training.discard()
    log.info(
        "Trained on %d patients and saved the model in %s", parts.n_patients, folder
    )
    return read_model(folders.spark, folder, trial.model.network, extractor)


def fine_tune(
    cohort: DataFrame,
    vectors: DataFrame,
    model: BagModel,
    folders: RunFolders,
    settings: TrainingSettings = TrainingSettings(bag_size=None),
) -> DataFrame:
    """Fine-tune and save a copy of a saved model; return the loss after every step.

    The default, full-batch training on full bags, is deterministic. ``epoch`` counts steps, or
    epochs when using mini-batches, and 0 is the initial model.
    """
    if settings.warm_start:
        raise ValueError(
            "A warm start would replace the head that the saved model has learned"
        )
    run = _start_run(
        folders, f"{model.name}_tuned", settings, model.extractor, start=model.name
    )
    loss_curve = []
    with stored_bag_parts(cohort, vectors, model.extractor, settings) as parts:
        initial_trial = Trial(replace(model, name=run), settings)
        training = ResumableTraining(folders.folder, parts, [initial_trial])
        [[trial]] = training.run()
        if trial.losses:
            [(final_loss, _)] = compute_losses_and_gradients(parts, [trial])
            rates = [None, *map(settings.rate, range(len(trial.losses)))]
            if settings.patients_per_step:
                rates[1:] = [epoch.max_rate for epoch in trial.epochs]
            loss_curve = zip(range(len(rates)), rates, [*trial.losses, final_loss])
    _record_epochs(folders, run, [trial])
    folder = folders.write_model(run, trial.model)
    training.discard()
    log.info("Saved the tuned model in %s", folder)
    return create_small_dataframe(
        folders.spark, loss_curve, "epoch int, rate double, weighted_loss double"
    )


def _report_folds(cohort: DataFrame, folds: int, seed: int) -> list[Row]:
    fold_sizes = sorted(build_fold_report(cohort, folds, seed).collect())
    first = fold_sizes[0]
    totals = (
        first.n_train + first.n_val,
        first.n_train_driver + first.n_val_driver,
        first.n_slides,
    )
    log.info("The cohort has %d patients, %d of them drivers, and %d slides", *totals)
    for fold_size in fold_sizes:
        log.info(
            "Fold %d trains on %d patients (%d drivers) and validates on %d (%d)",
            *fold_size[:5],
        )
        if fold_size.lacks_class:
            log.warning(
                "Fold %d lacks a class on one side; its metrics mean little",
                fold_size.fold,
            )
    return fold_sizes


def _start_run(
    folders: RunFolders,
    name: str | None,
    settings: TrainingSettings,
    extractor: Extractor,
    **metadata: str | int,
) -> str:
    run_config = {**asdict(settings), **metadata, "extractor": extractor.settings()}
    return folders.start_run(settings.architecture, name, run_config)


def _record_epochs(folders: RunFolders, run: str, trials: Sequence[Trial]) -> None:
    """Save the actual steps, batch sizes and learning rates for comparison with the settings."""
    epochs = [
        {"fold": trial.held_out, "epoch": epoch_number, **epoch._asdict()}
        for trial in trials
        for epoch_number, epoch in enumerate(trial.epochs, 1)
    ]
    folders.write_document(run, "epochs.json", epochs)


def _get_auc_and_auprc(
    folders: RunFolders, runs: list[str], model_tag: str
) -> list[tuple[float | None, float | None]]:
    by_run = evaluate_runs(folders, runs, model_tag).by_run
    summaries = (by_run.get(run, {}) for run in runs)
    return [(summary.get("oof_auc"), summary.get("oof_auprc")) for summary in summaries]
