"""Read and write training run artifacts.

    ROOT/RUN/foldN/MODEL_TAG/predictions.parquet   held-out predictions of a fold
    ROOT/RUN/foldN/MODEL_TAG/model.parquet         the fold's trained model
    ROOT/RUN/foldN/MODEL_TAG/learning.parquet      per-epoch losses (optional)
    ROOT/RUN/oof_predictions.parquet               pooled out-of-fold predictions
    ROOT/RUN/rejected_predictions.parquet          predictions with an invalid label or score
    ROOT/RUN/roc_curves.parquet, pr_curves.parquet pooled and per-fold curve points
    ROOT/RUN/settings.json, epochs.json            run settings and training steps taken
    ROOT/RUN/summary.json

Each output type is written for all runs in a single Spark job.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from histomill.functions.sql import decode, literal, named_columns
from histomill.models.bags import BagModel, BagNetwork
from histomill.models.extractors import Extractor
from histomill.operators.learning_curves import CURVE_SCHEMA
from histomill.operators.predictions import IS_USABLE, OOF_COLUMNS, PREDICTIONS_FILE
from histomill.sources.files import Folder, safe_name

RunFold = tuple[str, int]

MODEL_FILE = "model.parquet"
LEARNING_FILE = "learning.parquet"
POOLED_FILE = "oof_predictions.parquet"
REJECTED_FILE = "rejected_predictions.parquet"

# Other tools write labels as 64-bit integers; narrower types are widened on read.
_SCORES_SCHEMA = "patient string, y_true long, y_pred0 double, y_pred1 double"
_SCORE_COLUMNS = ("patient", "int(y_true) AS y_true", "y_pred0", "y_pred1")
_CURVE_AXES = {
    "roc_curves": "fpr double, tpr double",
    "pr_curves": "recall double, ppv double, baseline double",
}


class RunFolders:
    """Reads and writes the run folders under one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._found = set(filter(_is_visible, self.folder.glob("*")))

    def start_run(
        self, architecture: str, name: str | None, settings: Mapping[str, Any]
    ) -> str:
        """Create ``TIME_ARCHITECTURE[_NAME]``, save the settings in it and return the run name."""
        timestamp = datetime.now(UTC).strftime("%Y%m%d_%H%M%S")
        base_name = safe_name("_".join(filter(None, (timestamp, architecture, name))))
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        run = next(
            candidate for candidate in candidates if not self.folder.exists(candidate)
        )
        self.write_document(run, "settings.json", settings)
        return run

    def runs(self) -> list[str]:
        """List the runs that have fold folders or pooled predictions."""
        names = {*self.folder.children_holding("fold*"), *self._pooled_folders()}
        runs = sorted(filter(_is_visible, names))
        self._found.update(runs)
        return runs

    def write_document(self, run: str, name: str, document: Any) -> None:
        """Write a JSON document into a run's folder."""
        self.folder.write_json(f"{self._folder_of(run)}/{name}", document)

    def write_fold_models(
        self, models: Mapping[RunFold, BagModel], model_tag: str
    ) -> None:
        """Save each fold's model in its folder."""
        runs, folds = map(list, zip(*models))
        models_df = self._model_rows(list(models.values()), run=runs, fold=folds)
        self._write_per_fold(models_df, models, f"{model_tag}/{MODEL_FILE}")

    def write_fold_predictions(
        self, df: DataFrame, folds: Iterable[RunFold], model_tag: str
    ) -> None:
        """Save each fold's predictions in its folder."""
        self._write_per_fold(
            df.select(*OOF_COLUMNS), folds, f"{model_tag}/{PREDICTIONS_FILE}"
        )

    def write_learning_curves(
        self, curves: DataFrame, run_folds: Mapping[str, RunFold], model_tag: str
    ) -> None:
        """Save the learning curve of each ``model`` in the folder for its run and fold."""
        targets = {
            (model,): f"{run}/fold{fold}/{model_tag}/{LEARNING_FILE}"
            for model, (run, fold) in run_folds.items()
        }
        self.folder.write_apart(curves, ["model"], targets)

    def learning_curves(self, run: str) -> DataFrame:
        """Read the learning curves of a run's folds."""
        run_dir = Folder(self.spark, self.folder / self._folder_of(run))
        return run_dir.read_parquet(
            run_dir.glob(f"fold*/*/{LEARNING_FILE}"), CURVE_SCHEMA
        )

    def write_model(self, run: str, model: BagModel) -> str:
        """Save the model of a run without folds and return the path to pass to `read_model`."""
        self._model_rows([model]).write.parquet(self.folder / f"{run}/{MODEL_FILE}")
        return self.folder / run

    def fold_predictions(self, runs: Sequence[str]) -> DataFrame:
        """Read all fold prediction files of the given runs into the ``fold_predictions`` schema."""
        df = self.folder.read_parquet(
            runs, _SCORES_SCHEMA, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        # Predictions are stored as either a single Parquet file or a folder of part files.
        pattern = literal(rf"\A([^/]+)/(fold.*/{PREDICTIONS_FILE})(/[^/]+)?\z")
        path = self.folder.relative_file_path()
        return df.where(f"{path} RLIKE {pattern}").selectExpr(
            f"regexp_extract({path}, {pattern}, 1) AS run",
            f"regexp_extract({path}, {pattern}, 2) AS file_path",
            *_SCORE_COLUMNS,
        )

    def without_pooled(self, runs: Iterable[str]) -> list[str]:
        """Return the given runs that have no pooled predictions yet."""
        pooled = set(self._pooled_folders())
        return [run for run in runs if self._folder_of(run) not in pooled]

    def write_pooled(self, df: DataFrame, runs: Iterable[str]) -> None:
        """Write each run's valid predictions to `POOLED_FILE` and the rest to `REJECTED_FILE`."""
        targets = {
            (run, name): f"{self._folder_of(run)}/{name}"
            for run in runs
            for name in (POOLED_FILE, REJECTED_FILE)
        }
        name = f"if({IS_USABLE}, '{POOLED_FILE}', '{REJECTED_FILE}')"
        routed_df = df.select(*OOF_COLUMNS, *named_columns(file_name=name))
        self.folder.write_apart(routed_df, ["run", "file_name"], targets)

    def pooled(self, runs: Sequence[str]) -> DataFrame:
        """Read the pooled predictions of the given runs, skipping runs that have none."""
        df = self._read_per_run(runs, POOLED_FILE, f"fold long, {_SCORES_SCHEMA}")
        return df.selectExpr("run", "int(fold) AS fold", *_SCORE_COLUMNS)

    def write_curves(self, points: DataFrame, runs: Iterable[str], kind: str) -> None:
        """Overwrite the "roc_curves" or "pr_curves" of the given runs."""
        targets = {(run,): f"{self._folder_of(run)}/{kind}.parquet" for run in runs}
        self.folder.write_apart(points, ["run"], targets)

    def curves(self, runs: Iterable[str], kind: str) -> DataFrame:
        """Read the "roc_curves" or "pr_curves" of the given runs, skipping runs that have none."""
        schema = f"curve string, point_no long, threshold double, {_CURVE_AXES[kind]}"
        return self._read_per_run(runs, f"{kind}.parquet", schema)

    def _folder_of(self, run: str) -> str:
        """Return a run's folder name, sanitised unless it already existed (e.g. from another tool)."""
        return run if run in self._found else safe_name(run)

    def _read_per_run(self, runs: Iterable[str], name: str, schema: str) -> DataFrame:
        existing_folders = set(self.folder.children_holding(name))
        run_by_folder = {self._folder_of(run): run for run in runs}
        files = [
            f"{folder}/{name}" for folder in run_by_folder if folder in existing_folders
        ]
        df = self.folder.read_parquet(files, schema)
        folder_expr = f"substring_index({self.folder.relative_file_path()}, '/', 1)"
        renamed = {
            folder: run for folder, run in run_by_folder.items() if folder != run
        }
        return df.select(
            *named_columns(run=decode(folder_expr, renamed, default=folder_expr)), "*"
        )

    def _write_per_fold(
        self, df: DataFrame, folds: Iterable[RunFold], name: str
    ) -> None:
        targets = {(run, fold): f"{run}/fold{fold}/{name}" for run, fold in folds}
        self.folder.write_apart(df, ["run", "fold"], targets)

    def _pooled_folders(self) -> list[str]:
        return self.folder.children_holding(POOLED_FILE)

    def _model_rows(
        self, models: Sequence[BagModel], **extra_columns: list
    ) -> DataFrame:
        """Build one row per model and one column per weight (``mil_models`` schema for attention)."""
        model_columns = {
            "model": [model.name for model in models],
            "extractor": [model.extractor.name for model in models],
            **{
                name: [m.weights[name].tolist() for m in models]
                for name in models[0].weights
            },
        }
        return self.spark.createDataFrame(pa.table({**model_columns, **extra_columns}))


def is_run_folder(folder: Folder) -> bool:
    """Return whether the folder is a single run rather than a parent folder of runs."""
    has_folds = any(
        name.removeprefix("fold").isdigit() for name in folder.glob("fold*")
    )
    return has_folds or folder.exists(POOLED_FILE)


def read_model(
    spark: SparkSession, folder: str, network: BagNetwork, extractor: Extractor
) -> BagModel:
    """Load the model saved in a run or fold folder."""
    fields = (
        spark.read.parquet(*Folder(spark, folder).for_reading([MODEL_FILE]))
        .first()
        .asDict()
    )
    name = fields.pop("model")
    expected_extractor = fields.pop("extractor")
    if expected_extractor != extractor.name:
        raise ValueError(
            f"{name} takes vectors of {expected_extractor}, not of {extractor.name}"
        )
    return BagModel(
        name, extractor, network, {k: np.array(v) for k, v in fields.items()}
    )


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))
