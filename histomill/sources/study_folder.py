"""Resolve a study's active slide sources and output paths for the pipeline stages."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from histomill.operators.datasets import filter_lines_by_source
from histomill.sources.configs import SETTINGS_FILE, StudyConfig
from histomill.sources.files import Folder


class StudyFolder:
    """An initialised study folder and its stored settings."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.config = StudyConfig.from_folder(spark, path)

    @property
    def annotations_path(self) -> str:
        """Path to the annotations file."""
        return self._place("annotations", "annotations.csv")

    @property
    def runs_path(self) -> str:
        """Path to the training runs folder."""
        return self._place("models_dir", "models")

    @property
    def store_path(self) -> str:
        """Path to the bag store."""
        return self._place("features_dir", "store")

    def active_lines(self, listing: DataFrame) -> DataFrame:
        """Filter the listing to paths under the slide folder of an active source."""
        return filter_lines_by_source(
            listing, [source for source in self.config.sources() if source.active]
        )

    def _place(self, config_key: str, default: str) -> str:
        """Return a configured path, resolving relative paths against the study folder."""
        path = self.config.document(SETTINGS_FILE).get(config_key) or default
        is_absolute = path.startswith("/") or ":/" in path
        return path if is_absolute else self.folder / posixpath.normpath(path)
