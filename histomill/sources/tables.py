"""A study's input tables: one Parquet dataset per table in a folder."""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from histomill.models.attention import AttentionMil
from histomill.models.bags import BagModel
from histomill.models.extractors import DenseNetwork, Extractor, ExtractorRegistry
from histomill.operators.annotations import build_annotations
from histomill.operators.cohorts import training_cohort
from histomill.operators.labels import MutationSheets, union_sheets
from histomill.operators.wide_rows import with_row_ids
from histomill.sources import schemas
from histomill.sources.configs import StudyConfig
from histomill.sources.files import Folder


class StudyTables:
    """Reads ``FOLDER/NAME.parquet`` with the declared schema of each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def tiles(self) -> DataFrame:
        """Read the raw tiles, with row IDs for deduplicating them without a shuffle."""
        return with_row_ids(self["slide_tiles"])

    def vectors(self) -> DataFrame:
        """Read the tile feature vectors, with row IDs for deduplicating them without a shuffle."""
        return with_row_ids(self["tile_features"])

    def reports(self) -> DataFrame:
        """Return the union of the three mutation sheets."""
        return union_sheets(
            MutationSheets(*(self[name] for name in schemas.SHEET_TABLES))
        )

    def annotations(self) -> DataFrame:
        """Lazily build the annotations from the slide listing and mutation sheets."""
        return build_annotations(self["slide_listing"], self.reports())

    def training_cohort(self) -> DataFrame:
        """Select the default training cohort from the annotations."""
        return training_cohort(self.annotations())

    def config(self) -> StudyConfig:
        """Load the study's JSON configuration."""
        return StudyConfig(self["project_configs"])

    @cached_property
    def extractors(self) -> ExtractorRegistry:
        """The registered extractors. The table stays small as data grows, so it is safe to collect."""
        return ExtractorRegistry(
            Extractor(*settings, DenseNetwork(np.array(weights), np.array(bias)))
            for *settings, weights, bias in self["extractors"].collect()
        )

    @cached_property
    def models(self) -> dict[str, BagModel]:
        """The saved attention models, keyed by name."""
        return build_attention_models(self["mil_models"], self.extractors)


def build_attention_models(
    df: DataFrame, extractors: ExtractorRegistry
) -> dict[str, BagModel]:
    """Build models from ``mil_models`` rows, skipping any whose extractor is not registered."""
    return {
        row.model: BagModel(
            row.model,
            extractors[row.extractor],
            AttentionMil(),
            {name: np.array(row[name]) for name in AttentionMil.weight_names},
        )
        for row in sorted(df.collect())
        if row.extractor in extractors
    }
