"""Parse a study's JSON configuration: settings, slide sources and dataset definitions.

The documents are loaded as ``(file_path, body)`` rows. They are hand-written and do not grow with
the data, so they are collected to the driver as plain objects used to build query plans.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from histomill.functions.sql import literal, named_columns
from histomill.sources.files import Folder
from histomill.sources.schemas import ANNOTATION_COLUMNS

SETTINGS_FILE = "settings.json"
SOURCES_FILE = "datasets.json"

_SETTINGS_SCHEMA = "sources array<string>"
_SOURCES_SCHEMA = (
    "map<string, struct<slides string, roi string, tiles string, tfrecords string>>"
)
_DATASET_SCHEMA = """
    label_column string, filters map<string, array<string>>, class_names map<string, string>,
    _corrupt_record string
"""
_DATASET_FILE = r"\Adatasets/([^/]+)\.json\z"


@dataclass(frozen=True)
class SlideSource:
    """A named slide folder and the folders that hold its derived data."""

    name: str
    slides: str | None
    roi: str | None
    tiles: str | None
    records: str | None
    active: bool


@dataclass(frozen=True)
class Dataset:
    """A subset of annotated slides, defined by column filters, a label column and class names."""

    name: str
    label_column: str
    filters: dict[str, list[str]]
    class_names: dict[str, str]


class StudyConfig:
    """The parsed configuration documents of a study."""

    def __init__(self, documents: DataFrame):
        parsed_df = documents.select(
            "file_path",
            "body",
            *named_columns(
                dataset_name=f"regexp_extract(file_path, {literal(_DATASET_FILE)})",
                as_settings=f"from_json(body, {literal(_SETTINGS_SCHEMA)})",
                as_sources=f"from_json(body, {literal(_SOURCES_SCHEMA)})",
                as_dataset=f"from_json(body, {literal(_DATASET_SCHEMA)})",
            ),
        )
        self._documents = {row.file_path: row for row in parsed_df.collect()}

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "StudyConfig":
        """Load the configuration from the JSON files in a study folder."""
        folder = Folder(spark, path)
        names = folder.glob("*.json") + folder.glob("datasets/*.json")
        if not names:
            raise FileNotFoundError(f"{path} holds no study documents")
        files = spark.read.text(folder.for_reading(names), wholetext=True)
        return cls(
            files.select(
                *named_columns(file_path=folder.relative_file_path(), body="value")
            )
        )

    def __contains__(self, file_path: str) -> bool:
        return file_path in self._documents

    def document(self, file_path: str) -> Any:
        """Return the full parsed document, including keys that no job uses."""
        return json.loads(self._row(file_path).body)

    def sources(self) -> list[SlideSource]:
        """Return all registered sources, marking those listed in the settings as active."""
        active_names = self._row(SETTINGS_FILE).as_settings.sources or []
        entries = self._row(SOURCES_FILE).as_sources or {}
        return [
            SlideSource(name, *(folders or [None] * 4), active=name in active_names)
            for name, folders in sorted(entries.items())
        ]

    def datasets(self) -> tuple[list[Dataset], dict[str, str]]:
        """Return the valid dataset definitions and the validation errors keyed by dataset name."""
        valid_datasets, errors = [], {}
        for _, row in sorted(self._documents.items()):
            if not row.dataset_name:
                continue
            if error := _find_dataset_error(row):
                errors[row.dataset_name] = error
            else:
                valid_datasets.append(_parse_dataset(row.dataset_name, row.as_dataset))
        return valid_datasets, errors

    def _row(self, file_path: str) -> Row:
        if file_path not in self._documents:
            raise FileNotFoundError(f"The study has no {file_path}")
        return self._documents[file_path]


def _find_dataset_error(row: Row) -> str | None:
    try:
        # Spark's parser is lenient: it accepts single quotes and stops after the first value.
        json.loads(row.body)
    except ValueError as error:
        return f"not valid JSON: {error}"
    config = row.as_dataset
    if config is None or config["_corrupt_record"] is not None:
        return "does not have the shape of a dataset definition"
    if config.label_column not in ANNOTATION_COLUMNS:
        return f"unknown label column {config.label_column!r}"
    if unknown_columns := sorted(set(config.filters or {}) - set(ANNOTATION_COLUMNS)):
        return f"filters on unknown columns {unknown_columns}"
    return None


def _parse_dataset(name: str, config: Row) -> Dataset:
    filters = {
        column: sorted(
            {
                _normalise_filter_value(column, value)
                for value in values or []
                if value is not None
            }
        )
        for column, values in (config.filters or {}).items()
    }
    return Dataset(name, config.label_column, filters, config.class_names or {})


def _normalise_filter_value(column: str, value: str) -> str:
    """Restore the leading zero of sample type codes that were written as JSON numbers."""
    return value.zfill(2) if column == "sample_type_code" and value.isdigit() else value
