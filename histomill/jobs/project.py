"""Set up a study folder and select the datasets defined in its configuration."""

import logging
from typing import Any

from pyspark.sql import DataFrame

from histomill.defaults import (
    CLASS_NAMES,
    LABEL_COLUMN,
    PRIMARY_TUMOUR,
    TILE_PX,
    TILE_UM,
)
from histomill.operators.datasets import select_dataset_slides, count_source_files
from histomill.sources.configs import (
    SETTINGS_FILE,
    SOURCES_FILE,
    SlideSource,
    StudyConfig,
)
from histomill.sources.files import Folder

log = logging.getLogger(__name__)

PRIMARY_DATASET_FILE = "datasets/primary.json"


def set_up_study(
    config: StudyConfig, listing: DataFrame, study_folder: str
) -> DataFrame:
    """Write settings, sources and the primary dataset; return each source with its file count.

    This is idempotent. If the folder already exists, its other files are left unchanged.
    """
    sources = config.sources()
    folder = Folder(listing.sparkSession, study_folder)
    action = "Opened" if folder.exists(SETTINGS_FILE) else "Created"
    for name in (SETTINGS_FILE, SOURCES_FILE):
        folder.write_json(name, config.document(name))
    if PRIMARY_DATASET_FILE in config and "primary" not in config.datasets()[1]:
        folder.write_json(PRIMARY_DATASET_FILE, config.document(PRIMARY_DATASET_FILE))
    else:
        folder.write_json(PRIMARY_DATASET_FILE, _build_default_dataset(sources))
    log.info("%s the study at %s with %d sources", action, folder.path, len(sources))
    return count_source_files(listing, sources)


def select_datasets(config: StudyConfig, annotations: DataFrame) -> DataFrame:
    """Return the slides of every valid dataset. Invalid definitions are logged and skipped."""
    datasets, errors = config.datasets()
    for name, error in errors.items():
        log.warning("Skipping the dataset %s: %s", name, error)
    return select_dataset_slides(annotations, datasets)


def _build_default_dataset(sources: list[SlideSource]) -> dict[str, Any]:
    """Build a dataset definition for the labelled primary tumours of the active sources."""
    return {
        "name": "primary",
        "slides": [
            source.slides for source in sources if source.active and source.slides
        ],
        "tile_px": TILE_PX,
        "tile_um": TILE_UM,
        "label_column": LABEL_COLUMN,
        "filters": {
            "sample_type_code": [PRIMARY_TUMOUR],
            LABEL_COLUMN: list(CLASS_NAMES),
        },
        "class_names": CLASS_NAMES,
    }
