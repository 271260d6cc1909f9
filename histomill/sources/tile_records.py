"""Tile records: filtered, normalised tiles retained on disk until their bags are confirmed."""

import logging

from pyspark.sql import DataFrame

from histomill.functions.sql import named_columns
from histomill.operators.tiles import TILE_COLUMNS
from histomill.sources import schemas
from histomill.sources.files import COMPLETE_MARKER, Folder, ManagedFolder
from histomill.sources.journal import Journal
from histomill.workspace import WIDE_ROW_OPTIONS, observe_metrics

log = logging.getLogger(__name__)

RELEASED_MARKER = "_RELEASED"
RECORDS_SCHEMA = f"{schemas.TABLES['slide_tiles']}, defect string"


class TileRecords:
    """Manages record sets. Each write creates one set: a folder containing complete slides.

    A set is removed once all its slides have bags. Sets written by this instance are deleted.
    Sets from earlier runs are only soft-deleted with a release marker: the library never
    deletes files it did not create, and leaves their cleanup to the owner.
    """

    def __init__(self, journal: Journal, name: str):
        """Open the records in subfolder `name` of the journal's store."""
        self._journal = journal
        self._folder = Folder(journal.store.spark, journal.store / name)
        self._own: dict[str, ManagedFolder] = {}

    def sets(self) -> list[str]:
        """List the record sets that are complete and not yet released."""
        released = self._folder.children_holding(RELEASED_MARKER)
        return [
            n
            for n in self._folder.children_holding(COMPLETE_MARKER)
            if n not in released
        ]

    def read(self, set_names: list[str] | None = None) -> DataFrame:
        """Read the valid tiles from the given sets (all sets by default)."""
        names = self.sets() if set_names is None else set_names
        return self._folder.read_parquet(names, RECORDS_SCHEMA).where("defect IS NULL")

    def bad_tiles(self, set_names: list[str]) -> DataFrame:
        """Read the sets' invalid tiles. Parquet statistics let the scan skip all-valid pages."""
        return self._folder.read_parquet(set_names, RECORDS_SCHEMA).where(
            "defect IS NOT NULL"
        )

    def write(self, tiles: DataFrame) -> tuple[str, int, int]:
        """Write `RECORDS_SCHEMA` rows as a new set; return (name, valid count, invalid count)."""
        folder = self._journal.new_folder("tile_records", self._folder, "set")
        self._own[folder.name] = folder
        df = tiles.select(*TILE_COLUMNS, "defect")
        df, observation = observe_metrics(
            df, n_usable="count_if(defect IS NULL)", n_bad="count(defect)"
        )
        try:
            df.write.options(**WIDE_ROW_OPTIONS).parquet(folder.path)
        except Exception:
            self._journal.discard(self._own.pop(folder.name))
            raise
        return folder.name, observation.get["n_usable"], observation.get["n_bad"]

    def remove_finished(self, completed_slides: DataFrame) -> int:
        """Remove the sets whose slides are all in `completed_slides`; return the number removed."""
        set_names = self.sets()
        if not set_names:
            return 0
        name = "element_at(split(_metadata.file_path, '/'), -2)"
        slides_df = (
            self.read(set_names)
            .select("slide", "_metadata")
            .select("slide", *named_columns(name=name))
        )
        pending_df = slides_df.distinct().join(completed_slides, "slide", "left_anti")
        pending_sets = (
            pending_df.agg(*named_columns(names="collect_set(name)")).first().names
        )
        finished_sets = [name for name in set_names if name not in pending_sets]
        self.remove(finished_sets)
        return len(finished_sets)

    def remove(self, set_names: list[str]) -> None:
        """Remove the given sets. The caller must first check that their bags are confirmed."""
        for name in set_names:
            # Write the marker first so that an interrupted delete never exposes a partial set.
            self._folder.write_bytes(f"{name}/{RELEASED_MARKER}", b"")
            if name in self._own:
                self._journal.discard(self._own.pop(name))
            else:
                log.info(
                    "Released %s; its files are no longer needed", self._folder / name
                )


def is_in_store(store: Folder, name: str) -> bool:
    """Return whether the named folder holds a record set that is complete and not yet released."""
    return store.exists(f"{name}/{COMPLETE_MARKER}") and not store.exists(
        f"{name}/{RELEASED_MARKER}"
    )
