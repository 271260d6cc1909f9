"""Parquet storage for feature bags, with a manifest that tracks the complete bags.

    STORE/vectors/write_id=ID/defect=none/extractor=NAME/   one write's vectors, clustered by slide
    STORE/vectors/write_id=ID/defect=REASON/                rows quarantined by that write
    STORE/manifest/                                         per bag and write: size, checksum, files
    STORE/extractors/NAME.json                              extractor settings
    STORE/journal/                                          journal of in-progress writes

Vectors are staged first, then confirmed in a single manifest commit. That commit also tombstones
every bag it replaces or rejects. As a result, readers never see a partial write, replacing a bag
rewrites only that bag, and a write without tombstones can be read without an anti-join.

Each write also records its file count. Readers compare it with Spark's file listing, so a missing
file fails the job instead of silently truncating its bags.
"""

import logging
from collections.abc import Collection
from copy import copy
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.functions.sql import pushdown_barrier, literal, literals, named_columns
from histomill.models.extractors import Extractor
from histomill.operators.joins import Lookup
from histomill.operators.vectors import (
    BAG_KEY,
    NORM,
    VECTOR_COLUMNS,
    VECTOR_KEY,
    with_defect,
)
from histomill.operators.wide_rows import with_row_ids, anti_join_without_shuffle
from histomill.sources import schemas
from histomill.sources.files import COMPLETE_MARKER, Folder, safe_name
from histomill.sources.journal import Journal
from histomill.sources.upsert_table import UpsertTable
from histomill.workspace import materialise, observe_metrics

log = logging.getLogger(__name__)

# Tiles in the same 2^7 x 2^7 grid block share a file: at most 64 MB for 1024-dimensional vectors.
CLUSTER_BITS = 7

_NO_DEFECT = "none"
_ALL_CONFIRMED_MARKER = "_ALL_CONFIRMED"
# The count is appended to the marker name, so a single listing returns the counts of all writes.
_FILE_COUNT_MARKER = "_FILES-"
_ENTRY_KEY = (*BAG_KEY, "write_id")
# Readers skip rows using the page statistics of the slide column. That column is so narrow that,
# without a row count limit, a single page would span the whole row group.
_VECTOR_OPTIONS = {"parquet.block.size": 32 << 20, "parquet.page.row.count.limit": 128}
_VECTORS_SCHEMA = f"{schemas.TABLES['tile_features']}, write_id string, defect string"
_MANIFEST_SCHEMA = """
    extractor string, slide string, n_tiles long, num_features int, payload_bytes long,
    mean_norm double, write_id string, checksum long, files array<string>, tombstone string
"""
# A bag's checksum is the XOR of its tile hashes, so it is independent of row order, file and write.
_TILE_DIGEST = "xxhash64(grid_x, grid_y, features)"


class MissingVectorsError(OSError):
    """Raised when vectors of a confirmed bag are missing from storage."""

    def __init__(self, store: str, slide: str, n_found: int, n_tiles: int):
        super().__init__(
            f"The bag of {slide} is not whole: {slide} has {n_found} of its {n_tiles} vectors; "
            f"repair the store {store}"
        )


class ConfirmationResult(NamedTuple):
    """Counts of the bags in a write that were confirmed, or rejected for an invalid vector."""

    n_confirmed: int
    n_refused: int


class BagStore:
    """Stores one bag of tile vectors per extractor and slide."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.journal = Journal(self.folder)
        self._vectors = Folder(spark, self.folder / "vectors")
        self._manifest = UpsertTable(
            spark, self.folder / "manifest", _MANIFEST_SCHEMA, _ENTRY_KEY
        )

    def is_empty(self) -> bool:
        """Return True if no write has been confirmed yet."""
        return self._manifest.latest_version() is None

    def frozen(self) -> "BagStore":
        """Return a read-only snapshot of the store. All reads share a single manifest scan."""
        store = copy(self)
        store._manifest = self._manifest.frozen()
        return store

    def manifest(self, extractor: str | None = None) -> DataFrame:
        """Return the currently confirmed bags with their size, mean vector norm and write ID."""
        return self.inventory(extractor).drop("checksum", "files")

    def inventory(self, extractor: str | None = None) -> DataFrame:
        """Return the `manifest` with each bag's ``files`` and ``checksum``.

        The checksum is null for bags confirmed before checksums were introduced.
        """
        return self._entries(extractor).where("tombstone IS NULL").drop("tombstone")

    def tombstones(self, extractor: str | None = None) -> DataFrame:
        """Return the tombstoned bags; ``tombstone`` is "replaced", "refused" or "damaged"."""
        return (
            self._entries(extractor)
            .where("tombstone IS NOT NULL")
            .drop("checksum", "files")
        )

    def vectors(
        self,
        extractor: str | None = None,
        but_for: DataFrame | None = None,
        write_ids: Collection[str] = (),
    ) -> DataFrame:
        """Read the vectors of confirmed bags, for one or all extractors, without shuffling them.

        `but_for` holds the `manifest` rows of bags to exclude. If `write_ids` is given, only those
        writes are read. Raises `MissingVectorsError` if a bag is missing a file.
        """
        if self.is_empty():
            return self._read([]).select(*VECTOR_COLUMNS)
        writes = self._complete_writes()
        # Fast path: skip the manifest scan if there is one write and all its bags are confirmed.
        is_single_confirmed_write = (
            len(writes) == 1
            and self._manifest.latest_version() == 0
            and self._vectors.exists(f"{writes[0]}/{_ALL_CONFIRMED_MARKER}")
        )
        if is_single_confirmed_write and but_for is None and not write_ids:
            return _filter_valid_vectors(
                self._read_whole(writes, extractor), extractor
            ).select(*VECTOR_COLUMNS)

        entries = self._entries(extractor).drop("files")
        entries = (
            entries.where(f"write_id IN ({literals(write_ids)})")
            if write_ids
            else entries
        )
        live_ids_sql = "collect_set(if(tombstone IS NULL, write_id, NULL))"
        damaged_ids_sql = "collect_set(if(tombstone = 'damaged', write_id, NULL))"
        entries, metrics = observe_metrics(
            entries, in_use=live_ids_sql, damaged=damaged_ids_sql
        )
        excluded = entries.where("tombstone IS NOT NULL").select(*_ENTRY_KEY)
        excluded = (
            excluded if but_for is None else excluded.union(but_for.select(*_ENTRY_KEY))
        )
        excluded = Lookup.of(excluded, *_ENTRY_KEY, writes="collect_set(write_id)")
        live_writes, writes_to_filter = (
            _partition_folder_names(ids)
            for ids in (metrics.get["in_use"], excluded.measures["writes"])
        )
        vectors_df = _filter_valid_vectors(
            self._read_whole(live_writes - writes_to_filter, extractor, but_for),
            extractor,
        )
        if live_writes & writes_to_filter:
            candidates_df = self._read_whole(
                live_writes & writes_to_filter, extractor, but_for
            )
            if damaged_files := self._spoilt_files(
                set(metrics.get["damaged"]) & set(metrics.get["in_use"])
            ):
                candidates_df = candidates_df.where(
                    f"NOT {_file_filter_sql(damaged_files)}"
                )
            candidates_df = _filter_valid_vectors(
                with_row_ids(candidates_df), extractor
            )
            vectors_df = vectors_df.unionByName(
                anti_join_without_shuffle(candidates_df, excluded)
            )
        return vectors_df.select(*VECTOR_COLUMNS)

    def bag(self, extractor: str, slide: str) -> DataFrame:
        """Read one bag's vectors, scanning only its own files and Parquet pages.

        Returns no rows if the bag does not exist. Raises `MissingVectorsError` if it is incomplete.
        """
        slide_filter, paths = f"slide = {literal(slide)}", []
        if (
            entry := self._entries(extractor)
            .where(f"{slide_filter} AND tombstone IS NULL")
            .first()
        ):
            folder = f"write_id={entry.write_id}/defect={_NO_DEFECT}/*"
            paths = [
                path
                for name in entry.files
                for path in self._vectors.glob(f"{folder}/{name}")
            ]
        df = (
            _filter_valid_vectors(self._read(paths), extractor)
            .where(slide_filter)
            .select(*VECTOR_COLUMNS)
        )
        # A listed file may hold only quarantined rows, so a missing name does not imply data loss.
        n_files = sum(f"/extractor={extractor}/" in unquote(path) for path in paths)
        if (
            entry
            and n_files < len(entry.files)
            and (n_found := df.count()) < entry.n_tiles
        ):
            raise MissingVectorsError(self.folder.path, slide, n_found, entry.n_tiles)
        return df

    def remains(self, bags: DataFrame | None = None) -> DataFrame:
        """Return all vectors still readable from live writes, each with its ``write_id``.

        Missing or corrupt files yield the rows read before the failure instead of raising. If
        `bags` (rows of the `inventory`) is given, only their files are read. Other bags in those
        files are not filtered out.
        """
        selected_bags = self.inventory() if bags is None else bags
        live_writes = _partition_folder_names(
            selected_bags.agg(F.collect_set("write_id")).first()[0]
        )
        writes = sorted(live_writes.intersection(self._vectors.glob("write_id=*")))
        df = self._read(writes, ignoreCorruptFiles=True, ignoreMissingFiles=True)
        df = (
            df
            if bags is None
            else df.where(_file_filter_sql(_collect_file_names(bags)))
        )
        return _filter_valid_vectors(df).select(*VECTOR_COLUMNS, "write_id")

    def recount(self, bags: DataFrame | None = None) -> DataFrame:
        """Return `bags` (default: the `inventory`) with ``n_found`` and ``found_checksum`` computed
        from the readable vectors (see `remains`). Tasks shuffle only two aggregates per bag.
        """
        aggregates = named_columns(
            n_found="count(*)", found_checksum=f"bit_xor({_TILE_DIGEST})"
        )
        actual_stats = self.remains(bags).groupBy(*_ENTRY_KEY).agg(*aggregates)
        selected_bags = self.inventory() if bags is None else bags
        return selected_bags.join(actual_stats, list(_ENTRY_KEY), "left").fillna(
            {"n_found": 0}
        )

    def give_up(self, bags: DataFrame) -> None:
        """Tombstone the given `inventory` rows as damaged so that readers skip their files.

        All other bags must have been moved out of those files first.
        """
        if colocated_bag := self.neighbours(bags).first():
            raise ValueError(
                f"{colocated_bag.slide} still shares a file with a damaged bag"
            )
        entries = self._entries().join(bags, list(_ENTRY_KEY), "left_semi")
        self._manifest.upsert(entries.withColumn("tombstone", F.lit("damaged")))

    def neighbours(self, bags: DataFrame) -> DataFrame:
        """Return the other `inventory` rows that share a file name with any of `bags`."""
        file_names = bags.selectExpr("explode(files) AS file").distinct()
        other_bags = self.inventory().join(bags, list(_ENTRY_KEY), "left_anti")
        colocated_bags = other_bags.selectExpr("*", "explode(files) AS file").join(
            file_names, "file", "left_semi"
        )
        return colocated_bags.drop("file").dropDuplicates(list(_ENTRY_KEY))

    def usage(self) -> DataFrame:
        """Return the ``live_bytes`` and tombstoned ``dead_bytes`` of each confirmed write."""
        size_exprs = {
            "live_bytes": "sum(if(tombstone IS NULL, payload_bytes, 0))",
            "dead_bytes": "sum(if(tombstone IS NULL, 0, coalesce(payload_bytes, 0)))",
        }
        return self._entries().groupBy("write_id").agg(*named_columns(**size_exprs))

    def unused_writes(self) -> list[str]:
        """Return the folders of writes that were never confirmed or are fully superseded.

        Only their quarantined rows are still read, so the store's owner may delete them.
        """
        if not (writes := self._vectors.glob("write_id=*")):
            return []
        live_writes = _partition_folder_names(
            self.manifest().agg(F.collect_set("write_id")).first()[0]
        )
        return [self._vectors / name for name in writes if name not in live_writes]

    def quarantine(self) -> DataFrame:
        """Return the rows staged with a ``defect``, deduplicated by vector key."""
        rejected_df = self._read(self._complete_writes()).where(
            f"defect != '{_NO_DEFECT}'"
        )
        return rejected_df.select(*VECTOR_COLUMNS, "defect").dropDuplicates(VECTOR_KEY)

    def put(
        self, vectors: DataFrame, extractor: Extractor, normaliser: str | None = None
    ) -> ConfirmationResult:
        """Upsert an extractor's bags, replacing any stored bag for the same slide.

        A bag with a missing, wrongly sized or non-finite vector is rejected as incomplete.
        """
        self.register(extractor, normaliser)
        return self.confirm(
            self.stage(with_defect(vectors, [extractor]), is_final=True)
        )

    def stage(self, vectors: DataFrame, is_final: bool = False) -> str:
        """Stage complete, already deduplicated bags and return the write ID to pass to `confirm`.

        Rows with a ``defect`` are quarantined in the same pass. A failed write is deleted. Set
        `is_final` if the write needs no validation beyond `confirm`, so `recover` may commit it.
        """
        defect_sql = "defect" if "defect" in vectors.columns else "NULL"
        block_keys = [
            F.expr(f"shiftright(grid_{axis}, {CLUSTER_BITS})") for axis in "xy"
        ]
        clustered_df = (
            vectors.selectExpr(
                *VECTOR_COLUMNS, f"coalesce({defect_sql}, '{_NO_DEFECT}') AS defect"
            )
            .repartition(*BAG_KEY, *block_keys)
            .sortWithinPartitions("defect", *BAG_KEY, "grid_y", "grid_x")
        )
        intent = {"confirm_in": self._state()} if is_final else {}
        folder = self.journal.new_folder(
            "vectors", self._vectors, "write_id=w", **intent
        )
        try:
            writer = clustered_df.write.options(**_VECTOR_OPTIONS).partitionBy(
                "defect", "extractor"
            )
            writer.parquet(folder.path)
        except Exception:
            self.journal.discard(folder)
            raise
        return folder.name.removeprefix("write_id=")

    def confirm(
        self,
        write_id: str,
        source_bags: DataFrame | None = None,
        allow_gaps: bool = False,
    ) -> ConfirmationResult:
        """Read back a completed write and commit its bags to the manifest.

        If the write is a copy of `source_bags` (rows of an `inventory`), it must contain exactly
        those bags, with matching sizes and checksums; otherwise nothing is committed. A partially
        quarantined bag is accepted only if `allow_gaps` is set.
        """
        write_folder = f"write_id={write_id}"
        if not self._vectors.exists(f"{write_folder}/{COMPLETE_MARKER}"):
            raise FileNotFoundError(f"The write {write_id} did not finish")
        staged_df = self._read([write_folder])
        self._vectors.write_bytes(
            f"{write_folder}/{_FILE_COUNT_MARKER}{_count_files(staged_df)}", b""
        )
        entries, counts = observe_metrics(
            _build_manifest_entries(staged_df, allow_gaps),
            n_confirmed="count_if(tombstone IS NULL)",
            n_refused="count(tombstone)",
        )
        is_first_commit = self.is_empty()
        if source_bags is not None or not is_first_commit:
            entries = materialise(entries)
        if source_bags is not None:
            _verify_copied_bags(source_bags, entries)
        if not is_first_commit:
            existing = self._entries().where(
                f"tombstone IS NULL AND write_id != {literal(write_id)}"
            )
            replaced = existing.join(
                entries.where("tombstone IS NULL"), list(BAG_KEY), "left_semi"
            )
            entries = entries.unionByName(
                replaced.withColumn("tombstone", F.lit("replaced"))
            )
        self._manifest.upsert(entries)
        if not counts.get["n_refused"]:
            self._vectors.write_bytes(f"{write_folder}/{_ALL_CONFIRMED_MARKER}", b"")
        self.journal.settle(f"vectors/{write_folder}")
        return ConfirmationResult(**counts.get)

    def recover(self) -> ConfirmationResult:
        """Confirm the write, if any, that an interrupted run completed but did not commit.

        The write is read back and validated as usual. It is skipped if the store has since changed,
        because it could then replace newer bags or mix with bags produced with other settings.
        """
        for entry in self.journal.unfinished():
            state_matches = entry.intent.get("confirm_in") == self._state()
            if state_matches and self.folder.exists(
                f"{entry.folder}/{COMPLETE_MARKER}"
            ):
                result = self.confirm(entry.folder.removeprefix("vectors/write_id="))
                log.info("Recovered %d bags of a stopped run, and refused %d", *result)
                return result
        return ConfirmationResult(0, 0)

    def register(self, extractor: Extractor, normaliser: str | None = None) -> None:
        """Record an extractor's settings, rejecting conflicting settings once it has bags.

        Bags with different networks, dimensions or stain normalisations cannot be trained on
        together. Imported vectors have an unknown normaliser (None), which never conflicts.
        """
        settings_path = f"extractors/{safe_name(extractor.name)}.json"
        recorded = (
            self.folder.read_json(settings_path)
            if self.folder.exists(settings_path)
            else {}
        )
        settings = extractor.settings() | {
            "normaliser": normaliser or recorded.get("normaliser")
        }
        conflicts = {
            k: old for k, old in recorded.items() if old not in (None, settings.get(k))
        }
        if conflicts and not self.manifest(extractor.name).isEmpty():
            raise ValueError(
                f"The bags of {extractor.name} in {self.folder.path} were made with {conflicts}; "
                "use another store for other settings"
            )
        if settings != recorded:
            self.folder.write_json(settings_path, settings)

    def registrations(self) -> dict[str, dict]:
        """Return the settings recorded by `register`, keyed by relative file path."""
        return {
            name: self.folder.read_json(name)
            for name in self.folder.glob("extractors/*.json")
        }

    def _state(self) -> dict:
        return {
            "version": self._manifest.latest_version(),
            "extractors": self.registrations(),
        }

    def _entries(self, extractor: str | None = None) -> DataFrame:
        return _filter_by_extractor(self._manifest.read(), extractor)

    def _complete_writes(self) -> list[str]:
        return self._vectors.children_holding(COMPLETE_MARKER)

    def _spoilt_files(self, write_ids: Collection[str]) -> list[str]:
        if not write_ids:
            return []
        is_damaged = f"tombstone = 'damaged' AND write_id IN ({literals(write_ids)})"
        return _collect_file_names(self._entries().where(is_damaged))

    def _read_whole(
        self,
        writes: Collection[str],
        extractor: str | None,
        but_for: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given writes, raising `MissingVectorsError` if a live bag is missing a file.

        No Spark job runs if all file counts match. Otherwise, the bags in the mismatched writes are
        recounted from their key columns, since the missing files may not have held any live bag.
        """
        markers = self._vectors.glob(f"*/{_FILE_COUNT_MARKER}*") if writes else []
        expected_counts = {
            w: int(n) for w, n in (m.split(f"/{_FILE_COUNT_MARKER}") for m in markers)
        }
        existing = sorted(
            w for w in writes if w in expected_counts or self._vectors.exists(w)
        )
        df, unverified = self._read(existing), set(writes) - set(expected_counts)
        if unverified or _count_files(df) != sum(map(expected_counts.get, writes)):
            unverified |= {
                w
                for w in existing
                if _count_files(self._read([w])) != expected_counts.get(w)
            }
        if unverified:
            ids_sql = literals(write.removeprefix("write_id=") for write in unverified)
            bags = self.inventory(extractor).where(f"write_id IN ({ids_sql})")
            bags = (
                bags
                if but_for is None
                else bags.join(but_for, list(_ENTRY_KEY), "left_anti")
            )
            incomplete_bags = self.recount(bags).where("n_found < n_tiles")[
                "slide", "n_found", "n_tiles"
            ]
            if bag := incomplete_bags.first():
                raise MissingVectorsError(self.folder.path, *bag)
        return df

    def _read(self, paths: list[str], **options: bool) -> DataFrame:
        root = self._vectors
        return root.read_parquet(paths, _VECTORS_SCHEMA, basePath=root.path, **options)


def _build_manifest_entries(staged_df: DataFrame, allow_gaps: bool) -> DataFrame:
    """Aggregate the vectors of a single write into one manifest entry per bag."""
    is_valid = f"defect = '{_NO_DEFECT}'"
    tile_metrics = pushdown_barrier(
        width=f"if({is_valid}, array_size(features), NULL)",
        norm=f"if({is_valid}, {NORM}, NULL)",
        digest=f"if({is_valid}, {_TILE_DIGEST}, NULL)",
    )
    is_complete = "count(width) > 0" if allow_gaps else "count(width) = count(*)"
    return (
        staged_df.selectExpr("*", "_metadata.file_name")
        .selectExpr(*_ENTRY_KEY, "file_name", tile_metrics)
        .groupBy(*_ENTRY_KEY)
        .agg(
            *named_columns(
                n_tiles="count(width)",
                num_features="max(width)",
                payload_bytes="4 * sum(width)",
                mean_norm="avg(norm)",
                checksum="bit_xor(digest)",
                files="collect_set(file_name)",
                tombstone=f"if({is_complete}, NULL, 'refused')",
            )
        )
    )


def _verify_copied_bags(source_bags: DataFrame, copied_bags: DataFrame) -> None:
    copied_bags = copied_bags.selectExpr(
        *BAG_KEY, "n_tiles AS n_copied", "checksum AS copied_checksum"
    )
    is_mismatch = "NOT n_tiles <=> n_copied OR checksum != copied_checksum"
    if (
        bag := source_bags.join(copied_bags, list(BAG_KEY), "full")
        .where(is_mismatch)
        .first()
    ):
        if bag.n_tiles == bag.n_copied:
            raise OSError(
                f"The vectors of {bag.slide} are not those that were confirmed"
            )
        raise OSError(
            f"{bag.slide} should have {bag.n_tiles} vectors, but has {bag.n_copied or 0}"
        )


def _count_files(df: DataFrame) -> int:
    """Count the input files in the JVM to avoid transferring their names to Python."""
    return len(df._jdf.inputFiles())


def _collect_file_names(entries: DataFrame) -> list[str]:
    """Collect distinct file names; the result is no larger than Spark's listing of these writes."""
    return sorted(
        name for [name] in entries.selectExpr("explode(files)").distinct().collect()
    )


def _file_filter_sql(file_names: Collection[str]) -> str:
    """Build a SQL predicate that lets Spark prune files before opening them."""
    return f"_metadata.file_name IN ({literals(file_names)})" if file_names else "false"


def _partition_folder_names(write_ids: list[str]) -> set[str]:
    return {f"write_id={write_id}" for write_id in write_ids}


def _filter_by_extractor(df: DataFrame, extractor: str | None) -> DataFrame:
    return df if extractor is None else df.where(f"extractor = {literal(extractor)}")


def _filter_valid_vectors(df: DataFrame, extractor: str | None = None) -> DataFrame:
    return _filter_by_extractor(df, extractor).where(f"defect = '{_NO_DEFECT}'")
