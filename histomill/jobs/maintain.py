"""Store maintenance: import vectors, replace bags, compact, and clean up tile records."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.defaults import EXTRACTOR
from histomill.functions.sql import literals, named_columns, total
from histomill.models.extractors import Extractor
from histomill.operators.joins import Lookup
from histomill.operators.store_files import get_latest_files, removable_records
from histomill.operators.vectors import BAG_KEY, VECTOR_KEY, with_defect
from histomill.operators.wide_rows import deduplicate_by_key
from histomill.sources import schemas
from histomill.sources.bag_store import BagStore
from histomill.sources.upsert_table import UpsertTable
from histomill.workspace import materialise, materialise_with_metrics

log = logging.getLogger(__name__)

MAX_DEAD_SHARE, MIN_WRITE_GB = 0.2, 1.0


def import_vectors(
    vectors: DataFrame, extractors: Iterable[Extractor], store: BagStore
) -> int:
    """Import new bags and quarantine invalid vectors in one pass; return the imported bag count."""
    extractors = list(extractors)
    existing_keys = (
        None
        if store.is_empty()
        else Lookup.of(store.manifest().select(*BAG_KEY), *BAG_KEY)
    )
    for extractor in extractors:
        store.register(extractor)
    validated = with_defect(
        deduplicate_by_key(vectors, VECTOR_KEY, unwanted=existing_keys), extractors
    )
    n_bags = store.confirm(store.stage(validated), allow_gaps=True).n_confirmed
    log.info("Imported %d bags into %s", n_bags, store.folder.path)
    return n_bags


def replace_bags(
    new_vectors: DataFrame,
    store: BagStore,
    extractor: Extractor,
    normaliser: str | None = None,
) -> DataFrame:
    """Upsert complete bags into the store; return its manifest with the ``origin`` of each bag."""
    old_manifest = store.manifest().selectExpr(*BAG_KEY, "write_id AS old_write")
    bag_counts = store.put(new_vectors, extractor, normaliser)
    log.info(
        "Merged %d fresh bags, and refused %d, into %s", *bag_counts, store.folder.path
    )
    origin = (
        "if(old_write IS NULL, 'added', if(old_write = write_id, 'kept', 'replaced'))"
    )
    return (
        store.manifest()
        .join(old_manifest, list(BAG_KEY), "left")
        .select(*BAG_KEY, *named_columns(origin=origin), "n_tiles", "mean_norm")
    )


def compact_store(
    source: BagStore, target: BagStore, slides: DataFrame | None = None
) -> DataFrame:
    """Copy the current bags into a new store as a single write without tombstones.

    If `slides` is given, bags of any other ``slide`` are skipped as orphans. The source is not
    modified. The target stays empty until every copy matches its original's size and checksum.

    Returns one row per source bag: whether it was ``kept``, its size and mean vector norm as read
    back, and ``n_dropped``, the number of vectors not copied, including those of replaced versions.
    """
    if not target.is_empty():
        raise FileExistsError(
            f"{target.folder.path} is a store already; compact into a new folder"
        )
    source = source.frozen()
    current = source.inventory().select(*BAG_KEY, "write_id", "n_tiles", "checksum")
    current = _mark_listed(current, slides)
    live = current.where("is_listed")
    orphans = current.where("NOT is_listed")
    for name, settings in source.registrations().items():
        target.folder.write_json(name, settings)
    n_bags = copy_bags(source.vectors(but_for=orphans), live, target)
    log.info(
        "Compacted %s into %d bags in %s",
        source.folder.path,
        n_bags,
        target.folder.path,
    )

    replaced = source.tombstones().where("tombstone = 'replaced'")
    versions = replaced.select(*BAG_KEY, "n_tiles").union(
        current.select(*BAG_KEY, "n_tiles")
    )
    stored_counts = versions.groupBy(*BAG_KEY).agg(
        *named_columns(n_stored="sum(n_tiles)")
    )
    n_tiles = "coalesce(n_tiles, 0)"
    count_columns = named_columns(
        kept="n_tiles IS NOT NULL", n_tiles=n_tiles, n_dropped=f"n_stored - {n_tiles}"
    )
    return stored_counts.join(target.manifest(), list(BAG_KEY), "left").select(
        *BAG_KEY, *count_columns, "mean_norm"
    )


def repack_store(
    store: BagStore,
    max_dead_share: float = MAX_DEAD_SHARE,
    min_write_gb: float = MIN_WRITE_GB,
) -> DataFrame:
    """Compact a store in place by moving the current bags of fragmented writes into one new write.

    A write is repacked if more than `max_dead_share` of its vectors are tombstoned, which readers
    scan only to discard, or if it is one of several below `min_write_gb`. Other writes are not
    read, so unlike `compact_store` the cost scales with the changes, not the store size. The bags
    move in one commit after their copies are verified; an earlier interruption changes nothing.
    Superseded writes stay readable for running jobs, and are listed by `BagStore.unused_writes`.

    Returns the size and mean vector norm of every current bag, and whether it has ``moved``.
    """
    fragmented_writes, small_writes = set(), set()
    for write_id, live_bytes, dead_bytes in (
        store.usage().where("live_bytes > 0").collect()
    ):
        if dead_bytes > max_dead_share * (live_bytes + dead_bytes):
            fragmented_writes.add(write_id)
        elif live_bytes < min_write_gb * 1e9:
            small_writes.add(write_id)
    old_manifest = store.manifest()
    if fragmented_writes or len(small_writes) > 1:
        write_ids = sorted(fragmented_writes | small_writes)
        bags_to_move = store.inventory().where(f"write_id IN ({literals(write_ids)})")
        n_bags = copy_bags(store.vectors(write_ids=write_ids), bags_to_move, store)
        log.info(
            "Moved %d bags out of %d writes of %s",
            n_bags,
            len(write_ids),
            store.folder.path,
        )
    return (
        store.manifest()
        .join(old_manifest.selectExpr(*BAG_KEY, "write_id AS old_write"), list(BAG_KEY))
        .select(
            *BAG_KEY,
            *named_columns(moved="old_write != write_id"),
            "n_tiles",
            "mean_norm",
        )
    )


def copy_bags(vectors: DataFrame, expected_bags: DataFrame, target: BagStore) -> int:
    """Stage the vectors and commit them if they exactly match `expected_bags`."""
    return target.confirm(target.stage(vectors), expected_bags).n_confirmed


def _mark_listed(bags: DataFrame, slides: DataFrame | None) -> DataFrame:
    """Add ``is_listed``, computed once: whether the bag's slide is in `slides` (true if None)."""
    if slides is None:
        return bags.withColumn("is_listed", F.lit(True))
    matching_slides = slides.alias("listed").where(
        F.col("listed.slide") == F.col("bag.slide").outer()
    )
    return materialise(
        bags.alias("bag").select("*", matching_slides.exists().alias("is_listed"))
    )


class FileCatalogue:
    """A catalogue of the files expected in a working store.

    Cleanup only soft-deletes catalogue entries. Deleting the files themselves is left to the
    storage owner, using the paths returned by `clean_tile_records`.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.TABLES['store_files']}, is_removed boolean"
        self._table = UpsertTable(spark, path, schema, keys=["file_path"])

    def files(self) -> DataFrame:
        """Return the latest size and modification time of every path not marked as removed."""
        return self._table.read().where("NOT is_removed").drop("is_removed")

    def update(self, file_listing: DataFrame) -> None:
        """Upsert the latest record per path if it is new or more recent than the existing entry."""
        version_expr = "struct(modified_at, size_bytes)"
        existing = self._table.read().selectExpr(
            "file_path", f"{version_expr} AS known"
        )
        updates = (
            get_latest_files(file_listing)
            .join(existing, "file_path", "left")
            .where(f"known IS NULL OR {version_expr} > known")
        )
        self._table.upsert(updates.drop("known").selectExpr("*", "false AS is_removed"))

    def clean_tile_records(
        self, cohort: DataFrame, extractor: str = EXTRACTOR, dry_run: bool = False
    ) -> DataFrame:
        """Soft-delete and return the cohort's tile records that have a non-empty bag."""
        records, counts = materialise_with_metrics(
            removable_records(cohort, self.files(), extractor),
            n_records="count(*)",
            n_bytes=total("freed_bytes"),
        )
        if counts["n_records"] and not dry_run:
            paths = records.selectExpr("record_path AS file_path")
            removed = self.files().join(paths, "file_path", "left_semi")
            self._table.upsert(removed.selectExpr("*", "true AS is_removed"))
        action = "Would remove" if dry_run else "Removed"
        log.info(
            "%s %d tile records of %d bytes",
            action,
            counts["n_records"],
            counts["n_bytes"],
        )
        return records
