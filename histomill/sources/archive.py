"""List the slide archive directly when no listing table is available."""

import os
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from histomill.functions.arrow import (
    Batches,
    Columns,
    rows_to_column_batches,
    map_batches,
)
from histomill.functions.barcodes import SLIDE_SUFFIX
from histomill.functions.storage import mounted_path, open_storage
from histomill.sources.files import qualify_path
from histomill.sources.object_listing import KeyLister, installed_listers, list_objects
from histomill.workspace import (
    materialise,
    materialise_with_metrics,
    create_small_dataframe,
    task_slots,
)

_FILE_SCHEMA = "gcs_path string, source_bucket string, size_bytes long"


def list_slide_files(
    spark: SparkSession,
    sources: Mapping[str, str],
    listers: Mapping[str, KeyLister] | None = None,
) -> DataFrame:
    """Recursively list slide files under the tagged folders, using the ``slide_listing`` schema.

    Tasks traverse the tree breadth-first, so large, deep subtrees are distributed like any other.
    Spark's ``binaryFile`` source would collect all paths in one process and skip empty files. No
    file is opened, and a missing folder is treated as empty. As elsewhere in Spark, a path
    without a scheme resolves against the default file system.

    Mounted folders are listed one page of names at a time. File sizes cost one request each, so
    they are then fetched in parallel by all tasks. Folders whose scheme is in `listers` (default:
    `installed_listers`) are paginated by many tasks in parallel. For any other URI, each folder's
    direct entries are fetched all at once.
    """
    listers = installed_listers() if listers is None else listers
    folders = {tag: qualify_path(spark, path) for tag, path in sources.items()}
    paginated_folders = {
        tag: path
        for tag, path in folders.items()
        if path.partition("://")[0] in listers
    }
    files = _walk(
        spark,
        {tag: path for tag, path in folders.items() if tag not in paginated_folders},
    )
    if paginated_folders:
        files = files.union(
            list_objects(spark, paginated_folders, SLIDE_SUFFIX, listers)
        )
    return files.selectExpr("*", "current_timestamp() AS listed_at")


def _walk(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    roots = [(path, tag) for tag, path in sources.items()]
    folders = create_small_dataframe(
        spark, roots, "gcs_path string, source_bucket string"
    )
    files_by_level, has_folders = [], True
    while has_folders:
        listing = map_batches(
            _repartition_by_path(folders),
            _list_folders,
            f"{_FILE_SCHEMA}, is_folder boolean",
        )
        entries, counts = materialise_with_metrics(
            listing, n_folders="count_if(is_folder)"
        )
        files_by_level.append(entries.where("NOT is_folder"))
        folders = entries.where("is_folder").select("gcs_path", "source_bucket")
        has_folders = counts["n_folders"] > 0
    files = _repartition_by_path(
        reduce(DataFrame.union, files_by_level).drop("is_folder")
    )
    return materialise(map_batches(files, _with_sizes, _FILE_SCHEMA))


def list_folder_entries(location: str) -> Iterator[tuple[str, int | None, bool]]:
    """Yield ``(name, size, is_folder)`` for each entry. Size is None if the listing omits it."""
    if path := mounted_path(location):
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            yield from ((entry.name, None, entry.is_dir()) for entry in entries)
        return
    storage, path = open_storage(location)
    for entry in storage.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield entry.base_name, entry.size, entry.type == fs.FileType.Directory


def _repartition_by_path(paths: DataFrame) -> DataFrame:
    return paths.repartition(task_slots(paths.sparkSession), "gcs_path")


def _list_folders(batches: Batches) -> Iterator[Columns]:
    return rows_to_column_batches(
        (f"{location}/{name}", tag, size, is_folder)
        for location, tag in _rows(batches)
        for name, size, is_folder in list_folder_entries(location)
        if is_folder or name.endswith(SLIDE_SUFFIX)
    )


def _with_sizes(batches: Batches) -> Iterator[Columns]:
    """Fill in missing file sizes, skipping broken symlinks and files deleted since listing."""

    def iter_files_with_sizes() -> Iterator[tuple[str, str, int]]:
        for location, tag, size in _rows(batches):
            with suppress(FileNotFoundError):
                yield location, tag, (
                    os.stat(mounted_path(location)).st_size if size is None else size
                )

    return rows_to_column_batches(iter_files_with_sizes())


def _rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))
