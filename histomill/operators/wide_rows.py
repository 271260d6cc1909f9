"""Filter wide rows, such as pixels or vectors, while avoiding a shuffle of their payloads.

The rows to drop are determined from the key columns alone. A small set of keys is broadcast. For
a large set, a deletion bitmap is written for each file and applied by the task that scans that
file. This requires the `ROW_ID_COLUMNS`.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from histomill.functions.arrow import Batches, Columns, map_batches, split_by_column
from histomill.functions.sql import named_columns
from histomill.functions.storage import open_storage
from histomill.operators.joins import Lookup
from histomill.sources.files import COMPLETE_MARKER, qualify_path
from histomill.workspace import scratch_folder, task_slots

# Optional columns that identify a stored row: a hash of its file path and its index in that file.
ROW_ID_COLUMNS = ("file_id", "row_no")

# Small row groups let a task skip the bitmaps of the other files in its shard.
_BITMAP_OPTIONS = {"parquet.block.size": 1 << 20}


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add the `ROW_ID_COLUMNS` to a DataFrame that comes directly from a single Parquet scan."""
    row_id_cols = named_columns(
        file_id="xxhash64(_metadata.file_path)", row_no="_metadata.row_index"
    )
    return df.select("*", *row_id_cols)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], unwanted: Lookup | None = None
) -> DataFrame:
    """Keep one row per key and drop the `ROW_ID_COLUMNS`.

    Rows that share a key must be exact duplicates. Rows with row IDs are never shuffled. Without
    row IDs, only rows with duplicate keys are shuffled, plus a few Bloom filter false positives
    when there are very many such keys. Rows that match `unwanted` on a subset of the keys are
    removed entirely in the same pass.
    """
    has_row_ids = set(ROW_ID_COLUMNS) <= set(df.columns)
    if unwanted and (unwanted.fits_in_memory or not has_row_ids):
        df = unwanted.attach(df, "left_anti")[df.columns]
        unwanted = None
    data_df = df.drop(*ROW_ID_COLUMNS)
    row_hash = f"xxhash64({', '.join(ROW_ID_COLUMNS)})" if has_row_ids else "0L"
    key_counts = df.groupBy(*keys).agg(
        *named_columns(n_rows="count(*)", _first=f"min({row_hash})")
    )
    duplicate_keys = Lookup.of(key_counts.where("n_rows > 1").drop("n_rows"), *keys)
    if not duplicate_keys.n_bytes and not unwanted:
        return data_df
    if not has_row_ids:
        candidate_duplicates, unique_rows = duplicate_keys.split(data_df)
        return unique_rows.union(candidate_duplicates.distinct())
    if duplicate_keys.fits_in_memory and not unwanted:
        keep_condition = f"_first IS NULL OR _first = {row_hash}"
        return duplicate_keys.attach(df, "left").where(keep_condition)[data_df.columns]
    keys_df = df.select(*keys, *ROW_ID_COLUMNS)
    ids_to_drop = (
        duplicate_keys.attach(keys_df)
        .where(f"_first != {row_hash}")
        .select(*ROW_ID_COLUMNS)
    )
    if unwanted:
        ids_to_drop = ids_to_drop.union(
            unwanted.attach(keys_df, "left_semi").select(*ROW_ID_COLUMNS)
        )
    return _filter_by_bitmap(df, ids_to_drop)


def anti_join_without_shuffle(df: DataFrame, unwanted: Lookup) -> DataFrame:
    """Anti join `df` without shuffling it. Requires the `ROW_ID_COLUMNS` and drops them."""
    if unwanted.fits_in_memory:
        return unwanted.attach(df, "left_anti")[df.drop(*ROW_ID_COLUMNS).columns]
    return _filter_by_bitmap(
        df, unwanted.attach(df.select(*unwanted.keys, *ROW_ID_COLUMNS), "left_semi")
    )


def _filter_by_bitmap(df: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop rows whose IDs are in `unwanted`. The bitmaps remain in the shared scratch folder."""
    spark = df.sparkSession
    folder = qualify_path(spark, scratch_folder(spark, "row-bitmaps"))
    n_shards = task_slots(spark)
    words = unwanted.groupBy(
        "file_id", *named_columns(word_no="shiftright(row_no, 6)")
    ).agg(
        *named_columns(
            bits="bit_or(shiftleft(1L, int(row_no & 63)))",
            shard=f"pmod(file_id, {n_shards})",
        )
    )
    sorted_words = words.repartition("shard").sortWithinPartitions(
        "shard", "file_id", "word_no"
    )
    sorted_words.write.options(**_BITMAP_OPTIONS).partitionBy("shard").parquet(folder)

    def apply_bitmaps(batches: Batches) -> Iterator[Columns]:
        get_bitmap = lru_cache(maxsize=2)(partial(_read_bitmap, folder, n_shards))
        for file_id, batch in split_by_column(batches, "file_id"):
            row_no = batch["row_no"].to_numpy()
            drop_mask = (
                get_bitmap(file_id).take(row_no >> 6, mode="clip") >> (row_no & 63) & 1
            )
            yield batch.drop_columns(list(ROW_ID_COLUMNS)).filter(
                drop_mask == 0
            ).columns

    return map_batches(df, apply_bitmaps, df.drop(*ROW_ID_COLUMNS).schema.toDDL())


def _read_bitmap(folder: str, n_shards: int, file_id: int) -> np.ndarray:
    """Read a file's deletion bitmap up to its last non-zero word, plus one trailing zero word."""
    storage, root = open_storage(folder)
    paths = f"{root}/{COMPLETE_MARKER}", f"{root}/shard={file_id % n_shards}"
    marker, shard = storage.get_file_info(paths)
    if marker.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"This task cannot see the bitmaps in {folder}")
    if shard.type == fs.FileType.NotFound:
        return np.zeros(1, np.int64)
    words = pq.read_table(
        shard.path, filesystem=storage, filters=[("file_id", "=", file_id)]
    )
    word_indices = words["word_no"].to_numpy()
    bitmap = np.zeros(word_indices.max(initial=-1) + 2, np.int64)
    bitmap[word_indices] = words["bits"].to_numpy()
    return bitmap
