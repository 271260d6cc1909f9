"""Paginated object store listing that parallelises a single folder across tasks.

Object stores list the keys under a prefix in sorted order from any start key, but do not expose the
key distribution. Each task therefore starts listing its key range and, if the range is large,
splits the remainder on the prefixes it has seen so that other tasks can list the subranges.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from importlib import import_module
from itertools import islice, pairwise, takewhile
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from histomill.functions.arrow import (
    Batches,
    Columns,
    rows_to_column_batches,
    map_batches,
)
from histomill.workspace import (
    materialise_with_metrics,
    create_small_dataframe,
    task_slots,
)

# Takes a bucket, a prefix and an exclusive start key, and yields (key, size) pairs in key order.
# Implementations must fetch pages lazily.
KeyLister = Callable[[str, str, str], Iterator[tuple[str, int]]]

# Number of keys a task lists from a range (about 50 requests) before splitting the remainder.
KEYS_PER_RANGE = 50_000

_RECENT_KEYS_LIMIT = 1000
_LAST_CHARACTER = chr(0x10FFFF)

# A range runs from ``after`` (exclusive) to ``until`` (inclusive, or unbounded if null).
_RANGES_SCHEMA = "location string, tag string, after string, until string"


def installed_listers() -> dict[str, KeyLister]:
    """Return the listers whose client libraries are installed, keyed by URI scheme."""
    listers = {}
    with suppress(ImportError):
        import_module("boto3")
        listers |= {"s3": s3_keys, "s3a": s3_keys}
    with suppress(ImportError):
        import_module("google.cloud.storage")
        listers["gs"] = cloud_storage_keys
    return listers


def s3_keys(bucket: str, prefix: str, after: str) -> Iterator[tuple[str, int]]:
    """List S3 keys using the executor's credentials. Implements `KeyLister`."""
    paginator = _get_client("boto3", "client", "s3").get_paginator("list_objects_v2")
    for page in paginator.paginate(Bucket=bucket, Prefix=prefix, StartAfter=after):
        yield from ((entry["Key"], entry["Size"]) for entry in page.get("Contents", ()))


def cloud_storage_keys(
    bucket: str, prefix: str, after: str
) -> Iterator[tuple[str, int]]:
    """List Google Cloud Storage keys using the executor's credentials. Implements `KeyLister`."""
    client = _get_client("google.cloud.storage", "Client")
    blobs = client.list_blobs(bucket, prefix=prefix, start_offset=after)
    return ((blob.name, blob.size) for blob in blobs if blob.name != after)


def list_objects(
    spark: SparkSession,
    folders: Mapping[str, str],
    suffix: str,
    listers: Mapping[str, KeyLister],
) -> DataFrame:
    """List the ``location``, ``tag`` and ``size`` of objects with `suffix` under tagged folders.

    Every key belongs to exactly one range regardless of the split points, which only affect load
    balancing. Each task holds about one page of keys, and no keys are collected to the driver.
    """

    def list_partition(batches: Batches) -> Iterator[Columns]:
        ranges = (row for batch in batches for row in batch.to_pylist())
        return rows_to_column_batches(
            result for row in ranges for result in _list_range(listers, suffix, **row)
        )

    roots = [
        (folder.rstrip("/") + "/", tag, "", None) for tag, folder in folders.items()
    ]
    ranges, object_dfs, n_ranges = (
        create_small_dataframe(spark, roots, _RANGES_SCHEMA),
        [],
        len(roots),
    )
    while n_ranges:
        partitioned_ranges = ranges.repartition(task_slots(spark), "location", "after")
        listing_df = map_batches(
            partitioned_ranges, list_partition, f"{_RANGES_SCHEMA}, size long"
        )
        listing_df, counts = materialise_with_metrics(
            listing_df, n_ranges="count(after)"
        )
        object_dfs.append(
            listing_df.where("after IS NULL").select("location", "tag", "size")
        )
        ranges, n_ranges = (
            listing_df.where("after IS NOT NULL").drop("size"),
            counts["n_ranges"],
        )
    return reduce(lambda acc, df: acc.union(df), object_dfs)


def _list_range(
    listers: Mapping[str, KeyLister],
    suffix: str,
    location: str,
    tag: str,
    after: str,
    until: str | None,
) -> Iterator[tuple]:
    """Yield rows for the first objects in a range, then for subranges covering the remainder."""
    scheme, _, bucket, prefix = location.split("/", 3)
    keys_after = partial(
        _keys_up_to, partial(listers[scheme.rstrip(":")], bucket, prefix), until
    )
    keys, first_key, recent_keys = (
        keys_after(after),
        None,
        deque(maxlen=_RECENT_KEYS_LIMIT),
    )
    for key, size in islice(keys, KEYS_PER_RANGE):
        first_key = first_key or key
        recent_keys.append(key)
        if key.endswith(suffix):
            yield f"{scheme}//{bucket}/{key}", tag, None, None, size
    if next(keys, None):
        split_points = {
            point
            for point in _cuts(first_key, recent_keys, keys_after)
            if until is None or point < until
        }
        bounds = [
            recent_keys[-1],
            *sorted(point for point in split_points if point > recent_keys[-1]),
            until,
        ]
        yield from ((location, tag, low, high, None) for low, high in pairwise(bounds))


def _keys_up_to(
    keys_after: Callable, until: str | None, after: str
) -> Iterator[tuple[str, int]]:
    return takewhile(
        lambda entry: until is None or entry[0] <= until, keys_after(after)
    )


def _cuts(
    first_key: str, recent_keys: Sequence[str], keys_after: Callable
) -> Iterator[str]:
    """Yield candidate split points: likely prefixes of the keys that follow `recent_keys`.

    Each request skips all keys with the current prefix to find the next shorter prefix that has
    more keys. Split points are estimated by extending it with characters seen in recent keys.
    """
    depth = len(commonprefix([first_key, recent_keys[-1]]))
    alphabet, prefix = (
        set("".join(key[depth:] for key in recent_keys)),
        recent_keys[-1][: depth + 1],
    )
    while prefix and (next_entry := next(keys_after(prefix + _LAST_CHARACTER), None)):
        prefix = commonprefix([next_entry[0], prefix[:-1]])
        min_char = next_entry[0][len(prefix)]
        yield from (prefix + char for char in {min_char, *alphabet} if char >= min_char)


class _ClientCache(dict):
    """Clients keyed by module name. Pickles as an empty cache because clients hold connections."""

    def __reduce__(self) -> tuple:
        return type(self), ()


_client_cache = _ClientCache()


def _get_client(module: str, factory: str, *args: str) -> object:
    if module not in _client_cache:
        _client_cache[module] = getattr(import_module(module), factory)(*args)
    return _client_cache[module]
