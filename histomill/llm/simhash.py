"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance, rounded
up, of both. Each fingerprint therefore emits these variants, which are shuffled by value. Only the
low bits of a variant determine its bucket. A fingerprint's variants in the same bucket are shuffled
as a single row and expanded afterwards, which makes the shuffle tens of times smaller than one row
per variant.

A larger corpus needs more bucket bits, and each way of flipping them adds a row. However, of any
three differing bits, two lie in the same half of the fingerprint. Pairs of bits are therefore
flipped only in the upper half, where they add no rows, and each fingerprint is emitted again with
its halves swapped. The same applies to the farthest variants of any odd radius.
"""

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from histomill.functions.arrow import Columns
from histomill.functions.sql import literals, named_columns
from histomill.llm.components import connected_components, find_local_roots
from histomill.llm.frames import (
    pack_rows,
    row_key,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.words import (
    Words,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)
from histomill.operators.joins import Lookup
from histomill.workspace import materialise, materialise_with_metrics, task_slots

BITS = 64
HASH_SEED = 42
MAX_RADIUS = 8

# Maximum number of variants a task sorts at once. Larger buckets are split on additional bits.
BUCKET_VARIANTS = 1 << 21
MIN_SPLIT_BITS = 8
_MAX_DEPTH = BITS - 2

_HALF_BITS = BITS // 2
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1

# Each fingerprint expands to tens of shuffle rows.
FINGERPRINTS_PER_TASK = 100_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most `max_distance` bits.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; a shorter
    text forms a single shingle. A fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates, so ties give 0. The search has no false negatives.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (the 64 bits as a long),
    ``component_id`` (the smallest id in the group) and ``kept`` (whether the row has that id).

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Texts are never
    truncated. Rows with a null id match nothing, have no component and are kept. Duplicate rows get
    identical results, and empty input produces empty output. Other columns are ignored.
    """
    groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return groups.selectExpr("key.id AS doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all columns unchanged.

    Kept rows are also deduplicated by id and text.
    """
    groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_keys = (
        groups.groupBy("key", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_lookup = Lookup.of(
        duplicate_keys.drop("count"), "key", n_repeated="count_if(kept)"
    )
    rows = pack_rows(docs, row_key(id_column, text_column))
    deduplicated = duplicate_lookup.attach(rows, "left_anti", keys_from=groups)
    if duplicate_lookup.measures["n_repeated"]:
        exact_duplicates = (
            duplicate_lookup.attach(rows, keys_from=groups).where("kept").drop("kept")
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def link_similar_fingerprints(
    nodes: DataFrame, n_nodes: int, max_distance: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect similar fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    `nodes` has `n_nodes` rows, each with a numeric ``node`` id and a distinct ``fingerprint``.
    """
    max_flips, max_upper_flips = _get_flip_limits(max_distance)
    flip_masks = np.union1d(
        _generate_flip_masks(range(BITS), max_flips),
        _generate_flip_masks(range(_HALF_BITS, BITS), max_upper_flips),
    )
    n_tasks = max(task_slots(nodes.sparkSession), n_nodes // FINGERPRINTS_PER_TASK)
    swapped_sql = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    sides_sql = (
        f"stack(2, 1, fingerprint, -1, {swapped_sql})"
        if max_flips < max_upper_flips
        else "stack(1, 1, fingerprint)"
    )
    # Each row represents all variants of its fingerprint whose lowest `depth` bits equal ``bucket``.
    pending = nodes.repartition(n_tasks, "node").selectExpr(
        "node", f"{sides_sql} AS (side, fingerprint)", "0L AS bucket"
    )
    depth, max_load, bucketed_dfs = 0, max(n_nodes, 1) * len(flip_masks), []
    while max_load:
        n_split_bits = max(
            math.ceil(math.log2(2 * max_load / BUCKET_VARIANTS)), MIN_SPLIT_BITS
        )
        bits = range(depth, min(depth + n_split_bits, _MAX_DEPTH))
        pending, depth = _split(pending, bits, flip_masks, max_distance), bits.stop
        variant_counts = literals(
            len(_filter_flip_masks(flip_masks, range(depth, BITS), n))
            for n in range(max_upper_flips + 1)
        )
        load_sql = (
            f"sum(array({variant_counts})[{_remaining_flips_sql(depth, max_distance)}])"
        )
        bucket_loads = pending.groupBy("side", "bucket").agg(
            *named_columns(load=load_sql)
        )
        is_oversized = f"load > {BUCKET_VARIANTS} AND {depth < _MAX_DEPTH}"
        oversized = Lookup.of(
            bucket_loads.where(is_oversized), "side", "bucket", heaviest="max(load)"
        )
        max_load = oversized.measures["heaviest"]
        within_limit = oversized.attach(pending, "left_anti") if max_load else pending
        # A leading 1 encodes the depth and the sign encodes the side, so bucket keys never collide.
        key_sql = f"side * (bucket | {1 << depth}L) AS bucket"
        bucketed_dfs.append(within_limit.selectExpr("node", "fingerprint", key_sql))
        if max_load:
            pending = oversized.attach(pending, "left_semi")

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _find_colliding_pairs(bucket, flip_masks, max_distance)

    buckets = reduce(DataFrame.union, bucketed_dfs).groupBy("bucket")
    return buckets.applyInArrow(find_bucket_edges, "node long, other long")


def _get_flip_limits(max_distance: int) -> tuple[int, int]:
    """Return a variant's flip limits: for flips anywhere, and for flips only in the upper half."""
    return max_distance // 2, math.ceil(max_distance / 2)


def _split(
    rows: DataFrame, bits: range, flip_masks: np.ndarray, max_distance: int
) -> DataFrame:
    """Extend each row's ``bucket`` by `bits`, emitting one row per mask within its flip budget."""
    _, max_upper_flips = _get_flip_limits(max_distance)
    masks_sql = ", ".join(
        _long_array_sql(_filter_flip_masks(flip_masks, bits, n))
        for n in range(max_upper_flips + 1)
    )
    flip_sql = f"explode(array({masks_sql})[{_remaining_flips_sql(bits.start, max_distance)}]) AS flip"
    bits_sql = f"fingerprint & {(1 << bits.stop) - (1 << bits.start)}L"
    bucket_sql = f"bucket | (({bits_sql}) ^ flip) AS bucket"
    return rows.selectExpr("*", flip_sql).selectExpr(
        "node", "side", "fingerprint", bucket_sql
    )


def _remaining_flips_sql(depth: int, max_distance: int) -> str:
    max_flips, max_upper_flips = _get_flip_limits(max_distance)
    flipped = f"((fingerprint & {(1 << depth) - 1}L) ^ bucket)"
    return f"if(({flipped} & {_LOWER_HALF_MASK}L) = 0, {max_upper_flips}, {max_flips}) - bit_count({flipped})"


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Assign documents to components, deduplicating fingerprints so each is searched only once."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_RADIUS:
        raise ValueError(
            f"Shingles need a word, and the distance must be 0 to {MAX_RADIUS} bits"
        )
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitise_text(text_column).alias("text"),
    )
    kernel = partial(_compute_fingerprints, shingle_words)
    rows = materialise(
        with_computed_columns(texts, texts.text, kernel, "fingerprint long").drop(
            "text"
        )
    )
    nodes, metrics = materialise_with_metrics(
        rows.where("key.id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(*named_columns(node="min(key.id)", is_shared="min(key.id) < max(key.id)")),
        n_nodes="count(*)",
    )
    components = connected_components(
        link_similar_fingerprints(nodes, metrics["n_nodes"], max_distance)
    )
    duplicate_components = (
        components.attach(nodes, "left")
        .where("is_shared OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, node) AS component")
    )
    return (
        Lookup.of(duplicate_components, "fingerprint")
        .attach(rows, "left")
        .selectExpr(
            "key",
            "fingerprint",
            "if(key.id IS NULL, NULL, coalesce(component, key.id)) AS component_id",
            "coalesce(component = key.id, true) AS kept",
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words(pc.ascii_lower(texts))
    # Join all words into one buffer so that every shingle is a slice of it.
    all_words = pa.ListArray.from_arrays([0, len(words.strings)], words.strings)
    buffer = pc.binary_join(all_words, " ")[0].as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_ids = get_segment_ids(n_shingles)
    shingle_starts = words.offsets[text_ids] + get_segment_positions(n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[text_ids + 1]
    )
    spans = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(text_ids),
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    ]


def _find_colliding_pairs(
    bucket: pa.Table, flip_masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Expand a bucket's variants, pair fingerprints that share one, and verify their distance.

    Each fingerprint is paired only with the one nearest to the shared variant, avoiding an
    all-pairs comparison. This preserves connectivity: of two close fingerprints, one is within half
    the radius, rounded down, of a shared variant, so the fingerprint nearest to that variant is
    close to both.
    """
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    bucket_key = abs(bucket["bucket"][0].as_py())
    bucket_mask = np.uint64((1 << bucket_key.bit_length() - 1) - 1)
    base_variants = (fingerprints & ~bucket_mask) | (bucket_key & bucket_mask)
    upper_masks = flip_masks[(flip_masks & bucket_mask) == 0]
    max_flips, max_upper_flips = _get_flip_limits(max_distance)
    flipped = base_variants ^ fingerprints
    remaining_flips = np.where(
        flipped & _LOWER_HALF_MASK, max_flips, max_upper_flips
    ) - np.bitwise_count(flipped)
    variants, source_rows = [], []
    for n_flips in np.unique(remaining_flips):
        rows = np.flatnonzero(remaining_flips == n_flips).astype(np.int32)
        masks = upper_masks[np.bitwise_count(upper_masks) <= n_flips]
        variants.append((base_variants[rows, None] ^ masks).ravel())
        source_rows.append(rows.repeat(len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)

    order = variants.argsort()
    equals_next = np.diff(variants[order]) == 0
    colliding = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[colliding]
    source_rows = source_rows[colliding]
    nearest_first = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[source_rows]), variants)
    )
    variants = variants[nearest_first]
    source_rows = source_rows[nearest_first]
    nearest_rows = source_rows[variants.searchsorted(variants)]

    left, right = np.divmod(
        np.unique(nearest_rows.astype(np.int64) * len(base_variants) + source_rows),
        len(base_variants),
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    roots = find_local_roots(len(base_variants), left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(base_variants))
    nodes = bucket["node"].to_numpy()
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})


def _generate_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Generate all masks with at most `max_flips` of the given bits set."""
    combinations = (
        c
        for n_bits in range(max_flips + 1)
        for c in itertools.combinations(bits, n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in combination) for combination in combinations],
        np.uint64,
    )


def _filter_flip_masks(masks: np.ndarray, bits: range, max_flips: int) -> np.ndarray:
    """Return the masks with at most `max_flips` bits set, all of them within `bits`."""
    other_bits = ~np.uint64((1 << bits.stop) - (1 << bits.start))
    return masks[((masks & other_bits) == 0) & (np.bitwise_count(masks) <= max_flips)]


def _long_array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}L' for value in values.tolist())})"
