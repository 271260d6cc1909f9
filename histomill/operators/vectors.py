"""Tile vectors: validation, counting and audits.

This is the largest table in a study. Vectors are shuffled only when their values are needed
downstream, and at most once.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from histomill.functions.sql import decode, literals, named_columns
from histomill.models.extractors import Extractor

BAG_KEY = ("extractor", "slide")
VECTOR_KEY = (*BAG_KEY, "grid_x", "grid_y")
VECTOR_COLUMNS = (*VECTOR_KEY, "features")

NORM = (
    "sqrt(aggregate(features, 0D, (squares, value) -> squares + double(value) * value))"
)

# A block is a square of at most 2^4 by 2^4 neighbouring tiles.
_BLOCK_BITS = 4

# NaN sorts above infinity, and array_contains returns null rather than false if an element is null.
_IS_FINITE = (
    "array_max(features) < float('inf') AND NOT array_contains(features, float('-inf'))"
)


def filter_by_extractors(
    vectors: DataFrame, extractors: Iterable[Extractor]
) -> DataFrame:
    """Return the rows for the given extractors."""
    names = literals(extractor.name for extractor in extractors)
    return vectors.where(f"extractor IN ({names})" if names else "false")


def good_vectors(vectors: DataFrame, extractors: Iterable[Extractor]) -> DataFrame:
    """Return the given extractors' vectors that have the expected dimension and only finite values."""
    extractors = list(extractors)
    expected_dim = decode("extractor", {e.name: e.num_features for e in extractors})
    is_valid = f"array_size(features) = {expected_dim} AND {_IS_FINITE}"
    return (
        filter_by_extractors(vectors, extractors)
        .where(is_valid)
        .select(*VECTOR_COLUMNS)
    )


def with_defect(vectors: DataFrame, extractors: Iterable[Extractor]) -> DataFrame:
    """Add a ``defect`` column with the reason `good_vectors` rejects a row, or null if it is valid."""
    expected_dim = decode("extractor", {e.name: e.num_features for e in extractors})
    defect_sql = f"""
        CASE
            WHEN {expected_dim} IS NULL THEN 'unknown_extractor'
            WHEN features IS NULL THEN 'missing'
            WHEN array_size(features) != {expected_dim} THEN 'wrong_width'
            WHEN ({_IS_FINITE}) IS NOT TRUE THEN 'not_finite'
        END
    """
    return vectors.select(*VECTOR_COLUMNS, *named_columns(defect=defect_sql))


def group_vectors_into_blocks(
    vectors: DataFrame, keys: Sequence[str] = BAG_KEY
) -> DataFrame:
    """Group each bag's vectors into one row per block, with an array of distinct ``tiles``.

    This deduplicates map-side before the shuffle, spreads large slides across tasks to avoid skew,
    and lets downstream per-slide aggregations process a few hundred tiles per row instead of one.
    """
    blocks = vectors.groupBy(*keys, *_grid_block_columns(_BLOCK_BITS))
    return blocks.agg(
        *named_columns(tiles="collect_set(struct(grid_x, grid_y, features))")
    ).select(*keys, "tiles")


def deduplicate_vectors(vectors: DataFrame, keys: Sequence[str] = BAG_KEY) -> DataFrame:
    """Deduplicate vectors, co-locating neighbouring tiles."""
    return group_vectors_into_blocks(vectors, keys).selectExpr(*keys, "inline(tiles)")


def count_tiles(
    vectors: DataFrame, keys: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the distinct grid positions that satisfy each named condition, per key.

    Positions in an 8 by 8 block are encoded as a 64-bit bitmap, so the exact distinct count
    shuffles one narrow row for up to 64 tiles.
    """
    position_bit = "shiftleft(1L, (grid_x & 7) * 8 + (grid_y & 7))"
    bitmaps = {
        name: f"bit_or(if({condition}, {position_bit}, 0L))"
        for name, condition in conditions.items()
    }
    return (
        vectors.groupBy(*keys, *_grid_block_columns(3))
        .agg(*named_columns(**bitmaps))
        .groupBy(*keys)
        .agg(*named_columns(**{name: f"sum(bit_count({name}))" for name in conditions}))
    )


def audit_bags(
    vectors: DataFrame,
    bag_files: DataFrame,
    slides: DataFrame,
    extractors: Iterable[Extractor],
) -> DataFrame:
    """Reconcile vectors, bag files and known `slides`; a bag is ``sound`` if all three agree."""
    counts = count_tiles(
        with_defect(vectors, extractors),
        BAG_KEY,
        n_good="defect IS NULL",
        n_bad="defect IS NOT NULL",
    )
    known_slides = (
        slides.select("slide").distinct().selectExpr("slide", "true AS is_known")
    )
    return (
        counts.join(bag_files, list(BAG_KEY), "full")
        .join(known_slides, "slide", "left")
        .select(
            *BAG_KEY,
            "size_bytes",
            *named_columns(
                n_good="coalesce(n_good, 0)",
                n_bad="coalesce(n_bad, 0)",
                in_inventory="is_known IS TRUE",
                sound="(size_bytes > 0 AND n_good > 0 AND n_bad = 0 AND is_known) IS TRUE",
            ),
        )
    )


def _grid_block_columns(bits: int) -> list[Column]:
    return named_columns(
        square_x=f"shiftright(grid_x, {bits})", square_y=f"shiftright(grid_y, {bits})"
    )
