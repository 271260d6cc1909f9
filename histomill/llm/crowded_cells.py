"""Split the cells of a vector index into bounded units of work, regardless of skew.

Skewed cells consist mostly of near-duplicate clusters, which are extracted one at a time. A
cluster's *core* is the entries within at most half the threshold angle of a pivot. By the triangle
inequality they all match each other, a *near* entry matches all of them, and a *far* one matches
none. Only the boundary (*rim*) is compared with the core, so time and shuffle are linear per cluster.
"""

import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns, to_matrix
from histomill.functions.sql import named_columns
from histomill.llm.frames import with_computed_columns
from histomill.llm.multi_index import to_normalised_matrix, normalise_rows
from histomill.operators.joins import Lookup
from histomill.workspace import materialise

# A cell is skewed if its entries do not fit in this many blocks.
BLOCKS_PER_TASK = 3

# The pivot is the entry with the most core neighbours in a sample of this size.
PIVOT_SAMPLE_SIZE = 64
_RADIUS_SLACK = 1.5

# Keep extracting cores while one holds at least this fraction of a cell that remains skewed.
MIN_CORE_FRACTION = 1 / 16

_CELL_KEY = ("scope", "cell")

# Tolerance for rounding error in angles near 0, in radians.
_ANGLE_MARGIN = 1e-6


def plan_comparisons(
    entries: DataFrame, min_cosine: float, block_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the entries to compare, and DataFrames of guaranteed edges that need no comparison.

    Entries have a ``scope``, ``cell``, ``row``, ``node``, ``weight`` and ``vector``, and a pair
    counts if either entry is ``resident``. The output is keyed by cell, ``layer``, ``low`` and
    ``high``; within each group, ``block`` low is to be compared with block high. Together, the
    groups and guaranteed edges cover every potentially matching pair in a cell exactly once.
    """
    columns = entries.columns
    blocks = []
    guaranteed_edges = []
    is_skewed = f"n_left > {BLOCKS_PER_TASK * block_rows}"
    sizes = (
        entries.groupBy(*_CELL_KEY)
        .agg(*named_columns(n_left="count(*)"))
        .where(is_skewed)
    )
    cells = Lookup.of(sizes, *_CELL_KEY, n_crowded="count(*)")
    should_extract = True
    while True:
        layer = len(guaranteed_edges)
        skewed_cells = replace(cells, rows=cells.rows.where(is_skewed))
        single_block = named_columns(layer=str(layer), block="0", low="0", high="0")
        blocks.append(
            skewed_cells.attach(entries, "left_anti").select(*columns, *single_block)
        )
        if not cells.measures["n_crowded"]:
            break
        skewed_df = skewed_cells.attach(entries)
        if not should_extract:
            n_blocks = f"int(ceil(n_left / {block_rows}))"
            block_expr = f"pmod(hash(row), {n_blocks})"
            partners_expr = f"sequence(0, {n_blocks} - 1)"
            blocks.append(
                _assign_block_pairs(
                    skewed_df, columns, layer, block_expr, partners_expr
                )
            )
            break
        zoned_df = materialise(
            _assign_zones(skewed_df.select(*columns), min_cosine, layer)
        )
        cells = Lookup.of(
            _totals(zoned_df, block_rows),
            *_CELL_KEY,
            n_crowded=f"count_if({is_skewed})",
            goes_on=f"any({is_skewed} AND n_core >= {MIN_CORE_FRACTION} * (n_core + n_left))",
        )
        blocks.append(_pair_core_with_boundary(cells.attach(zoned_df), columns, layer))
        guaranteed_edges.append(_get_guaranteed_edges(cells.attach(zoned_df)))
        entries = zoned_df.where("zone != 'core'").select(*columns)
        should_extract = cells.measures["goes_on"]
    return reduce(lambda acc, df: acc.union(df), blocks), guaranteed_edges


def _assign_zones(skewed_df: DataFrame, min_cosine: float, layer: int) -> DataFrame:
    """Add each entry's ``zone``, based on its angle to a pivot chosen for its cell."""
    lower_bound, upper_bound = (
        math.acos(min_cosine) + sign * _ANGLE_MARGIN for sign in (-1, 1)
    )

    def select_pivots(samples: pa.ListArray) -> Columns:
        return zip(
            *(
                _find_densest_pivot(to_matrix(vectors.values), lower_bound / 2)
                for vectors in samples
            )
        )

    def compute_zones(batch: pa.StructArray) -> Columns:
        *vector_arrays, radius = batch.flatten()
        n_dims = pc.max(vector_arrays[0].value_lengths()).as_py()
        radius = radius.to_numpy()
        vectors, pivots = (
            to_normalised_matrix(array, n_dims) for array in vector_arrays
        )
        angle = np.arccos((vectors * pivots).sum(axis=1).clip(-1, 1))
        conditions = [
            angle <= radius,
            angle + radius <= lower_bound,
            angle - radius <= upper_bound,
        ]
        return [np.select(conditions, ["core", "near", "rim"], "far")]

    sample_hash = f"xxhash64({layer}, vector)"
    samples_df = (
        skewed_df.groupBy(
            *_CELL_KEY, *named_columns(lot=f"pmod({sample_hash}, {PIVOT_SAMPLE_SIZE})")
        )
        .agg(*named_columns(vector=f"min_by(vector, {sample_hash})"))
        .groupBy(*_CELL_KEY)
        .agg(*named_columns(draws="sort_array(collect_list(vector))"))
    )
    pivots_df = with_computed_columns(
        samples_df, samples_df.draws, select_pivots, "best int, radius double"
    )
    pivots = Lookup.of(
        pivots_df.select(*_CELL_KEY, "radius", *named_columns(pivot="draws[best]")),
        *_CELL_KEY,
    )
    zone_inputs = F.struct("vector", "pivot", "radius")
    return with_computed_columns(
        pivots.attach(skewed_df), zone_inputs, compute_zones, "zone string"
    ).drop("pivot", "radius")


def _find_densest_pivot(vectors: np.ndarray, max_radius: float) -> tuple[int, float]:
    """Return the index with most neighbours in `max_radius`, and a padded radius covering them."""
    angles = np.arccos(
        (normalise_rows(vectors) @ normalise_rows(vectors).T).clip(-1, 1)
    )
    pivot_idx = int((angles <= max_radius).sum(axis=1).argmax())
    max_angle = angles[pivot_idx].max(where=angles[pivot_idx] <= max_radius, initial=0)
    return pivot_idx, min(_RADIUS_SLACK * max_angle + _ANGLE_MARGIN, max_radius)


def _totals(zoned_df: DataFrame, block_rows: int) -> DataFrame:
    agg_exprs = {
        "n_core": "count_if(zone = 'core')",
        "n_left": "count_if(zone != 'core')",
        "core_node": "min(if(zone = 'core', node, NULL))",
    }
    for zone in ("core", "rim"):
        agg_exprs[f"{zone}_blocks"] = (
            f"int(ceil(count_if(zone = '{zone}') / {block_rows}))"
        )
    for zone in ("core", "near"):
        agg_exprs[f"{zone}_weight"] = f"sum(if(zone = '{zone}', weight, 0))"
        agg_exprs[f"{zone}_residents"] = (
            f"sum(if(zone = '{zone}' AND resident, weight, 0))"
        )
    return zoned_df.groupBy(*_CELL_KEY).agg(*named_columns(**agg_exprs))


def _pair_core_with_boundary(
    zoned_df: DataFrame, columns: list[str], layer: int
) -> DataFrame:
    """Pair each rim block (numbered from 0 up) with each core block (numbered from -1 down)."""
    block_expr = "if(zone = 'rim', pmod(hash(row), rim_blocks), -1 - pmod(hash(row), core_blocks))"
    partners_expr = (
        "if(zone = 'rim', sequence(-core_blocks, -1), sequence(0, rim_blocks - 1))"
    )
    candidates_df = zoned_df.where("zone IN ('core', 'rim') AND rim_blocks > 0")
    return _assign_block_pairs(candidates_df, columns, layer, block_expr, partners_expr)


def _assign_block_pairs(
    df: DataFrame, columns: list[str], layer: int, block_expr: str, partners_expr: str
) -> DataFrame:
    pair_columns = named_columns(
        low="least(block, partner)", high="greatest(block, partner)"
    )
    exploded_df = df.select(
        "*",
        *named_columns(
            layer=str(layer), block=block_expr, partner=f"explode({partners_expr})"
        ),
    )
    return exploded_df.select(*columns, "layer", "block", *pair_columns)


def _get_guaranteed_edges(zoned_df: DataFrame) -> DataFrame:
    n_links = """CASE zone
        WHEN 'near' THEN if(resident, core_weight, core_residents)
        WHEN 'core' THEN
            if(resident, core_weight - weight + near_weight, core_residents + near_residents)
        END"""
    edges = zoned_df.select(
        "row", "node", *named_columns(n_links=n_links, other="core_node")
    )
    return edges.where("n_links > 0")
