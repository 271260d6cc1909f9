"""Near-duplicate detection by cosine similarity, using an inverted multi-index.

Each vector is assigned to its nearest cell, where it is flagged as ``resident``, and also probes
the nearby cells that have a higher cell id. Each cell compares its resident vectors with each other
and with the probing vectors, so a pair is verified at most once and edges can be counted locally.
Tasks emit an edge count and a representative node per vector, never the pairs themselves.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns, from_matrix, to_matrix
from histomill.functions.sql import named_columns
from histomill.llm.block_search import search_in_blocks
from histomill.llm.components import connected_components, find_local_roots
from histomill.llm.crowded_cells import plan_comparisons
from histomill.llm.frames import bounded_sample, column, with_computed_columns
from histomill.llm.multi_index import MultiIndex, to_normalised_matrix, normalise_rows
from histomill.operators.joins import Lookup
from histomill.workspace import materialise

log = logging.getLogger(__name__)

VECTORS_PER_CELL = 64
SAMPLE_ROWS_PER_CODE = 8

# Recall is measured on one vector in `ROWS_PER_QUERY`, plus about `RECALL_QUERIES` sampled vectors.
ROWS_PER_QUERY = 50
RECALL_QUERIES = 2048
_MAX_COSINES_PER_BATCH = 1 << 21

# Skewed cells are split into blocks that are compared pairwise. The block size is half the
# expected size of the largest cell in a balanced index, capped at this many rows.
MAX_BLOCK_ROWS = 1024

_MATCHES_SCHEMA = "row long, node long, n_links long, other long"


@dataclass(frozen=True)
class NearDuplicateResult:
    """The output rows, the maximum number of cells probed per vector, and the recall measured
    against brute force (None if no query has a match)."""

    rows: DataFrame
    n_probes: int
    recall: float | None


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    target_recall: float = 0.97,
    max_sample: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    exact: bool = False,
) -> NearDuplicateResult:
    """Match same-label vectors whose double-precision cosine similarity is at least `min_cosine`.

    The codebooks are fitted on at most `max_sample` distinct vectors, and every vector is indexed.
    The initial probe count is chosen to reach `target_recall` for pairs at the threshold. Ground
    truth is computed in one job, by brute force within each label, for every vector whose id is
    divisible by `ROWS_PER_QUERY` plus a seeded sample of the others. While recall is below target,
    either overall or for queries with few neighbours, the search is retried with twice as many
    probes. An `exact` search instead probes every cell that could contain a match, which
    guarantees full recall but can scan most of the index in high dimensions.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows matched directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether it has that id).

    A row has no matches if its label or id is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Rows with a null id have no component and are kept. Vectors
    of different dimensions never match, and the threshold is inclusive. Duplicate rows match each
    other and get identical results. Empty input produces empty output, and other columns are
    ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    input_columns = (
        column(id_column).cast("long"),
        column(vector_column),
        column(label_column),
    )
    hashed_df = _add_digests(
        vectors.select(*input_columns).toDF("vec_id", "vector", "label")
    )
    is_query = f"bool_or(vec_id % {ROWS_PER_QUERY} = 0)"
    distinct_df = materialise(
        hashed_df.where("digest IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(*named_columns(node="min(vec_id)", weight="count(*)", is_query=is_query))
        .select(
            "*",
            *named_columns(scope="digest.scope", row="monotonically_increasing_id()"),
        )
    )
    sample = bounded_sample(
        distinct_df["scope", "node", "vector"], max_sample, seed
    ).toArrow()
    sample = sample.sort_by("place")
    rng = np.random.default_rng(seed)
    index, n_probes = _fit_index(distinct_df, sample, min_cosine, target_recall, rng)
    n_probes = index.n_cells if exact else n_probes
    ground_truth = _brute_force_counts(distinct_df, min_cosine, seed)
    while True:
        matches_df = materialise(
            _search_index(distinct_df, index, n_probes, min_cosine)
        )
        recall = _estimate_recall(matches_df, ground_truth)
        log.info(
            "Visiting %d of %d cells gives a recall of %s",
            n_probes,
            index.n_cells,
            recall,
        )
        if recall is None or recall >= target_recall or n_probes == index.n_cells:
            return NearDuplicateResult(
                _assign_components(hashed_df, distinct_df, matches_df), n_probes, recall
            )
        n_probes = min(2 * n_probes, index.n_cells)


def _add_digests(rows: DataFrame) -> DataFrame:
    """Add a ``digest`` that is equal for exact duplicates and null for invalid rows. Its ``scope``
    field hashes the label and dimension; vectors are only compared within the same scope.
    """
    if dict(rows.dtypes)["vector"] != "array<float>":
        rows = rows.withColumn("vector", rows.vector.cast("array<double>"))
    # Spark sorts NaN above infinity.
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    is_valid = f"""vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)
        AND {max_abs} > 0 AND {max_abs} < double('inf')"""
    digest = """struct(
        xxhash64(label, size(vector)) AS scope, xxhash64(vector) AS a, xxhash64(0, vector) AS b)"""
    return rows.select(
        "vec_id", "vector", *named_columns(digest=f"if({is_valid}, {digest}, NULL)")
    )


def _fit_index(
    distinct_df: DataFrame,
    sample: pa.Table,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> tuple[MultiIndex, int]:
    """Fit an index sized so that the largest scope has about `VECTORS_PER_CELL` vectors per cell,
    and return it with the number of cells to probe."""
    points = np.ones((1, 2))
    if sample.num_rows:
        vectors = sample["vector"].combine_chunks()
        points = to_normalised_matrix(
            vectors, pc.mode(vectors.value_lengths())[0]["mode"].as_py()
        )
    max_scope_size = (
        distinct_df.groupBy("scope").count().selectExpr("max(count)").first()[0] or 1
    )
    n_codes = min(
        math.sqrt(max_scope_size / VECTORS_PER_CELL), len(points) / SAMPLE_ROWS_PER_CODE
    )
    index = MultiIndex.fit(points, max(math.ceil(n_codes), 2), min_cosine, rng)
    return index, index.probes_for(recall, points, min_cosine, rng)


def _search_index(
    distinct_df: DataFrame, index: MultiIndex, n_probes: int, min_cosine: float
) -> DataFrame:
    """Return `_MATCHES_SCHEMA` rows, each with a vector's partial edge count and a connected node.

    An exhaustive search skips cells that cannot contain a match for the vector.
    """
    n_dims = sum(codebook.shape[1] for codebook in index.codebooks)

    def assign_cells(vectors: pa.ListArray) -> Columns:
        unit_vectors = to_normalised_matrix(vectors, n_dims)
        if n_probes == index.n_cells:
            return [list(index.reachable_cells(unit_vectors, min_cosine))]
        return [from_matrix(index.nearest_cells(unit_vectors, n_probes))]

    def verify_candidates(entries: pa.Table) -> pa.Table:
        return _compare_blocks(entries, min_cosine)

    indexed_df = materialise(
        with_computed_columns(
            distinct_df, distinct_df.vector, assign_cells, "cells array<long>"
        )
    )
    entries_df = (
        indexed_df.selectExpr("*", "explode(cells) AS cell")
        .where("cell >= cells[0]")
        .selectExpr("*", "cell = cells[0] AS resident")
        .drop("cells", "digest", "is_query")
    )
    block_rows = min(VECTORS_PER_CELL * n_probes // 2, MAX_BLOCK_ROWS)
    blocks_df, guaranteed_matches = plan_comparisons(entries_df, min_cosine, block_rows)
    block_pairs = blocks_df.groupBy("scope", "cell", "layer", "low", "high")
    verified_df = block_pairs.applyInArrow(verify_candidates, _MATCHES_SCHEMA)
    return reduce(lambda acc, df: acc.unionByName(df), guaranteed_matches, verified_df)


def _compare_blocks(entries: pa.Table, min_cosine: float) -> pa.Table:
    """Compare resident vectors with their own block or, given two blocks, with the other block."""
    row_ids, node_ids, weights, block_ids, is_resident = (
        entries[name].to_numpy()
        for name in ("row", "node", "weight", "block", "resident")
    )
    unit_vectors = normalise_rows(to_matrix(entries["vector"].combine_chunks()))
    resident_idx = np.flatnonzero(is_resident)
    is_match = unit_vectors[resident_idx] @ unit_vectors.T >= min_cosine
    is_match &= ~is_resident | (row_ids[resident_idx, None] < row_ids)
    if entries["low"][0] != entries["high"][0]:
        is_match &= block_ids[resident_idx, None] != block_ids
    left, right = np.nonzero(is_match)
    left = resident_idx[left]
    n_links = np.zeros(len(row_ids), np.int64)
    np.add.at(n_links, left, weights[right])
    np.add.at(n_links, right, weights[left])
    root_ids = node_ids[find_local_roots(len(row_ids), left, right)]
    matches = pa.table(
        {"row": row_ids, "node": node_ids, "n_links": n_links, "other": root_ids}
    )
    return matches.filter(n_links > 0)


def _brute_force_counts(distinct_df: DataFrame, min_cosine: float, seed: int) -> Lookup:
    """Count the distinct vectors (``n_near``) and rows (``n_true``) matching each query ``node``.

    Queries with no match are omitted. Sampled queries compensate when few ids are divisible by
    `ROWS_PER_QUERY`.
    """
    n_rows, n_id_queries = distinct_df.selectExpr(
        "count(*)", "count_if(is_query)"
    ).first()
    fraction = max(RECALL_QUERIES, n_rows / ROWS_PER_QUERY - n_id_queries) / max(
        n_rows, 1
    )
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(1 << 32)) < fraction * (
        1 << 32
    )
    columns = ["scope", "row", "node", "weight", "vector"]
    queries = distinct_df.where(distinct_df.is_query | is_sampled)
    count_edges = partial(_count_edges, min_cosine)
    schema = "node long, n_near long, n_true long"
    block_counts_df = search_in_blocks(
        queries[columns], distinct_df[columns], count_edges, schema
    )
    totals_df = block_counts_df.groupBy("node").agg(
        *named_columns(n_near="sum(n_near)", n_true="sum(n_true)")
    )
    return Lookup.of(totals_df, "node")


def _count_edges(
    min_cosine: float, queries: pa.Table, rows: pa.Table
) -> Iterator[Columns]:
    query_vectors, row_vectors = (
        normalise_rows(to_matrix(t["vector"].combine_chunks())) for t in (queries, rows)
    )
    query_nodes, row_nodes, weights = map(
        np.asarray, (queries["node"], rows["node"], rows["weight"])
    )
    batch_size = max(_MAX_COSINES_PER_BATCH // len(rows), 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_nodes), batch_size)
    ):
        is_match = (query_vectors[batch] @ row_vectors.T >= min_cosine) & (
            query_nodes[batch, None] != row_nodes
        )
        has_match = is_match.any(axis=1)
        yield query_nodes[batch][has_match], is_match[has_match].sum(axis=1), is_match[
            has_match
        ] @ weights


def _estimate_recall(matches_df: DataFrame, ground_truth: Lookup) -> float | None:
    """Estimate the mean per-query recall, or return None if no query has a true match.

    Takes the minimum of the means over queries with at most 1, 2, 4, ... neighbours, the last of
    which covers all queries. This stops easy queries in large clusters from masking missed pairs.
    """
    found_df = (
        ground_truth.attach(matches_df)
        .groupBy("node")
        .agg(*named_columns(n_found="sum(n_links)"))
    )
    aggregates = named_columns(
        shares="sum(least(coalesce(n_found, 0) / n_true, 1))", n_queries="count(*)"
    )
    buckets_df = (
        ground_truth.rows.join(found_df, "node", "left")
        .groupBy(F.ceil(F.log2("n_near")))
        .agg(*aggregates)
    )
    if not (totals := sorted(buckets_df.collect())):
        return None
    _, recall_sums, n_queries = np.cumsum(totals, axis=0).T
    return float((recall_sums / n_queries).min())


def _assign_components(
    hashed_df: DataFrame, distinct_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    edge_counts = Lookup.of(
        matches_df.groupBy("row").agg(*named_columns(n_found="sum(n_links)")), "row"
    )
    duplicates_df = edge_counts.attach(distinct_df.drop("vector"), "left").where(
        "weight > 1 OR n_found > 0"
    )
    duplicates_df = (
        connected_components(matches_df)
        .attach(duplicates_df, "left")
        .selectExpr(
            "digest",
            "coalesce(n_found, 0) + weight - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    joined_df = Lookup.of(duplicates_df, "digest").attach(
        hashed_df.drop("vector"), "left"
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )
