import math

import numpy as np
import pytest

from histomill.llm import block_search, embedding_dedup
from histomill.llm.crowded_cells import plan_comparisons
from histomill.llm.embedding_dedup import find_near_duplicates
from histomill.llm.multi_index import MultiIndex, normalise_rows
from histomill.llm.queries import embedding_duplicates
from tests.llm import brute_force, odd_corpus
from tests.support import collect_by_key, collect_rows, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=(len(cosines), vectors.shape[1]))
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_similar_pairs(
    n_pairs: int, low: float, high: float
) -> tuple[list[tuple], np.ndarray]:
    """Return embedding rows and the cosine similarity of each pair ``(n, n + n_pairs)``."""
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(n_pairs, 64)))
    cosines = rng.uniform(low, high, n_pairs)
    vectors = np.vstack([base, 3 * rotate_vectors(base, cosines, rng)])
    return [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], cosines


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(5, 4))
    codebook_b = rng.normal(size=(6, 3))
    vectors = rng.normal(size=(40, 7))
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    expected = np.square(vectors[:, None] - centroids).sum(axis=2).argsort(axis=1)
    assert np.array_equal(
        MultiIndex((codebook_a, codebook_b)).nearest_cells(vectors, 30), expected
    )


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rows, cosines = make_similar_pairs(4000, 0.925, 0.935)
    result = find_near_duplicates(table(spark, SCHEMA, rows))
    actual = collect_by_key(result.rows)
    is_linked = np.array([actual[n + 4000] == (1, n, False) for n in range(4000)])
    assert (
        is_linked[cosines >= 0.93].mean() >= 0.95
        and not is_linked[cosines < 0.93].any()
    )
    assert [actual[n] for n in range(4000)] == [
        (int(is_linked[n]), n, True) for n in range(4000)
    ]
    assert result.recall == pytest.approx(is_linked[cosines >= 0.93].mean(), abs=0.02)
    assert result.n_probes < 72


def test_probe_count_increases_until_target_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 2)
    rows, _ = make_similar_pairs(1000, 0.931, 0.94)
    result = find_near_duplicates(table(spark, SCHEMA, rows), target_recall=0.9)
    assert result.n_probes > 2 and result.recall >= 0.9
    assert result.rows.where("NOT kept").count() == pytest.approx(1000 * result.recall)


def test_large_cluster_does_not_inflate_measured_recall(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 1)
    rows, _ = make_similar_pairs(40, 0.931, 0.94)
    rng = np.random.default_rng(1)
    unrelated = normalise_rows(rng.normal(size=(500, 64)))
    cluster = rotate_vectors(unrelated[:1], np.full(1500, 1 - 1e-9), rng)
    rows += [
        (100 + n, vector, 0)
        for n, vector in enumerate(np.vstack([unrelated, cluster]).tolist())
    ]
    result = find_near_duplicates(table(spark, SCHEMA, rows))
    pair_recall = result.rows.where("vec_id < 80 AND NOT kept").count() / 40
    assert pair_recall >= 0.97 and result.recall == pytest.approx(pair_recall, abs=0.02)


def test_every_fiftieth_id_is_a_recall_query_regardless_of_sample_size(
    spark, monkeypatch
):
    monkeypatch.setattr(MultiIndex, "probes_for", lambda *_: 1)
    monkeypatch.setattr(embedding_dedup, "RECALL_QUERIES", 1)
    monkeypatch.setattr(block_search, "MAX_BLOCK_VALUES", 16 * 72)
    pairs, _ = make_similar_pairs(30, 0.931, 0.94)
    vectors = np.random.default_rng(1).normal(size=(1500, 64))
    vectors[0::50], vectors[1::50] = np.split(np.array([row[1] for row in pairs]), 2)
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = find_near_duplicates(table(spark, SCHEMA, rows), target_recall=1)
    assert result.recall == 1 and result.rows.where("NOT kept").count() == 30


def test_recall_is_null_if_no_query_has_a_link(spark, tmp_path):
    embeddings = table(spark, SCHEMA, [(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1)])
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = embedding_duplicates(spark, tmp_path).select("measured_recall")
    assert (
        result_df.dtypes == [("measured_recall", "double")]
        and collect_rows(result_df) == [(None,)] * 2
    )


def test_oversized_cell_matches_brute_force(spark, monkeypatch, any_size):
    monkeypatch.setattr(embedding_dedup, "MAX_BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    centroid = normalise_rows(rng.normal(size=(1, 12)))
    cosines = np.concatenate(
        [rng.uniform(0.999, 1, 150), rng.uniform(0.85, 0.999, 120)]
    )
    vectors = [
        *rotate_vectors(centroid, cosines, rng).tolist(),
        *centroid.tolist() * 30,
    ]
    rows = [(500 - n, vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)]
    result_df = find_near_duplicates(table(spark, SCHEMA, rows), target_recall=1).rows
    assert collect_by_key(result_df) == brute_force.cosine_groups(rows)


def test_exact_search_finds_links_outside_recall_sample(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RECALL_QUERIES", 1)
    rows, cosines = make_similar_pairs(600, 0.929, 0.932)
    actual = collect_by_key(
        find_near_duplicates(table(spark, SCHEMA, rows), exact=True).rows
    )
    assert [actual[n][0] for n in range(600)] == (cosines >= 0.93).tolist()


def test_pruned_cells_contain_no_linked_vectors():
    rng = np.random.default_rng(0)
    vectors = normalise_rows(rng.normal(size=(1500, 5)))
    index = MultiIndex.fit(vectors, 12, 0.93, rng)
    reachable = list(index.reachable_cells(vectors, 0.93))
    assignments = next(index.traverse(vectors))
    for cells, assigned_cell, is_linked in zip(
        reachable, assignments, vectors @ vectors.T >= 0.93
    ):
        assert cells[0] == assigned_cell and set(assignments[is_linked]) <= set(cells)
    assert np.mean([*map(len, reachable)]) < index.n_cells / 4


def test_multiple_clusters_in_one_cell_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_BLOCK_ROWS", 8)
    monkeypatch.setattr(
        MultiIndex, "fit", lambda *_: MultiIndex((np.zeros((1, 6)),) * 2)
    )
    rng = np.random.default_rng(2)
    base = normalise_rows(rng.normal(size=(1, 12)))
    centroids = [base[0], *rotate_vectors(base, np.array([0.96, 0.93, 0.5]), rng)]
    vectors = rotate_vectors(
        np.repeat(centroids, 60, axis=0), rng.uniform(0.9998, 1, 240), rng
    )
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(2 * vectors[::40].tolist() + vectors.tolist())
    ]
    result_df = find_near_duplicates(table(spark, SCHEMA, rows)).rows
    assert collect_by_key(result_df) == brute_force.cosine_groups(rows)


def test_skips_pairwise_comparison_for_two_large_clusters_in_one_cell(spark):
    rng = np.random.default_rng(3)
    centroids = np.repeat(
        normalise_rows(rng.normal(size=(22, 16))), [2000, 1500] + [1] * 20, axis=0
    )
    vectors = rotate_vectors(centroids, np.full(len(centroids), 0.999), rng).tolist()
    entries = table(
        spark, "row long, vector array<double>", enumerate(vectors)
    ).selectExpr(
        "*", "0L scope", "0L cell", "row AS node", "1L weight", "true resident"
    )
    blocks, guaranteed_links = plan_comparisons(entries, 0.93, block_rows=16)
    assert blocks.count() == 20
    assert [
        collect_by_key(links.groupBy("n_links").count()) for links in guaranteed_links
    ] in (
        [{1999: 2000}, {1499: 1500}],
        [{1499: 1500}, {1999: 2000}],
    )


def test_edge_case_vectors_match_brute_force(spark, tmp_path):
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1, math.nan, 1],
        [1, -math.inf, 1],
    ]
    valid = [
        [1.0, 2.0, 3.0],
        [2.0, 4.0, 6.1],
        [-1.0, -2.0, -3.0],
        [1.0, 2.0],
        [3e38, 3e38],
        [5.0],
    ]
    vectors = [
        (vector, label) for vector in invalid + valid for label in (1, 1, 2, None, None)
    ]
    rows = [(n - 9, *row) for n, row in enumerate(vectors)]
    embeddings = table(spark, SCHEMA.replace("double", "float"), rows)
    odd_corpus.with_conflicting_columns(embeddings).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = embedding_duplicates(spark, tmp_path).drop("measured_recall")
    assert collect_by_key(result_df) == brute_force.cosine_groups(rows)


def test_handles_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (8, [1e300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    actual = collect_rows(
        find_near_duplicates(table(spark, SCHEMA, rows), min_cosine=1).rows
    )
    expected = [
        (7, 2, 7, True),
        (7, 2, 7, True),
        (8, 2, 7, False),
        (None, 0, None, True),
    ]
    assert sorted(actual, key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, SCHEMA, [])).rows.collect() == []
