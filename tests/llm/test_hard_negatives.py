import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from histomill.llm import block_search
from histomill.llm.block_search import search_in_blocks
from histomill.llm.corpus import read_table
from histomill.llm.hard_negatives import mine_hard_negatives
from histomill.llm.packed_products import PackedVectors, max_row_norm
from tests.llm import brute_force, odd_corpus
from tests.support import collect_rows, table

SCHEMA = "vec_id long, embedding array<float>, label int"


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([0, 1, 3, 256, 30_000, 2**30 - 1]), st.integers(0, 4))
def test_packed_scores_are_exact_at_any_magnitude(data, max_abs, dim):
    values = st.integers(-max_abs, max_abs) | st.sampled_from([-max_abs, max_abs])
    matrices = st.lists(
        st.lists(values, min_size=dim, max_size=dim), min_size=1, max_size=70
    )
    anchors, vectors = (np.array(data.draw(matrices), np.int32) for _ in range(2))
    scores = PackedVectors(vectors, max_row_norm(anchors)).scores(anchors)
    assert (
        scores.tolist() == (anchors.astype(object) @ vectors.astype(object).T).tolist()
    )


def test_packs_three_unit_vectors_per_word_and_rejects_overflow():
    for dim in (64, 4096):
        vectors = np.random.default_rng(0).normal(size=(9, dim))
        vectors = np.floor(
            256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        assert PackedVectors(vectors.astype(int), max_row_norm(vectors)).n_fields == 3
    with pytest.raises(OverflowError):
        PackedVectors(np.array([[2**32]]), 2**32)


def test_block_search_bounds_block_size_and_visits_each_in_scope_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(block_search, "MIN_BLOCK_VALUES", 90)
    monkeypatch.setattr(block_search, "MAX_BLOCK_VALUES", 90)
    df = spark.range(150).selectExpr(
        "id AS row", "least(id % 9, 2) AS scope", "array(1) vector"
    )

    def emit_pairs(queries, candidates):
        id_pairs = itertools.product(
            queries["row"].to_pylist(), candidates["row"].to_pylist()
        )
        yield list(
            zip(*((*pair, max(len(queries), len(candidates))) for pair in id_pairs))
        )

    actual = collect_rows(
        search_in_blocks(df.where("row < 50"), df, emit_pairs, "q long, r long, n long")
    )
    all_pairs = itertools.product(range(50), range(150))
    expected = [(q, r) for q, r in all_pairs if min(q % 9, 2) == min(r % 9, 2)]
    assert (
        sorted(row[:2] for row in actual) == expected
        and max(row[2] for row in actual) <= 20
    )


def test_hard_negatives_match_brute_force_on_corpus_embeddings(spark, corpus_folder):
    vectors = read_table(spark, corpus_folder, "embeddings")[
        "vec_id", "embedding", "label"
    ]
    result_df = mine_hard_negatives(vectors, F.expr("vec_id % 50 = 0"))
    assert (
        sorted(collect_rows(result_df))
        == brute_force.hard_negatives(collect_rows(vectors), every=50)
        != []
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


@pytest.mark.parametrize("block_values", [110, 1 << 20])
def test_handles_ties_duplicates_and_edge_cases_at_any_block_size(
    spark, monkeypatch, log, block_values
):
    monkeypatch.setattr(block_search, "MIN_BLOCK_VALUES", block_values)
    monkeypatch.setattr(block_search, "MAX_BLOCK_VALUES", block_values)
    quantized = np.random.default_rng(1).integers(-4, 5, (120, 3)) / 4
    rows = [(n - 20, vector, n % 3) for n, vector in enumerate(quantized.tolist())]
    rows += [(n, [0.5, 0.25, -0.001], 0) for n in range(100, 160)] + rows[:9]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [-np.inf] * 3,
        [1.0, 1.0],
    ]
    edge_cases += [[0.7, 0.9], [4e6, -4e6, 4e6], [3e6, -3e6, 3e6], [1e30, 0.0, 0.0]]
    rows += [
        (200 + 4 * n + k, v, k // 2) for n, v in enumerate(edge_cases) for k in range(3)
    ]
    rows += [
        (None, [1.0] * 3, 1),
        (400, [1.0] * 3, None),
        (404, [1.0] * 3, 77),
        (0, [1.0] * 3, 1),
    ]
    vectors = odd_corpus.with_conflicting_columns(
        table(spark, SCHEMA, rows)
    ).selectExpr("*", "1 id")
    expected = brute_force.hard_negatives(
        collect_rows(vectors["vec_id", "embedding", "label"]), every=4
    )
    assert (
        sorted(collect_rows(mine_hard_negatives(vectors, F.expr("vec_id % 4 = 0"))))
        == expected
    )
    assert (
        max(row[5] for row in expected) > 2**60 and "3 vectors are too long" in log.text
    )


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {
        1: (100, 0),
        2: (-100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 2),
        6: (49, 1),
        7: (-70, 1),
    }
    rows = [
        (0, [1.0], 0),
        *((n, [float(score)], label) for n, (score, label) in scores.items()),
    ]
    result_df = mine_hard_negatives(
        table(spark, SCHEMA, rows), F.expr("vec_id = 0"), scale=1
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 4, 100, 95),
        (0, 1, 2, 5, 100, 50),
    ]


def test_handles_empty_input_no_anchors_and_invalid_range(spark):
    for rows in ([], [(1, [1.0], 0)]):
        assert (
            mine_hard_negatives(table(spark, SCHEMA, rows), F.lit(None)).collect() == []
        )
    with pytest.raises(ValueError, match="rising range"):
        mine_hard_negatives(
            table(spark, SCHEMA, []), F.lit(True), percent_range=(95, 50)
        )
