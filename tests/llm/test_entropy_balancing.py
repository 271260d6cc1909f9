import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from histomill.llm.entropy_balancing import plan_mix, apply_mix, weights_by_name
from histomill.llm.queries import source_mix, plan_standard_mix
from tests.llm import brute_force, odd_corpus
from tests.support import final_plan, collect_by_key, collect_rows


def group_by_source(plan) -> dict:
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return dict(sorted(groups.items(), key=lambda item: (item[0] is None, item[0])))


def assert_standard_mix(groups: dict, texts: dict) -> None:
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(groups)}
    targets = brute_force.mix_targets(sizes, weights, 1.5, 2)
    assert sum(map(len, groups.values())) == len(texts)
    for source, rows in groups.items():
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-5 * targets[source]
        for row in rows:
            assert row.size == len(brute_force.split_words(texts[row.doc_id]))
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 2)
            assert row.taken == row.copies * row.size


@pytest.fixture(scope="module")
def corpus_mix(spark, corpus_folder) -> dict:
    return group_by_source(source_mix(spark, corpus_folder))


def test_sources_reach_their_targets(corpus_mix, corpus):
    assert_standard_mix(corpus_mix, collect_by_key(corpus["doc_id", "text"]))


def test_rates_follow_one_exponential_tilt_per_source_and_meet_target(corpus_mix):
    for rows in corpus_mix.values():
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-6
        )


def test_handles_edge_case_documents_and_sources(spark, odd_folder):
    plan = source_mix(spark, odd_folder)
    assert_standard_mix(
        group_by_source(plan), {row[0]: row[1] for row in odd_corpus.ROWS}
    )
    assert not any(
        keyword in final_plan(plan) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_mix_is_deterministic_regardless_of_partitioning(
    corpus, corpus_mix, as_if_huge
):
    expected = {row.doc_id: row.copies for rows in corpus_mix.values() for row in rows}
    assert (
        collect_by_key(
            plan_standard_mix(corpus.repartition(3, "lang"))["doc_id", "copies"]
        )
        == expected
    )


def test_apply_mix_replicates_rows_as_planned(spark):
    rows = [(n, "word " * (1 + n % 4), "en", "hot", 0) for n in range(60)]
    rows += [(100, "a b c", "en", None, 0)] * 3 + [
        (100, "d", "en", None, 0),
        (None,) * 5,
    ]
    rows += [
        (None, "e f", "en", None, 0),
        (200, "g", "", "unlisted", 0),
        (201, "h", "", "nan", 0),
    ]
    docs = odd_corpus.with_conflicting_columns(odd_corpus.documents(spark, rows))
    weights = weights_by_name({"hot": 1, None: 9, "nan": math.nan})
    mixed_df = apply_mix(docs, plan_mix(docs, weights, total_share=0.5, max_copies=3))
    assert mixed_df.dtypes == docs.dtypes
    row_counts = Counter(collect_rows(mixed_df["doc_id", "text", "source"]))
    other_counts = {row[:2]: n for row, n in row_counts.items() if row[2] != "hot"}
    assert other_counts == {(100, "a b c"): 9, (100, "d"): 3, (None, "e f"): 3}
    hot_word_count = sum(
        n * row[1].count(" ") for row, n in row_counts.items() if row[2] == "hot"
    )
    assert hot_word_count == pytest.approx(0.5 * 164 - 36, abs=2)


def test_empty_input_returns_no_rows(no_docs):
    assert apply_mix(no_docs, plan_mix(no_docs, F.sqrt("source_size"))).collect() == []
