from itertools import combinations
from random import Random

import numpy as np
import pytest

from histomill.llm import simhash
from histomill.llm.queries import simhash_duplicates
from tests.llm import brute_force, odd_corpus
from tests.support import collect_by_key, collect_rows, count_shuffled_rows, table


def expected_groups(texts: dict[int, str | None]) -> dict:
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force.fingerprint_components(fingerprints)
    return {
        n: (f"{fingerprints[n]:016x}", root, root == n) for n, root in roots.items()
    }


def flip_bits(fingerprint: int, n_bits: int, rng: Random) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def assert_same_components(spark, fingerprints: set[int], max_distance: int) -> None:
    nodes = dict(enumerate(fingerprints))
    signed_rows = enumerate(
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    nodes_df = table(spark, "node long, fingerprint long", signed_rows)
    edges = collect_rows(
        simhash.link_similar_fingerprints(nodes_df, len(nodes), max_distance)
    )
    expected = brute_force.fingerprint_components(nodes, max_distance)
    assert brute_force.connected_components(nodes, edges) == expected


def test_corpus_groups_match_brute_force(spark, corpus, corpus_folder):
    expected = expected_groups(collect_by_key(corpus["doc_id", "text"]))
    assert collect_by_key(simhash_duplicates(spark, corpus_folder)) == expected


def test_handles_edge_case_documents(spark, odd_folder, as_if_huge):
    expected = expected_groups({row[0]: row[1] for row in odd_corpus.ROWS})
    assert collect_by_key(simhash_duplicates(spark, odd_folder)) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 5])
def test_links_only_pairs_within_max_hamming_distance(spark, max_distance):
    rng = Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(140)]
    perturbed = [
        flip_bits(original, 1 + i % 7, rng) for i, original in enumerate(originals)
    ]
    assert_same_components(spark, {*originals, *perturbed}, max_distance)


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 20_000)
    rng = Random(0)
    centre = rng.getrandbits(64)
    assert_same_components(spark, {flip_bits(centre, n % 6, rng) for n in range(40)}, 3)


def test_links_pairs_regardless_of_differing_bit_positions(spark):
    bits = [1 << position for position in range(64)]
    masks = [
        sum(subset) for n_bits in (1, 2, 3) for subset in combinations(bits, n_bits)
    ]
    originals = np.random.default_rng(0).integers(
        2**64, size=len(masks), dtype=np.uint64
    )
    fingerprints = np.append(originals, originals ^ np.array(masks, np.uint64)).view(
        np.int64
    )
    nodes_df = table(
        spark, "node long, fingerprint long", enumerate(fingerprints.tolist())
    )
    edges = collect_rows(
        simhash.link_similar_fingerprints(nodes_df, len(fingerprints), 3)
    )
    expected = {(i, i + len(masks)) for i in range(len(masks))}
    assert {tuple(sorted(edge)) for edge in edges} == expected


def test_does_not_link_fingerprints_with_swapped_halves(spark):
    assert_same_components(
        spark, {0x0123456789ABCDEF, 0x89ABCDEF01234567, 0x89ABCDEF01234566}, 3
    )


def test_splits_buckets_on_high_bits_when_low_bits_match(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 20_000)
    rng = Random(1)
    originals = [rng.getrandbits(32) << 32 for _ in range(80)]
    perturbed = [
        flip_bits(original, 3 + i % 2, rng) for i, original in enumerate(originals)
    ]
    assert_same_components(spark, {*originals, *perturbed}, 3)


@pytest.mark.parametrize(
    ("corpus_size", "most_rows"), [(10**3, 18), (10**6, 22), (10**9, 42)]
)
def test_shuffled_rows_per_fingerprint_are_bounded(spark, corpus_size, most_rows):
    nodes_df = spark.range(50).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    assert count_shuffled_rows(
        simhash.link_similar_fingerprints(nodes_df, corpus_size, 3)
    ) <= 50 * (1 + most_rows)


def test_grouping_handles_null_and_duplicate_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (6, "a b"),
        (6, "other"),
        (8, None),
        (7, ""),
        (None, "a b"),
    ]
    groups_df = simhash.group_near_duplicates(
        table(spark, "doc_id long, text string", rows)
    )
    expected = [(5, 5), (5, 5), (6, 5), (6, 6), (7, 7), (8, 7), (None, None)]
    assert (
        sorted(collect_rows(groups_df["doc_id", "component_id"]), key=str) == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (6, "A  b"),
        (6, "other"),
        (8, None),
        (7, ""),
        (None, "a b"),
    ]
    docs = odd_corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(5, "a b"), (6, "other"), (7, ""), (None, "a b")]
    assert sorted(collect_rows(deduplicated_df["doc_id", "text"]), key=str) == expected


def test_shingle_size_is_configurable(spark):
    texts = ["a b c d", odd_corpus.PROSE]
    groups_df = simhash.group_near_duplicates(
        odd_corpus.docs_from_texts(spark, texts), shingle_words=5
    )
    actual = collect_by_key(groups_df["doc_id", "fingerprint"])
    assert [actual[n] % 2**64 for n in (0, 1)] == [
        brute_force.fingerprint(t, 5) for t in texts
    ]


def test_handles_empty_input(no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []
