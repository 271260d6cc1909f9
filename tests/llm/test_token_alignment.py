import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from histomill.llm.bpe import ByteBpe
from histomill.llm.corpus import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    read_table,
    tokenizer_path,
)
from histomill.llm.merge_path import find_diagonal_crossings, find_overlaps
from histomill.llm.queries import token_alignments
from histomill.llm.sentence_pieces import PieceBpe
from histomill.llm.token_alignment import align_tokens, count_links, score_links
from histomill.operators import joins
from tests.llm import brute_force, odd_corpus
from tests.support import (
    final_plan,
    collect_by_key,
    collect_rows,
    shared_data_dir,
    table,
)
from tests.test_scaling import get_shuffled_columns

ENDS = st.sets(st.integers(1, 39)).map(lambda ends: np.array([*sorted(ends), 40]))


@pytest.fixture(scope="module")
def vocabularies() -> tuple[ByteBpe, PieceBpe]:
    a_path, b_path = map(tokenizer_path, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return ByteBpe.from_file(a_path), PieceBpe.from_file(b_path)


@pytest.fixture(scope="module")
def plain_groups():
    """Return a function that computes a text's alignment groups with the reference tokenizers."""
    a_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        a_tokens = [
            (n, len(a_tokenizer.id_to_token(n)))
            for n in a_tokenizer.encode(f" {text}").ids
        ]
        return brute_force.token_groups(
            a_tokens, [(n, len(piece_to_bytes(n))) for n in b_ids]
        )

    return compute_groups


def links_of(groups: list[tuple[list[int], list[int]]]) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for (a, m), (b, n) in itertools.product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a, b] += m * n
    return links


@settings(deadline=None, max_examples=300)
@given(ENDS, ENDS)
def test_diagonal_crossings_match_sequential_merge(a_ends, b_ends):
    merged = sorted([*((end, "a") for end in a_ends), *((end, "b") for end in b_ends)])
    expected = np.cumsum([0, *(side == "a" for _, side in merged)])
    assert (
        find_diagonal_crossings(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == expected.tolist()
    )


@settings(deadline=None, max_examples=300)
@given(ENDS, ENDS, st.sampled_from([1, 2, 3, 7, 64, 500]))
def test_overlaps_match_brute_force_for_any_segment_size(a_ends, b_ends, segment_size):
    shared_ends = np.intersect1d(a_ends, b_ends)
    indices_per_byte = zip(
        *(
            ends.searchsorted(np.arange(40), "right")
            for ends in (a_ends, b_ends, shared_ends)
        )
    )
    assert list(zip(*find_overlaps(a_ends, b_ends, segment_size))) == sorted(
        set(indices_per_byte)
    )


@pytest.mark.parametrize(
    ("folder", "limit"), [("odd", 1 << 27), ("odd", 9), ("sf0.001", 1 << 27)]
)
def test_alignments_match_brute_force(
    spark, odd_folder, plain_groups, monkeypatch, folder, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    folder = odd_folder if folder == "odd" else shared_data_dir(folder)
    texts = collect_by_key(read_table(spark, folder, "documents")["doc_id", "text"])
    groups = {doc_id: plain_groups(text) for doc_id, text in texts.items()}
    links = {doc_id: links_of(doc_groups) for doc_id, doc_groups in groups.items()}
    counts = Counter(pair for doc_links in links.values() for pair in doc_links)
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = {}
    for doc_id, doc_groups in groups.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        expected[doc_id] = (
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            links[doc_id].total(),
            sum(
                n
                for pair, n in links[doc_id].items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in links[doc_id].items()),
            brute_force.sha256(serialized) if doc_groups else "",
        )
    result_df = token_alignments(spark, folder)
    assert collect_by_key(result_df) == expected
    assert not any(
        re.search(r"\b(links|text)#", columns)
        for columns in get_shuffled_columns(result_df)
    )


def test_adds_groups_and_links_columns_without_shuffle(
    spark, vocabularies, plain_groups
):
    texts = [*odd_corpus.TEXTS[:12], "lower▁block", " ", "-" + "ha" * 300]
    aligned_df = align_tokens(odd_corpus.docs_from_texts(spark, texts), *vocabularies)
    assert "Exchange" not in final_plan(aligned_df)
    for row in aligned_df.collect():
        expected = plain_groups(texts[row.doc_id])
        assert list(map(tuple, row.groups)) == expected
        assert [((a, b), n) for a, b, n in row.links] == sorted(
            links_of(expected).items()
        )


def test_groups_characters_split_into_bytes_by_both_tokenizers(
    spark, vocabularies, plain_groups
):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 61)]
    texts = [
        "".join(map(chr, code_points[i : i + 128]))
        for i in range(0, len(code_points), 128)
    ]
    aligned_df = align_tokens(odd_corpus.docs_from_texts(spark, texts), *vocabularies)
    actual = {
        n: [tuple(g.values()) for g in groups]
        for n, groups in collect_rows(aligned_df["doc_id", "groups"])
    }
    assert actual == dict(enumerate(map(plain_groups, texts)))


def test_counts_billions_of_links_without_enumerating_them(
    spark, vocabularies, plain_groups
):
    text = "er" * 110_000
    expected = links_of(plain_groups(text))
    [row] = score_links(
        align_tokens(odd_corpus.docs_from_texts(spark, [text]), *vocabularies)
    ).collect()
    assert row.n_links == row.n_best == row.count_sum == expected.total() > 10**10


def test_counts_pairs_once_per_row_and_marks_all_ties_as_best(spark):
    schema = "n_best int, links array<struct<a_id: int, b_id: int, n_links: long>>"
    first_links = [(1, 7, 5), (1, 8, 1)]
    second_links = [(1, 7, 1), (1, 8, 2), (1, 9, 4), (2, 9, 1)]
    aligned_df = table(
        spark, schema, [(0, first_links), (0, second_links), (0, []), (0, None)]
    )
    expected_counts = {
        (1, 7): (2, True),
        (1, 8): (2, True),
        (1, 9): (1, False),
        (2, 9): (1, True),
    }
    assert collect_by_key(count_links(aligned_df), 2) == expected_counts
    assert sorted(collect_rows(score_links(aligned_df))) == [
        (0, 0, 0),
        (0, 0, 0),
        (6, 6, 12),
        (8, 4, 11),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, vocabularies, no_docs
):
    rows = [*odd_corpus.ROWS[:12], (None, "no id", None, None, None)]
    docs = odd_corpus.with_conflicting_columns(odd_corpus.documents(spark, rows))
    docs = docs.selectExpr(
        "*", "1 AS links", "2 AS number", "3 AS n_links", "4 AS pair"
    )
    base_df, doubled_df = (
        score_links(align_tokens(df, *vocabularies)) for df in (docs, docs.union(docs))
    )
    assert len(set(base_df.columns)) == len(base_df.columns) and {
        "a.b",
        "number",
    } < set(base_df.columns)
    expected = Counter(
        collect_rows(base_df.selectExpr("doc_id", "n_links", "n_best", "2 * count_sum"))
        * 2
    )
    assert (
        Counter(collect_rows(doubled_df["doc_id", "n_links", "n_best", "count_sum"]))
        == expected
    )
    assert score_links(align_tokens(no_docs, *vocabularies)).collect() == []
