import itertools
import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from histomill.llm import sentence_pieces
from histomill.llm.corpus import PIECE_TOKENIZER, read_table, tokenizer_path
from histomill.llm.queries import sentencepiece_round_trip
from histomill.llm.sentence_pieces import (
    BYTE,
    Piece,
    PieceBpe,
    decode_pieces,
    encode_pieces,
)
from tests.llm import brute_force, odd_corpus
from tests.support import final_plan, collect_by_key, collect_rows, table

FRAGMENTS = [
    *"    \n\r\t▁\xa0\0'aeé東𠀀1.=�",
    "the",
    "ing",
    "👩",
    "<s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=9
)
BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256)]


@pytest.fixture(scope="module")
def model() -> PieceBpe:
    return PieceBpe.from_file(tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))


def encode_to_lists(model: PieceBpe, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_sentencepiece(model, library, texts):
    assert encode_to_lists(model, texts) == library.encode(texts, num_threads=1)


def test_encoding_matches_sentencepiece_for_all_code_points_and_pieces(model, library):
    code_points = [cp for cp in range(0x110000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(map(chr, code_points[i : i + 99]))
        for i in range(0, len(code_points), 99)
    ]
    texts += [library.id_to_piece(n) * 2 for n in range(model.n_ids)]
    assert encode_to_lists(model, texts) == library.encode(texts)


def test_space_runs_with_tied_scores_merge_left_to_right(model, library):
    texts = [
        f"a{' ' * length}{suffix}"
        for length in range(70)
        for suffix in ("", "the", "▁x")
    ]
    assert encode_to_lists(model, texts) == library.encode(texts)


def test_encoding_matches_sentencepiece_for_long_words(model, library):
    rng = Random(0)
    window_size = sentence_pieces.WINDOW_SYMBOLS
    letters = "".join(rng.choices(string.ascii_lowercase, k=9000))
    texts = [
        letters,
        "".join(rng.choices("acgt", k=9000)),
        "the" * 99_999,
        " " * 200_003 + "a",
    ]
    texts += [
        "x" * length
        for length in (
            window_size - 2,
            window_size - 1,
            window_size,
            window_size + 1,
            1_000_001,
        )
    ]
    assert encode_to_lists(model, texts) == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(0, 5), max_size=25
    ),
    st.text("abé", max_size=40),
    st.sampled_from([2, 5, 1024]),
)
def test_merges_match_sequential_bpe_for_any_vocabulary(scores, word, window_size):
    pieces = [*BYTE_PIECES, *itertools.starmap(Piece, scores.items())]
    ids = {piece.text: [n] for n, piece in enumerate(pieces)}
    expected = [
        n for p in brute_force.bpe_merge(word, scores) for n in ids.get(p, p.encode())
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "WINDOW_SYMBOLS", window_size)
        assert PieceBpe(pieces).encode_words([word])[0].tolist() == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([1, 172, 198, 28705]), max_size=8
        )
    )
)
def test_decoding_matches_sentencepiece_for_arbitrary_ids(model, library, sequences):
    ids = np.array(sum(sequences, []), np.int32)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.decode(ids, offsets).to_pylist() == [
        library.decode(seq) or "" for seq in sequences
    ]


@pytest.mark.parametrize("folder", ["odd_folder", "corpus_folder"])
def test_round_trip_matches_sentencepiece_for_all_documents(
    spark, request, library, folder
):
    folder = request.getfixturevalue(folder)
    expected = {}
    for doc_id, text in collect_rows(
        read_table(spark, folder, "documents")["doc_id", "text"]
    ):
        ids = library.encode(text or "")
        digests = map(
            brute_force.sha256, (",".join(map(str, ids)), library.decode(ids) or "")
        )
        expected[doc_id] = len(ids), *digests
    assert collect_by_key(sentencepiece_round_trip(spark, folder)) == expected


def test_separate_encode_and_decode_round_trip_without_shuffle(
    spark, model, odd_docs, no_docs
):
    round_trip_df = decode_pieces(encode_pieces(odd_docs.union(odd_docs), model), model)
    matches_df = round_trip_df.selectExpr("decoded = coalesce(text, '')")
    assert collect_rows(matches_df) == [(True,)] * 2 * len(odd_corpus.ROWS)
    assert "Exchange" not in final_plan(matches_df)
    assert sorted(round_trip_df.columns) == sorted([*odd_docs.columns, "n_tokens"])
    invalid_df = table(
        spark, "n int, ids array<long>", [(0, None), (1, [None, 264, -3, 2**40, 198])]
    )
    assert collect_by_key(decode_pieces(invalid_df, model)["n", "decoded"]) == {
        0: "",
        1: "a�",
    }
    assert encode_pieces(no_docs, model, and_decode=True).collect() == []


def test_rejects_unsupported_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"")
    with pytest.raises(ValueError, match="the model type BPE, byte fallback"):
        PieceBpe.from_file(tmp_path / "unigram.model")
    with pytest.raises(ValueError, match="across words"):
        PieceBpe([*BYTE_PIECES, Piece("of▁the")])
