import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from histomill.llm.bpe import ByteBpe, decode_ids, encode_texts, split_at_whitespace
from histomill.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from histomill.llm.frames import READ_AHEAD_BYTES
from histomill.llm.piece_cache import PieceCache
from histomill.llm.queries import bpe_round_trip
from histomill.session import use_small_batches
from tests.llm import odd_corpus
from tests.llm.brute_force import sha256
from tests.support import final_plan, collect_by_key, collect_rows, table

FRAGMENTS = [*"   \n\n\t 　\x1c'aeé東1.=", "'s", "the", "ing", "👩", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
LONG_WORDS = st.text("aeinrst", min_size=1, max_size=9).map(
    lambda part: part * (300 // len(part))
)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def encode_to_lists(cache: PieceCache, texts: list[str]) -> list[list[int]]:
    ids, offsets = cache.encode(*split_at_whitespace(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(bpe, library, texts):
    actual = encode_to_lists(PieceCache(bpe.encode, slot_bits=8), texts)
    assert actual == [library.encode(text).ids for text in texts]


@settings(deadline=None, max_examples=30)
@given(LONG_WORDS)
def test_words_around_length_limit_match_reference_tokenizer(bpe, library, word):
    texts = [word[:255], word[:256], word[:257], word, "=" * len(word)]
    actual = encode_to_lists(PieceCache(bpe.encode, slot_bits=8), texts)
    assert actual == [library.encode(text).ids for text in texts]


def test_pretokenization_matches_reference_for_all_code_points(spark, bpe):
    path = tokenizer_path(BYTE_TOKENIZER)

    def find_mismatched_blocks(batches):
        library = Tokenizer.from_file(path)
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            characters = map(chr, range(start, start + 2048))
            text = "".join(f"{c}'s{c}a{c}1{c} a{c}1{c}!{c} " for c in characters)
            ids, _ = bpe.encode(split_at_whitespace(pa.array([text]))[0].to_pylist())
            if ids.tolist() != library.encode(text).ids:
                yield pa.record_batch({"first": [start]})

    blocks = spark.range(0, 0x110000, 2048).where(f"id != {0xD800}")
    assert blocks.mapInArrow(find_mismatched_blocks, "first long").collect() == []


def test_partition_larger_than_read_ahead_buffer_is_fully_encoded(spark, bpe, library):
    use_small_batches(spark)
    n_rows = int(1.2 * READ_AHEAD_BYTES / (20 * len(odd_corpus.PROSE)))
    docs = spark.range(0, n_rows, numPartitions=1).withColumn(
        "text", F.lit(odd_corpus.PROSE * 20)
    )
    n_ids = (
        encode_texts(docs, bpe, and_decode=True).selectExpr("sum(size(ids))").first()[0]
    )
    assert n_ids == n_rows * len(library.encode(odd_corpus.PROSE * 20).ids)


def test_encoding_is_correct_after_cache_eviction(bpe, library):
    misses = []
    cache = PieceCache(
        lambda pieces: misses.extend(pieces) or bpe.encode(pieces), slot_bits=6
    )
    for sentence in odd_corpus.PROSE.split(".") * 2:
        assert encode_to_lists(cache, [sentence]) == [library.encode(sentence).ids]
    assert len(set(misses)) < len(misses) < 2 * odd_corpus.PROSE.count(" ")


@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, library, ids):
    actual = bpe.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert actual == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_documents_round_trip(spark, odd_folder, library):
    expected = {}
    for doc_id, text, *_ in odd_corpus.ROWS:
        ids = library.encode(text or "").ids
        expected[doc_id] = len(ids), sha256(",".join(map(str, ids))), sha256(text or "")
    result = bpe_round_trip(spark, odd_folder)
    assert collect_by_key(result) == expected and "Exchange" not in final_plan(result)


def test_decoding_works_as_standalone_step(spark, bpe, odd_docs, no_docs):
    decoded_df = decode_ids(encode_texts(odd_docs, bpe), bpe)
    assert collect_rows(
        decoded_df.selectExpr("bool_and(decoded = coalesce(text, ''))")
    ) == [(True,)]
    assert sorted(decoded_df.columns) == sorted([*odd_docs.columns, "n_tokens"])
    invalid_df = table(
        spark, "n int, ids array<long>", [(0, None), (1, [64, None, -3, 2**40, 127])]
    )
    assert collect_by_key(decode_ids(invalid_df, bpe)["n", "decoded"]) == {
        0: "",
        1: "a�",
    }
    assert encode_texts(no_docs, bpe).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_path(WORD_TOKENIZER))
