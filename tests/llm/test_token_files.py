import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from histomill.llm import id_ranges
from histomill.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from histomill.llm.queries import token_file_round_trip
from histomill.llm.text_encoder import WordEncoder
from histomill.llm.token_files import (
    SequenceLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm import odd_corpus
from tests.support import collect_by_key, collect_rows, table, work_done

TINY_LAYOUT = SequenceLayout(end_id=1, pad_id=9, sequence_length=8, batch_sequences=3)

FRAGMENTS = st.characters(max_codepoint=0x52F) | st.sampled_from(
    [
        *"  \n\u00a0.,!'<=|$1\u0301\u0338İΣßé東",
        "'s",
        "'LL",
        "Word",
        "the",
        "<|endoftext|>",
    ]
)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.fixture(scope="module")
def word_encoder() -> WordEncoder:
    return WordEncoder(Path(tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4))
@example(
    [" ".join(f"{c}{mark} a{c}b" for c in map(chr, range(0x530)) for mark in ".:'")]
)
def test_word_encoder_matches_full_text_tokenization(word_encoder, texts):
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [word_encoder.tokenizer.encode(text).ids for text in texts]


def test_edge_case_round_trip_matches_reference_tokenizer(spark, odd_folder):
    expected, start = {}, 0
    for row, ids in zip(
        odd_corpus.ROWS, reference_token_ids(WORD_TOKENIZER, odd_corpus.TEXTS, 1)
    ):
        expected[row[0]] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert collect_by_key(token_file_round_trip(spark, odd_folder)) == expected


def test_sequences_support_random_access_across_files(spark, tmp_path, as_if_huge):
    texts = ['"" ' + "word " * (n % 50) for n in range(90)]
    docs = odd_corpus.docs_from_texts(spark, texts).repartition(4)
    manifest = write_token_files(
        docs, tmp_path, tokenizer_path(WORD_TOKENIZER), TINY_LAYOUT, True
    )
    expected = reference_token_ids(WORD_TOKENIZER, texts, TINY_LAYOUT.end_id)
    # Simulate an orphan file from a failed task. It is not in the manifest, so it is never read.
    (tmp_path / "tokens-000001-lost.arrow").write_bytes(b"ARROW1")
    assert [
        r.ids for r in read_token_files(spark, tmp_path).sort("start").collect()
    ] == expected

    sequences = TokenSequences(str(tmp_path))
    ids, masks = map(
        np.stack, zip(*(sequences[-n] for n in range(len(sequences), 0, -1)))
    )
    assert ids[masks].tolist() == list(itertools.chain(*expected)) and set(
        ids[~masks]
    ) == {9}
    assert ids.shape[1] == 8 and 1 < (~masks).any(axis=1).sum() <= manifest.count()
    allocated_bytes = pa.total_allocated_bytes()
    view, _ = sequences[17]
    assert pa.total_allocated_bytes() <= allocated_bytes and not view.flags.owndata
    assert view.dtype == np.uint16


def test_handles_null_and_duplicate_doc_ids_and_32_bit_token_ids(spark, tmp_path):
    rows = [(None, "z"), (-1, None), (4, "a  b"), (4, "a  b"), (4, "c\n")]
    docs = table(spark, "doc_id long, text string", rows[::-1])
    layout = SequenceLayout(70_000)
    write_token_files(docs, tmp_path, tokenizer_path(BYTE_TOKENIZER), layout)
    actual = collect_rows(read_token_files(spark, tmp_path).sort("start").drop("start"))
    doc_ids, texts = zip(*rows)
    expected = zip(doc_ids, reference_token_ids(BYTE_TOKENIZER, texts, 70_000))
    assert tuple(doc_id for doc_id, _ in actual) == doc_ids
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_text_is_scanned_once_and_file_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_ranges, "MIN_ROWS_PER_RANGE", 10)
    text_expr = (
        "array_join(transform(sequence(1, 400), n -> string(hash(id, n) % 1000)), ' ')"
    )
    spark.range(3000).selectExpr(
        "bigint(hash(id)) AS doc_id", f"{text_expr} AS text"
    ).write.parquet(str(tmp_path / "docs"))
    n_bytes = sum(path.stat().st_size for path in tmp_path.glob("docs/*.parquet"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    with work_done(spark) as metrics:
        manifest = write_token_files(
            docs,
            tmp_path,
            tokenizer,
            SequenceLayout(1),
            True,
            input_bytes_per_file=n_bytes // 20,
        )
    assert (
        n_bytes / 2 < metrics["bytes_read"] < 1.3 * n_bytes and manifest.count() >= 20
    )
    doc_ids = [
        n
        for _, n in sorted(
            collect_rows(read_token_files(spark, tmp_path)["start", "doc_id"])
        )
    ]
    assert doc_ids == sorted(doc_ids) and len(doc_ids) == 3000


@pytest.mark.parametrize("common", ["bigint(NULL)", "7000L", f"{2**63 - 1}L"])
def test_skewed_id_is_split_across_ordered_range_partitions(spark, monkeypatch, common):
    monkeypatch.setattr(id_ranges, "task_slots", lambda _: 16)
    skewed_df = spark.range(0, 64_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {common}, id) AS doc_id"
    )
    partitioned_df = id_ranges.repartition_by_id_range(skewed_df, 1 << 30)
    keys_df = partitioned_df.selectExpr(
        "spark_partition_id() AS part", "coalesce(doc_id, -1) AS id"
    )
    partition_ids, doc_ids = zip(*sorted(collect_rows(keys_df)))
    assert list(doc_ids) == sorted(doc_ids) and len(doc_ids) == 64_000
    assert np.bincount(partition_ids).max() < 2.5 * 64_000 / 16


def test_empty_input_writes_no_sequences_and_output_is_not_overwritten(
    spark, no_docs, tmp_path
):
    write_token_files(no_docs, tmp_path, tokenizer_path(WORD_TOKENIZER), TINY_LAYOUT)
    assert (
        read_token_files(spark, tmp_path).collect()
        == []
        == list(TokenSequences(str(tmp_path)))
    )
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(
            no_docs, tmp_path, tokenizer_path(WORD_TOKENIZER), TINY_LAYOUT
        )


def test_word_encoding_rejects_whitespace_sensitive_tokenizer(no_docs, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            no_docs, tmp_path, tokenizer_path(BYTE_TOKENIZER), TINY_LAYOUT, True
        )
