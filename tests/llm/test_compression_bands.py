import base64
import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from histomill.llm.compression_bands import CompressionBands, apply_quality_rules
from histomill.llm.corpus import read_table
from histomill.llm.invented_text import generate_prose
from histomill.llm.length_curves import fit_curve
from histomill.llm.queries import quality_rules
from histomill.llm.text_stats import compute_repetition_stats
from histomill.llm.words import Words
from tests.llm import brute_force, odd_corpus
from tests.support import final_plan, collect_by_key, shared_data_dir


def random_text(n_bytes: int) -> str:
    """Generate synthetic test text: random bytes, base64-encoded in 76-character lines."""
    return base64.encodebytes(Random(0).randbytes(n_bytes)).decode()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aé#  \n\n\r", max_size=30), min_size=1, max_size=5))
def test_repetition_stats_match_brute_force(texts):
    values = pa.array(texts, pa.string())
    actual = list(zip(*compute_repetition_stats(values, Words(values))[:5]))
    assert actual == [brute_force.word_statistics(text)[:5] for text in texts]


def test_edge_case_documents_have_exact_stats_and_ratios(spark, odd_folder):
    actual = {row.doc_id: row for row in quality_rules(spark, odd_folder).collect()}
    for doc_id, text, *_ in odd_corpus.ROWS:
        row, data = actual[doc_id], (text or "").encode()
        assert row[1:7] == brute_force.word_statistics(text)
        assert row.ratio == (
            len(zstandard.compress(data, 3)) / len(data) if data else None
        )
        assert (row.band == "empty") == (not data)
        assert row.kept == (row.band == "normal" and not row.base_failed)


def test_document_and_chunk_checks_detect_different_outliers(spark):
    page = generate_prose(Random(3), 1500)
    repeated_phrase = "round and round we go, " * 330
    partly_noisy = page[:5000] * 2 + random_text(4500)
    texts = [
        page,
        page * 6,
        page + repeated_phrase,
        random_text(9000),
        partly_noisy,
        page + repeated_phrase[:1500],
    ]
    docs = odd_corpus.docs_from_texts(spark, texts)
    default_df = apply_quality_rules(docs, CompressionBands(), max_repeat_percent=100)
    fitted_df = apply_quality_rules(docs, max_repeat_percent=100)
    assert collect_by_key(fitted_df["doc_id", "band", "kept"]) == collect_by_key(
        default_df["doc_id", "band", "kept"]
    )
    result_df = default_df.selectExpr(
        "doc_id", "band", "ratio BETWEEN min_ratio AND max_ratio", "kept"
    )
    assert collect_by_key(result_df) == {
        0: ("normal", True, True),
        1: ("repetitive", False, False),
        2: ("repetitive", True, False),
        3: ("incompressible", False, False),
        4: ("incompressible", True, False),
        5: ("normal", True, True),
    }
    assert collect_by_key(default_df["doc_id", "n_repetitive_chunks"])[1] == 0
    assert "Exchange" not in final_plan(result_df)


def test_ratio_bounds_depend_on_length_and_are_inclusive(spark):
    bands = CompressionBands([(10, 0.5, 1.0), (1000, 0.3, 0.6)])
    assert bands.at(100) == pytest.approx([0.4, 0.8]) and bands.at(10**9) == [0.3, 0.6]
    data = odd_corpus.PROSE.encode()
    ratio = len(zstandard.compress(data, 3)) / len(data)
    exact_bands = CompressionBands([(1, ratio, ratio)], max_odd_share=1)
    assert (
        apply_quality_rules(
            odd_corpus.docs_from_texts(spark, [odd_corpus.PROSE]), exact_bands
        )
        .first()
        .kept
    )
    with pytest.raises(ValueError):
        CompressionBands([(20, 0.5, 1.0), (10, 0.5, 1.0)])


def test_high_quality_documents_are_in_normal_band(spark, corpus, corpus_folder):
    good_labels = read_table(spark, corpus_folder, "labels").where("quality = 1")
    band_counts = (
        apply_quality_rules(corpus.join(good_labels, "doc_id")).groupBy("band").count()
    )
    assert list(collect_by_key(band_counts)) == ["normal"]


def classify_with_corpus(spark, corpus, texts: list[str]) -> list[tuple]:
    """Classify the texts together with the corpus and return (base_failed, band) for each text."""
    extra_docs = odd_corpus.docs_from_texts(spark, texts).selectExpr(
        "-1 - doc_id AS doc_id", "text"
    )
    result_df = apply_quality_rules(corpus["doc_id", "text"].union(extra_docs)).where(
        "doc_id < 0"
    )
    results_by_id = collect_by_key(result_df["doc_id", "base_failed", "band"])
    return [results_by_id[-1 - n] for n in range(len(texts))]


def test_rejects_corrupted_text_and_short_noise_that_pass_base_rules(
    spark, corpus, corpus_folder
):
    good_docs = corpus.join(
        read_table(spark, corpus_folder, "labels").where("quality = 1"), "doc_id"
    )
    text = good_docs.where("n_chars > 4096").sort("doc_id").first().text
    rng = Random(0)
    # The corrupted texts and the noise are synthetic test data.
    with_symbols = " ".join(word + 3 * rng.choice("#$&") for word in text.split())
    alphabet = string.ascii_letters + string.digits + string.punctuation
    short_noise = " ".join("".join(rng.choices(alphabet, k=10)) for _ in range(55))
    texts = [text, with_symbols, " | ".join(text.split()), short_noise]
    bands = ["normal", "repetitive", "repetitive", "incompressible"]
    assert classify_with_corpus(spark, corpus, texts) == [
        (False, band) for band in bands
    ]


@pytest.mark.parametrize("n_others", [40, 300, 10_000])
def test_rejects_corrupted_text_regardless_of_corpus_size(spark, n_others):
    docs, labels = (
        read_table(spark, shared_data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    good_docs = docs.join(labels.where("quality = 1"), "doc_id").where("n_chars > 6000")
    words = good_docs.sort("doc_id").first().text.split()[:1000]
    rng = Random(0)
    # The corrupted texts are synthetic test data.
    with_symbols = [word + 3 * rng.choice("#$&") for word in words]
    clean = [" ".join(words[:n]) for n in (100, 400, 1000)]
    corrupted = [
        " ".join(with_symbols[:500]),
        " ".join(with_symbols),
        " | ".join(words[:400]),
        " | ".join(words),
    ]
    actual = classify_with_corpus(
        spark, docs.sort("doc_id").limit(n_others), clean + corrupted
    )
    assert actual == [(False, "normal")] * len(clean) + [(False, "repetitive")] * len(
        corrupted
    )


def test_chunk_counts_match_brute_force(spark):
    page = generate_prose(Random(3), 700)
    bands = CompressionBands([(1, 0.55, 0.7)], chunk_bytes=700)
    texts = ["é" * 349, "é" * 350, page, page + "la " * 900 + random_text(2000) + "x"]
    result_df = apply_quality_rules(odd_corpus.docs_from_texts(spark, texts), bands)
    actual = collect_by_key(
        result_df[
            "doc_id", "n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"
        ]
    )
    for doc_id, data in enumerate(map(str.encode, texts)):
        chunks = [data[: start + 700][-700:] for start in range(0, len(data), 700)]
        ratios = [
            len(zstandard.compress(chunk, 3)) / 700
            for chunk in chunks
            if len(chunk) == 700
        ]
        n_low = sum(ratio < 0.55 for ratio in ratios)
        n_high = sum(ratio > 0.7 for ratio in ratios)
        assert actual[doc_id] == (len(ratios), n_low, n_high)
    assert all(actual[3])


@pytest.mark.parametrize("n_texts, tolerance", [(60, 0.04), (6000, 0.01)])
def test_fit_curve_is_robust_to_outliers(n_texts, tolerance):
    rng = np.random.default_rng(0)
    bins = rng.integers(16, 48, n_texts)
    centres = np.log(0.6) - 0.017 * np.arange(48)
    spreads = np.linspace(0.07, 0.02, 48)
    ratios = np.exp(rng.normal(centres[bins], spreads[bins]))
    ratios[::10] *= 0.7
    curve = fit_curve(bins, ratios, np.ones(n_texts))
    assert curve.centres[20:44] == pytest.approx(centres[20:44], abs=tolerance)
    assert curve.spreads[20:44] == pytest.approx(spreads[20:44], abs=tolerance)
    assert curve.spreads[120] > 2 * curve.spreads[32]


def test_rare_script_does_not_use_dominant_script_band(spark, corpus):
    # Synthetic test data: generated prose mapped to Cyrillic letters.
    cyrillic = odd_corpus.PROSE.lower().translate(
        {97 + n: 0x430 + n for n in range(26)}
    )
    assert classify_with_corpus(spark, corpus, [cyrillic]) == [(False, "normal")]


def test_many_duplicates_do_not_skew_fitted_bands(spark, corpus):
    texts = corpus.select("text")
    lengths = [500, 1000, len(odd_corpus.PROSE.encode()), 5000]
    duplicates = odd_corpus.docs_from_texts(spark, [odd_corpus.PROSE] * 2000).select(
        "text"
    )
    baseline, with_duplicates = (
        CompressionBands().fitted_to(docs) for docs in (texts, texts.union(duplicates))
    )
    for expected, actual in zip(baseline.at(lengths), with_duplicates.at(lengths)):
        assert actual == pytest.approx(expected, abs=0.03)


def test_preserves_extra_columns_and_scores_duplicates_consistently(odd_docs, no_docs):
    result_df = apply_quality_rules(odd_docs.union(odd_docs))
    assert (
        dict(result_df.dtypes).items()
        >= {"kept": "boolean", "a.b": "map<int,int>"}.items()
    )
    assert set(
        collect_by_key(result_df.groupBy("doc_id", "ratio", "kept").count(), 3).values()
    ) == {2}
    assert apply_quality_rules(no_docs).collect() == []
