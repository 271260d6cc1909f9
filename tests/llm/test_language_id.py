import zlib

import numpy as np
import pyarrow as pa
import pytest

from histomill.llm import whole_texts
from histomill.llm.gru import PADDING, ByteGru
from histomill.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from histomill.llm.queries import language_predictions
from tests.llm import brute_force, odd_corpus
from tests.support import collect_by_key, collect_rows


@pytest.fixture(scope="module")
def model(corpus) -> LanguageModel:
    return LanguageModel.fit(corpus)


@pytest.fixture(scope="module")
def predictions(spark, corpus_folder) -> dict:
    return collect_by_key(language_predictions(spark, corpus_folder))


def small_network() -> ByteGru:
    weights = ByteGru.untrained(3, 4, np.random.default_rng(0)).weights
    return ByteGru({name: values.astype(float) for name, values in weights.items()})


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = small_network()
    labels = np.array([2, 0])
    windows = np.array([[5, 9, 5, 7, 200], [7, 7, 9, PADDING, PADDING]]).T
    state = rng.uniform(-1, 1, network.first_state(2).shape)

    def loss(weights: dict) -> float:
        probs = ByteGru(weights).read(windows, state)[0][:, labels, [0, 1]]
        return -np.log(probs[windows != PADDING]).mean()

    weights = network.weights
    for name, gradient in network.gradient(windows, labels, state)[0].items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss(weights | {name: weights[name] + s}) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_byte_predictions_are_bidirectional_and_ignore_padding():
    windows = np.array([[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 3, 4]]).T
    network = small_network()
    probs, _ = network.read(windows, network.first_state(3))
    unpadded_probs, _ = network.read(windows[:3, :1], network.first_state(1))
    assert probs[:3, :, :1] == pytest.approx(unpadded_probs)
    assert (
        probs[1, 0, 1] != probs[1, 0, 0] != probs[1, 0, 2] and not probs[3:, :, 0].any()
    )


def assert_matches_sequential(
    network: ByteGru, texts: list[str], tolerance: float
) -> None:
    expected = [
        brute_force.byte_probabilities(network.weights, text).mean(axis=0)
        for text in texts
    ]
    actual = whole_texts.predict_mean_probabilities(network, pa.array(texts))
    assert actual == pytest.approx(np.array(expected), abs=tolerance)


def test_chunked_inference_matches_sequential_pass(model, corpus):
    texts = [
        row.text
        for row in corpus.where("n_chars BETWEEN 1000 AND 3000").sort("doc_id").head(8)
    ]
    texts += [
        " ".join(texts),
        "é" * 700,
        "a",
        "b" * 512,
        "c" * 513,
        *odd_corpus.TEXTS[2:11],
    ]
    assert_matches_sequential(model.network, texts, tolerance=1e-5)


def test_chunked_inference_is_exact_with_long_range_dependencies(monkeypatch):
    for name, value in {
        "STRETCH_BYTES": 16,
        "GUESS_BYTES": 2,
        "STATE_TOLERANCE": 1e-12,
    }.items():
        monkeypatch.setattr(whole_texts, name, value)
    network = small_network()
    network.weights["input"][0] -= 2
    assert_matches_sequential(
        network, [odd_corpus.PROSE[:500], "ñ" * 8, "x" * 17], tolerance=1e-10
    )


def test_training_covers_every_window_of_a_long_text(spark, monkeypatch):
    windows = [f"window {n}".ljust(64) for n in range(300)]
    training_windows = []
    monkeypatch.setattr(
        ByteGru, "fit", lambda symbols, *_: training_windows.extend(symbols.T.tolist())
    )
    LanguageModel.fit(
        odd_corpus.documents(spark, [(1, "".join(windows), "en", None, None)])
    )
    assert sorted(bytes(window).decode() for window in training_windows) == sorted(
        windows
    )


def test_held_out_accuracy_meets_threshold(predictions, corpus):
    languages = collect_by_key(corpus["doc_id", "lang"])
    held_out_ids = [n for n in languages if zlib.crc32(str(n).encode()) % 5 == 0]
    assert {n for n, row in predictions.items() if row[0]} == set(held_out_ids)
    assert np.mean([predictions[n][1] == languages[n] for n in held_out_ids]) >= 0.98


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, predictions, corpus, tmp_path
):
    lang_expr = "if(crc32(string(doc_id)) % 5 = 0, 'leak', lang) AS lang"
    modified_df = corpus.selectExpr(
        "doc_id", "text", lang_expr, "'one' AS source"
    ).repartition(3)
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, (_, language, score) in collect_by_key(
        language_predictions(spark, tmp_path)
    ).items():
        assert predictions[doc_id][1:] == (language, pytest.approx(score, abs=1e-6))


def test_prediction_uses_full_text_not_just_prefix(model, corpus):
    clean_rows = (
        corpus.where("n_chars > 4000 AND text NOT RLIKE '[!|$]'")
        .sort("doc_id")
        .collect()
    )
    french, german = (
        next(r.text for r in clean_rows if r.lang == lang) for lang in ("fr", "de")
    )
    [probs] = model.probabilities(pa.array([french[:3000] + german[:3000] * 3]))
    assert probs == pytest.approx([0.75, 0, 0, 0.25], abs=0.06)


def test_handles_edge_case_documents(spark, odd_folder):
    actual = collect_by_key(language_predictions(spark, odd_folder))
    score_by_text = {}
    for doc_id, text, *_ in odd_corpus.ROWS:
        _, language, score = actual[doc_id]
        assert score_by_text.setdefault(text, score) == score
        if any(map(str.isalpha, text or "")):
            assert language in ("en", "xx") and 0.5 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_preserves_schema_and_keeps_rows_with_letters(model, odd_docs):
    filtered_df = filter_by_language_score(odd_docs, model, min_score=0)
    ids_with_letters = [
        row[:1] for row in odd_corpus.ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and sorted(collect_rows(filtered_df.select("doc_id"))) == ids_with_letters
    )


def test_ties_resolve_to_first_language(spark):
    weights = small_network().weights
    uniform_model = LanguageModel(
        ("a", "b", "c"), ByteGru(weights | {"output": 0 * weights["output"]})
    )
    row = identify_languages(
        odd_corpus.docs_from_texts(spark, ["word"]), uniform_model
    ).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1 / 3))


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs, model):
    result_df = identify_languages(odd_docs, LanguageModel.fit(no_docs))[
        "lang_pred", "score"
    ]
    assert set(collect_rows(result_df)) == {("und", 0)}
    assert identify_languages(no_docs, model).collect() == []
    with pytest.raises(ValueError, match="knows no language"):
        filter_by_language_score(odd_docs, LanguageModel((), None))
