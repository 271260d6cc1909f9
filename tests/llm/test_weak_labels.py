import re
import zlib

import numpy as np
import pytest

from histomill.llm import weak_labels
from histomill.llm.corpus import read_table
from histomill.llm.queries import quality_scores
from histomill.llm.weak_labels import (
    DOCS_PER_FIT,
    LabelModel,
    QualityScorer,
    score_quality,
)
from tests.llm import brute_force, odd_corpus
from tests.support import collect_by_key, shared_data_dir


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
    specificity = np.array([0.9, 0.6, 0.85, 0.3, 0.55])
    y_true = np.where(rng.random((60_000, 1)) < 0.6, 1, -1)
    is_correct = rng.random((len(y_true), 5)) < np.where(
        y_true == 1, sensitivity, specificity
    )
    votes = np.where(is_correct, y_true, -y_true) * (rng.random(is_correct.shape) < 0.8)
    pattern_counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.from_counts(dict.fromkeys("abcde", ""), *pattern_counts)
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(sensitivity, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(specificity, abs=0.07)
    y_pred = model.posterior(votes) > 0.5
    majority_vote = votes.sum(axis=1) >= 0
    assert (y_pred == (y_true[:, 0] > 0)).mean() > (
        majority_vote == (y_true[:, 0] > 0)
    ).mean() + 0.02


def test_posteriors_match_reference_expectation_maximisation():
    rng = np.random.default_rng(1)
    y_true = rng.choice([1, 1, -1], (150, 1))
    votes = y_true * rng.choice([1, -1, 0], (150, 5), p=[0.7, 0.1, 0.2])
    pattern_counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.from_counts(dict.fromkeys("abcde", ""), *pattern_counts)
    priors = weak_labels.PRIOR_ACCURACY_ON_GOOD, weak_labels.PRIOR_ACCURACY_ON_BAD
    expected = brute_force.label_probabilities(
        votes.tolist(), *priors, weak_labels.PRIOR_WEIGHT
    )
    assert model.posterior(votes) == pytest.approx(expected, abs=1e-6)


def reference_score(scorer: QualityScorer, text: str | None) -> float:
    words = brute_force.split_words(text)
    total = 0.0
    prev_word = None
    prev_shape_hash = 0
    for word in words:
        char_classes = (
            "Xx"[not c.isupper()] if c.isalpha() else "d" if c.isdigit() else c
            for c in word
        )
        shape = re.sub("[^\x00-\x7f]", "~", "".join(char_classes))
        shape_hash = zlib.crc32(re.sub(r"(?s)(.)\1+", r"\1\1", shape).encode())
        word_hash = zlib.crc32(word.lower().encode())
        for feature in word_hash, 1_000_003 * prev_shape_hash + shape_hash + (
            word == prev_word
        ):
            total += scorer.weights[feature % len(scorer.weights)]
        prev_word, prev_shape_hash = word, shape_hash
    return 1 / (1 + np.exp(-scorer.bias - total / (len(words) + 5))) if words else 0.0


def test_scores_match_per_word_reference(spark):
    scorer = QualityScorer(np.random.default_rng(0).normal(0, 3, 1 << 10), 0.2)
    texts = [
        *odd_corpus.TEXTS[:8],
        *odd_corpus.TEXTS[9:16],
        "so so so. Émile's 東京 – 1984!!!",
    ]
    actual = collect_by_key(
        score_quality(odd_corpus.docs_from_texts(spark, texts), scorer)[
            "doc_id", "score"
        ]
    )
    assert actual == pytest.approx(
        {n: reference_score(scorer, text) for n, text in enumerate(texts)}
    )


def test_duplicating_all_rows_does_not_change_scores(spark):
    original_docs = odd_corpus.documents(spark, odd_corpus.ROWS[:-1])
    original_scores, duplicated_scores = (
        score_quality(docs, QualityScorer.fit(docs, LabelModel.fit(docs)))[
            "doc_id", "score"
        ]
        for docs in (original_docs, original_docs.union(original_docs))
    )
    assert sorted(duplicated_scores.collect()) == sorted(2 * original_scores.collect())


def test_clean_corpus_has_high_posteriors_despite_abstentions():
    votes = np.array([[1, 1, 1], [1, 0, 0], [0, 0, 0]])
    model = LabelModel.from_counts(
        dict.fromkeys("abc", ""), votes, np.array([500, 400, 100])
    )
    assert model.posterior(votes).min() > 0.9


@pytest.mark.parametrize("n_parts", [1, 4])
def test_scorer_matches_manual_labels_on_held_out_documents(spark, n_parts):
    docs, labels = (
        read_table(spark, shared_data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    unlabelled_df = docs.join(labels, "doc_id", "left_anti")
    scorer = QualityScorer.fit(
        unlabelled_df, LabelModel.fit(unlabelled_df), n_parts * DOCS_PER_FIT
    )
    scored_df = score_quality(docs.join(labels, "doc_id"), scorer)
    keep_rates = collect_by_key(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.1


def test_custom_labelling_functions_can_use_text_column(spark):
    docs = odd_corpus.docs_from_texts(
        spark, ["fine words"] * 30 + ["buy now!"] * 10 + [None]
    )
    rules = {
        "calm": "NOT contains(text, '!')",
        "no_sale": "nullif(text, '') NOT LIKE 'buy%'",
    }
    model = LabelModel.fit(docs, rules)
    posteriors = collect_by_key(model.label(docs.select("text").dropna().distinct()))
    assert posteriors["fine words"] > 0.95 and posteriors["buy now!"] < 0.05
    assert posteriors["buy now!"] == pytest.approx(
        model.posterior(np.array([[-1, -1]]))[0]
    )


def test_edge_case_documents_get_valid_scores(spark, odd_folder):
    actual = collect_by_key(quality_scores(spark, odd_folder))
    results_by_text = {}
    for doc_id, text, *_ in odd_corpus.ROWS:
        score, is_kept = results_by_text.setdefault(text, actual[doc_id])
        assert actual[doc_id] == (score, is_kept) and is_kept == (score >= 0.5)
        assert 0 < score <= 1 if brute_force.split_words(text) else score == 0


def test_scorer_fitted_on_empty_input_is_neutral_and_threshold_is_inclusive(
    odd_docs, no_docs
):
    label_model = LabelModel.fit(no_docs)
    assert label_model.label(odd_docs).dtypes == [
        *odd_docs.dtypes,
        ("posterior", "double"),
    ]
    scorer = QualityScorer.fit(no_docs, label_model)
    scored_df = score_quality(odd_docs, scorer)
    assert collect_by_key(scored_df["score", "kept"].distinct()) == {
        0.0: False,
        0.5: True,
    }
    assert sorted(scored_df.columns) == sorted(odd_docs.columns)
    assert score_quality(no_docs, scorer).collect() == []
