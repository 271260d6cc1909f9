"""A document quality classifier trained with weak supervision.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement (Dawid and Skene 1979), turning votes into probabilistic labels.
Those labels train a linear model on hashed word and word-shape features (Ratner et al. 2016),
which needs no votes at inference and also scores texts on which the labelling functions abstain.
"""

import math
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns
from histomill.functions.numerics import sigmoid
from histomill.functions.sql import literal
from histomill.llm.frames import (
    bounded_sample,
    iter_bounded_slices,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.text_stats import (
    REPETITION_STATS_SCHEMA,
    STYLE_STATS_SCHEMA,
    compute_repetition_stats,
    flag_consecutive_repeats,
    compute_style_stats,
)
from histomill.llm.words import (
    Words,
    as_list,
    lengths_to_offsets,
    segment_sums,
    word_shapes,
)
from histomill.models.optimiser import AdamW, TrainingSettings
from histomill.workspace import materialise_with_metrics

# SQL expressions over ``text`` and the `text_stats` columns: true = good, false = bad, null = abstain.
LABELLING_FUNCTIONS = {
    "few_symbols": "if(n_words >= 5, n_symbols <= 0.1 * n_words, NULL)",
    "little_punctuation": "if(n_words >= 10, n_marks <= 0.12 * word_chars, NULL)",
    "plain_words": "if(n_words >= 10, n_plain_words >= 0.7 * n_words, NULL)",
    "few_capitals": "if(n_words >= 10, n_upper_words <= 0.3 * n_words, NULL)",
    "usual_word_length": "if(n_words >= 20, word_chars / n_words BETWEEN 3 AND 10, NULL)",
    "varied_words": "if(n_words >= 20, n_distinct_words >= pow(n_words, 0.7), NULL)",
    "no_dominant_word": "if(n_words >= 30, top_word_count <= 0.2 * n_words, NULL)",
    "few_stutters": "if(n_words >= 10, n_stutters <= 0.2 * n_words, NULL)",
    "fresh_phrases": "if(n_words >= 20, n_repeat_words <= 0.5 * n_words, NULL)",
    "fresh_lines": "if(n_lines >= 4, n_dup_lines <= 0.3 * n_lines, NULL)",
}

# Limits the 3 ** n possible vote patterns, whose counts are collected to the driver.
MAX_LABELLING_FUNCTIONS = 12

# Prior accuracies of the labelling functions, and the prior's weight as a fraction of the corpus.
# The prior identifies the good class and stabilises the fit when the corpus has only one class.
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_WEIGHT = 0.005

DOCS_PER_FIT = 1000
_FIT_SETTINGS = TrainingSettings(epochs=60, peak_rate=0.5, weight_decay=0.0)
_L2_PENALTY = 1e-5

# Added to the word count when computing feature frequencies, to smooth very short texts.
_SMOOTHING_WORDS = 5


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's per-class accuracy, excluding abstentions."""

    labellers: Mapping[str, str]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, str] = LABELLING_FUNCTIONS,
        text_column: str = "text",
    ) -> "LabelModel":
        """Fit the model on all documents, aggregating their votes into pattern counts in Spark."""
        if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(f"Give 1 to {MAX_LABELLING_FUNCTIONS} labellers")
        texts_df = docs.select(sanitise_text(text_column).alias("text"))
        pattern_counts = sorted(
            _with_votes(texts_df, labellers).groupBy("votes").count().collect()
        )
        votes = np.array([votes for votes, _ in pattern_counts]).reshape(
            -1, len(labellers)
        )
        return cls.from_counts(
            labellers, votes, np.array([count for _, count in pattern_counts])
        )

    @classmethod
    def from_counts(
        cls, labellers: Mapping[str, str], votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation on rows of votes (1, -1 or 0), weighted by `counts`."""
        priors = PRIOR_ACCURACY_ON_GOOD, PRIOR_ACCURACY_ON_BAD
        model = cls(
            labellers, 0.5, *(np.full(len(labellers), prior) for prior in priors)
        )
        frequencies = counts / max(counts.sum(), 1)
        posteriors = model.posterior(votes)

        def estimate_accuracy(
            class_mass: np.ndarray, correct_vote: int, prior: float
        ) -> np.ndarray:
            correct_mass = class_mass @ (votes == correct_vote) + PRIOR_WEIGHT * prior
            return correct_mass / (class_mass @ (votes != 0) + PRIOR_WEIGHT)

        for _ in range(1000):
            good_mass = frequencies * posteriors
            bad_mass = frequencies * (1 - posteriors)
            model = cls(
                labellers,
                (good_mass.sum() + PRIOR_WEIGHT / 2)
                / (frequencies.sum() + PRIOR_WEIGHT),
                estimate_accuracy(good_mass, 1, PRIOR_ACCURACY_ON_GOOD),
                estimate_accuracy(bad_mass, -1, PRIOR_ACCURACY_ON_BAD),
            )
            prev_posteriors = posteriors
            posteriors = model.posterior(votes)
            if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of votes."""
        prior, good_vote_weights, bad_vote_weights = self._log_odds()
        return sigmoid(
            prior + (votes == 1) @ good_vote_weights + (votes == -1) @ bad_vote_weights
        )

    def label(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``posterior`` column, the probability that each text is good.

        Null text is treated as empty. If all labelling functions abstain, the probability is
        `good_share`. Duplicate rows get identical results, and empty input gives empty output.
        """
        prior, *vote_weights = self._log_odds()
        terms = [
            f"decode(votes[{index}], 1, {literal(good_weight)}, -1, {literal(bad_weight)}, 0D)"
            for index, (good_weight, bad_weight) in enumerate(
                np.transpose(vote_weights).tolist()
            )
        ]
        posterior_sql = f"1 / (1 + exp(-({literal(prior)} + {' + '.join(terms)})))"
        rows_df = docs.drop("posterior").select(
            F.struct("*"), sanitise_text(text_column)
        )
        votes_df = _with_votes(rows_df.toDF("row", "text"), self.labellers)
        return votes_df.selectExpr("row.*", f"{posterior_sql} AS posterior")

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and per-labeller log-likelihood ratios of good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


@dataclass(frozen=True)
class QualityScorer:
    """Logistic regression on the frequencies of hashed words and word-shape bigrams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_model: LabelModel,
        max_docs: int = 6000,
        n_features: int = 1 << 16,
        seed: int = 0,
        text_column: str = "text",
    ) -> "QualityScorer":
        """Fit to the label model's posteriors on a sample of up to `max_docs` distinct full texts.

        Tasks fit one model per partition of at most `DOCS_PER_FIT` texts, and Spark averages their
        weights. If there is no training text, all weights are 0.
        """
        sample_df = bounded_sample(
            docs.select(sanitise_text(text_column).alias("text")), max_docs, seed
        )
        partitioned_df = sample_df.selectExpr(
            "*", f"int((place - 1) div {DOCS_PER_FIT}) AS part"
        )
        partitioned_df = partitioned_df.repartitionById(
            math.ceil(max_docs / DOCS_PER_FIT), "part"
        )
        train_df, metrics = materialise_with_metrics(
            label_model.label(partitioned_df), n_docs="count(*)"
        )

        def fit_partition(partition: pa.Table) -> pa.Table:
            weights = _fit_logistic_regression(partition.sort_by("place"), n_features)
            fraction = partition.num_rows / metrics["n_docs"]
            return pa.table(
                {"feature": np.arange(len(weights)), "weight": fraction * weights}
            )

        weights_df = train_df.groupBy("part").applyInArrow(
            fit_partition, "feature long, weight double"
        )
        # Sum as decimals so that the result does not depend on partition order.
        mean_weight = F.expr("double(sum(CAST(weight AS decimal(18, 12)))) AS weight")
        averaged = weights_df.groupBy("feature").agg(mean_weight).toArrow()
        weights = np.zeros(n_features + 1)
        weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
        return cls(weights[:-1], float(weights[-1]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for texts with no words."""
        words = Words(texts)
        word_scores = self.weights[_hash_features(words, len(self.weights))].sum(axis=0)
        means = segment_sums(word_scores, words.offsets) / (
            words.counts + _SMOOTHING_WORDS
        )
        return sigmoid(self.bias + means) * (words.counts > 0)


def score_quality(
    docs: DataFrame,
    scorer: QualityScorer,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``kept``, without a shuffle.

    Null, empty and blank texts score 0. The `min_score` threshold is inclusive. Duplicate rows get
    identical results, empty input gives empty output, and existing ``score`` and ``kept`` columns
    are replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        scores = scorer.scores(texts)
        return scores, scores >= min_score

    return with_computed_columns(
        docs, sanitise_text(text_column), score_batch, "score double, kept boolean"
    )


def _with_votes(df: DataFrame, labellers: Mapping[str, str]) -> DataFrame:
    def compute_stats(texts: pa.Array) -> Columns:
        words = Words(texts)
        return [*compute_repetition_stats(texts, words), *compute_style_stats(words)]

    stats_df = with_computed_columns(
        df, df.text, compute_stats, f"{REPETITION_STATS_SCHEMA}, {STYLE_STATS_SCHEMA}"
    )
    votes_sql = ", ".join(
        f"coalesce(2 * int({rule}) - 1, 0)" for rule in labellers.values()
    )
    return stats_df.selectExpr(*df.columns, f"array({votes_sql}) AS votes")


def _hash_features(words: Words, n_features: int) -> np.ndarray:
    """Return two hashed feature indices per word: one for the lowercased word, and one combining
    its shape, the previous word's shape and whether it repeats the previous word."""
    word_hashes = _compute_checksums(pc.utf8_lower(words.distinct))[words.ids]
    encoded = word_shapes(words.distinct, 2).dictionary_encode()
    shape_hashes = _compute_checksums(encoded.dictionary)[encoded.indices.to_numpy()][
        words.ids
    ]
    prev_hashes = np.roll(shape_hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
    return (
        np.stack(
            [
                word_hashes,
                1_000_003 * prev_hashes
                + shape_hashes
                + flag_consecutive_repeats(words),
            ]
        )
        % n_features
    )


def _compute_checksums(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, as_list(strings.cast(pa.binary()))), np.int64, len(strings)
    )


def _compute_feature_frequencies(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, ...]:
    """Vectorise texts as sparse rows, returning feature indices, frequencies and row lengths."""
    words = Words(texts)
    keys = words.texts * n_features + _hash_features(words, n_features)
    keys, counts = np.unique(keys, return_counts=True)
    text_ids, features = np.divmod(keys, n_features)
    frequencies = counts / (words.counts[text_ids] + _SMOOTHING_WORDS)
    return (
        features,
        frequencies.astype(np.float32),
        np.bincount(text_ids, minlength=len(texts)),
    )


def _fit_logistic_regression(examples: pa.Table, n_features: int) -> np.ndarray:
    """Fit a model predicting ``posterior`` from ``text`` and return its weights, bias last."""
    batches = (
        batch
        for chunk in examples["text"].chunks
        for batch in iter_bounded_slices(chunk)
    )
    sparse_arrays = zip(
        *(_compute_feature_frequencies(texts, n_features) for texts in batches)
    )
    features, frequencies, lengths = map(np.concatenate, sparse_arrays)
    offsets = lengths_to_offsets(lengths)
    targets = examples["posterior"].to_numpy()
    optimiser = AdamW(_FIT_SETTINGS)
    model = {"weights": np.zeros(n_features), "bias": np.zeros(1)}
    for _ in range(_FIT_SETTINGS.epochs):
        logits = model["bias"] + segment_sums(
            model["weights"][features] * frequencies, offsets
        )
        errors = (sigmoid(logits) - targets) / len(targets)
        d_weights = np.bincount(
            features, errors.repeat(lengths) * frequencies, n_features
        )
        gradient = {
            "weights": d_weights + _L2_PENALTY * model["weights"],
            "bias": errors.sum(),
        }
        model = optimiser.step(model, gradient)
    return np.append(model["weights"], model["bias"])
