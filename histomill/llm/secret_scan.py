"""Find candidate secrets with high-recall regexes and flag false positives with a random forest."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns
from histomill.functions.sql import named_columns
from histomill.llm.frames import (
    bounded_sample,
    column,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.words import as_list
from histomill.workspace import materialise_with_metrics

# Candidate patterns, from most to least specific. Group 1 captures the value. Match lengths are
# unbounded, but possessive quantifiers keep matching time linear.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]*?PRIVATE KEY-----\s*([\w+/=][\w+/=\s]{30,})",
    "known_prefix": (
        r"\b((?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_"
        r"|sk-|npm_|hf_|eyJ)[\w-]{12,}(?:\.[\w-]{6,})*)"
    ),
    "url_password": r"://[^\s:/@]*+:([^\s/@]{4,}+)@",
    "assignment": (
        r"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)["']?"""
        r"""[ \t]*+(?:=>|:=|[:=])[ \t]*+["']?([^\s"',;]{6,})"""
    ),
    "opaque_string": r"([\w+/-]{20,}={0,2})",
}

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

CONTEXT_CHARS = 80
MIN_WORD_LETTERS, MAX_WORD_LETTERS = 4, 16
MAX_CONTEXT_VOCAB_SIZE = 48

_CANDIDATES_TYPE = (
    "array<struct<rule: string, start: int, end: int, "
    "value: string, before: string, after: string>>"
)

# Any text with a candidate matches this pattern, so it serves as a prefilter in native code.
_PREFILTER_PATTERN = r"[0-9=:_-]|AKIA|ASIA|AIza|eyJ"

# Context features: the words immediately before and after a value, and those in its path.
_EXTRACT_WORDS_SQL = "regexp_extract_all(lower(coalesce({}, '')), '[a-z]+', 0)"
_CONTEXT_WORD_EXPRS = {
    "words_before": f"slice(reverse({_EXTRACT_WORDS_SQL.format('before')}), 1, 3)",
    "words_after": f"slice({_EXTRACT_WORDS_SQL.format('after')}, 1, 2)",
    "path_words": _EXTRACT_WORDS_SQL.format("path"),
}


def load_tokenizer_dictionary(path: str) -> frozenset[str]:
    """Load the whole words from a byte-level ``tokenizer.json`` vocabulary, in lowercase."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    is_word = regex.compile(
        f"Ġ[A-Za-z]{{{MIN_WORD_LETTERS},{MAX_WORD_LETTERS}}}"
    ).fullmatch
    return frozenset(token[1:].lower() for token in filter(is_word, tokens))


@dataclass(frozen=True)
class SecretForest:
    """Classifier that separates secrets from false positives such as hashes, ids and placeholders.

    Features are the value's length, entropy, character class transitions and dictionary coverage,
    plus the words in its surrounding context and path.
    """

    dictionary: frozenset[str]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Iterable[str],
        max_findings: int = 100_000,
        n_trees: int = 32,
        max_depth: int = 12,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on at most `max_findings` distinct labelled rows matching `FINDINGS_SCHEMA`.

        Rows with a null value or label are dropped. Unless both classes remain, no model is
        trained and every candidate is treated as a secret.
        """
        dictionary = frozenset(dictionary)
        labelled = findings.where(
            "value IS NOT NULL AND is_secret IS NOT NULL"
        ).selectExpr("value", "before", "after", "path", "double(is_secret) AS label")
        examples, metrics = materialise_with_metrics(
            _with_features(bounded_sample(labelled, max_findings, seed), dictionary),
            has_both="min(label) < max(label)",
        )
        if not metrics["has_both"]:
            return cls(dictionary, None)
        vectorizers = [
            CountVectorizerModel.from_vocabulary(
                words, name, f"{name}_vector", binary=True
            )
            for name, words in _select_discriminative_words(examples).items()
        ]
        input_cols = [
            "form",
            *(vectorizer.getOutputCol() for vectorizer in vectorizers),
        ]
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        size_hint = VectorSizeHint(
            inputCol="form", size=len(_compute_value_features("", dictionary))
        )
        stages = [
            size_hint,
            *vectorizers,
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            forest,
        ]
        # Copy to drop the training summary, which references the session and cannot be serialised.
        return cls(dictionary, Pipeline(stages=stages).fit(examples).copy())

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``value`` is a secret, averaged over the trees.

        A null value, context or path is treated as empty. Duplicate rows get the same score, empty
        input returns no rows, and an existing ``score`` column is overwritten.
        """
        if self.model is None:
            return candidates.withColumn("score", F.lit(1.0))
        row_struct = F.struct("*").alias("row")
        input_df = candidates.drop("score").select(
            row_struct, "value", "before", "after", "path"
        )
        predictions = self.model.transform(_with_features(input_df, self.dictionary))
        return predictions.select(
            "row.*", vector_to_array("probability")[1].alias("score")
        )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Scan each text in full and return one scored row per candidate, without a shuffle.

    The columns are ``doc_id``, ``rule``, ``start`` and ``end`` (in code points), ``score`` and
    ``is_secret``, which is true when the score is at least `min_score`. The value is omitted so
    that reports do not leak secrets. When matches overlap, the earlier rule takes precedence.

    Null or empty texts have no candidates, null paths are treated as empty, and null ids are
    preserved. Duplicate rows produce duplicate findings, and empty input returns no rows. Other
    columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        candidates = [[]] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            candidates[i] = list(_find_candidates(texts[i].as_py()))
        return [candidates]

    input_df = docs.select(
        column(id_column),
        column(path_column).cast("string"),
        sanitise_text(text_column),
    ).toDF("doc_id", "path", "text")
    scanned = with_computed_columns(
        input_df, input_df.text, scan_batch, f"candidates {_CANDIDATES_TYPE}"
    )
    scored = forest.judge(scanned.selectExpr("doc_id", "path", "inline(candidates)"))
    is_secret = (F.col("score") >= min_score).alias("is_secret")
    return scored.select("doc_id", "rule", "start", "end", "score", is_secret)


def _find_candidates(text: str) -> Iterator[tuple]:
    """Yield non-overlapping rule matches with their surrounding context.

    Opaque strings must contain a letter and a digit, or every long word or number would match.
    """
    is_matched = np.zeros(len(text), bool)
    for rule, pattern in RULES.items():
        for match in regex.finditer(f"(?a){pattern}", text):
            value, (start, end) = match[1], match.span(1)
            has_digit_and_letter = any(map(str.isdigit, value)) and any(
                map(str.isalpha, value)
            )
            if (has_digit_and_letter or rule != "opaque_string") and not is_matched[
                start:end
            ].any():
                is_matched[start:end] = True
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                yield rule, start, end, value, before, text[end : end + CONTEXT_CHARS]


def _with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Add the value's feature vector ``form`` and the word arrays in `_CONTEXT_WORD_EXPRS`."""

    def extract_features(values: pa.Array) -> Columns:
        return [
            [_compute_value_features(value, dictionary) for value in as_list(values)]
        ]

    features_df = with_computed_columns(
        findings, sanitise_text("value"), extract_features, "form array<double>"
    )
    return features_df.withColumn("form", array_to_vector("form")).select(
        "*", *named_columns(**_CONTEXT_WORD_EXPRS)
    )


def _compute_value_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage, rates of repeated and sequential characters,
    and transition rates between lowercase, uppercase, digit and other characters."""
    length = max(len(value), 1)
    entropy = -sum(n / length * math.log2(n / length) for n in Counter(value).values())
    deltas = np.diff(np.array([*map(ord, value)], int))
    char_classes = np.array(
        [c.islower() + 2 * c.isupper() or 3 * c.isdigit() for c in value], int
    )
    transitions = np.bincount(4 * char_classes[:-1] + char_classes[1:], minlength=16)
    counts = [
        _count_dictionary_letters(value, dictionary),
        (deltas == 0).sum(),
        (deltas == 1).sum(),
        *transitions,
    ]
    return [length, entropy, *(count / length for count in counts)]


def _count_dictionary_letters(value: str, dictionary: frozenset[str]) -> int:
    """Count the letters covered by dictionary words, using greedy left-to-right longest match."""
    n_letters = 0
    for run in regex.findall(f"[a-z]{{{MIN_WORD_LETTERS},}}", value.lower()):
        start = 0
        while start < len(run):
            lengths = range(
                min(MAX_WORD_LETTERS, len(run) - start), MIN_WORD_LETTERS - 1, -1
            )
            length = next(
                (n for n in lengths if run[start : start + n] in dictionary), 0
            )
            n_letters += length
            start += length or 1
    return n_letters


def _select_discriminative_words(examples: DataFrame) -> dict[str, list[str]]:
    """Select the words that best separate the classes for each column in `_CONTEXT_WORD_EXPRS`."""
    stack_args = ", ".join(f"'{name}', {name}" for name in _CONTEXT_WORD_EXPRS)
    ranked = (
        examples.selectExpr(
            "label", f"stack({len(_CONTEXT_WORD_EXPRS)}, {stack_args}) AS (list, words)"
        )
        .selectExpr("label", "list", "explode(words) AS word")
        .groupBy("list", "word")
        .agg(*named_columns(lean="abs(sum(2 * label - 1)) / sqrt(count(*))"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY list ORDER BY lean DESC, word) AS place",
        )
        .where(f"place <= {MAX_CONTEXT_VOCAB_SIZE}")
    )
    vocabularies = ranked.groupBy("list").agg(F.array_sort(F.collect_list("word")))
    return dict(sorted(vocabularies.collect()))
