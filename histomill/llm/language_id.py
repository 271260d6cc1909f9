"""Language identification with a byte-level GRU whose predictions are averaged over each text."""

import string
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns, flatten_binary
from histomill.llm.frames import (
    bounded_sample,
    column,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.gru import ByteGru
from histomill.llm.whole_texts import predict_mean_probabilities, extract_padded_windows

UNDETERMINED = "und"

# Training sequence length for backpropagation through time.
WINDOW_BYTES = 64

# With this margin, texts of up to 16 bytes are never classified as noise, and the noise threshold
# for a 400-byte text is 0.6.
NOISE_MARGIN = 2.0
_NOISE_WINDOWS = 8192
_NOISE_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + string.punctuation,
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one class per language, in sorted order, followed by an optional
    noise class."""

    languages: tuple[str, ...]
    network: ByteGru | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_windows: int = 16_384,
        n_units: int = 16,
        n_steps: int = 200,
        seed: int = 0,
        text_column: str = "text",
        language_column: str = "lang",
        with_noise: bool = False,
    ) -> "LanguageModel":
        """Train on a stratified sample of at most `max_windows` distinct windows. Each language
        gets an equal quota, sampled uniformly from the windows of all its texts.

        Rows with a null language or no letters are skipped. If no rows remain, the model has no
        languages. Increase `n_units` and `n_steps` when training on more languages.

        Language probabilities sum to 1, so with few languages one of them always scores high.
        `with_noise` adds a class for out-of-distribution text, trained on synthetic noise.
        """
        windows_df = (
            labelled_df.select(
                column(language_column).cast("string"), sanitise_text(text_column)
            )
            .toDF("language", "text")
            .where(r"language IS NOT NULL AND text RLIKE r'\p{L}'")
            .selectExpr("language", "binary(text) AS bytes")
            .selectExpr(
                "*", f"explode(sequence(1, length(bytes), {WINDOW_BYTES})) AS start"
            )
            .selectExpr("language", f"substr(bytes, start, {WINDOW_BYTES}) AS window")
        )
        sample = bounded_sample(windows_df, max_windows, seed, per="language").toArrow()
        if not sample.num_rows:
            return cls((), None)
        sample = sample.sort_by([("language", "ascending"), ("place", "ascending")])
        languages = sample["language"].combine_chunks().dictionary_encode()
        examples = sample["window"].combine_chunks()
        labels = languages.indices.to_numpy()
        if with_noise:
            rng = Random(seed)
            source_windows = rng.choices(examples.to_pylist(), k=_NOISE_WINDOWS)
            noise = pa.array(
                [_generate_noise(window, rng) for window in source_windows],
                examples.type,
            )
            examples = pa.concat_arrays([examples, noise])
            labels = np.append(labels, np.full(len(noise), len(languages.dictionary)))
        data, offsets = flatten_binary(examples)
        symbols = extract_padded_windows(data, offsets[:-1], offsets[1:], WINDOW_BYTES)
        network = ByteGru.fit(symbols, labels, n_units, n_steps, seed)
        return cls(tuple(languages.dictionary.to_pylist()), network)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class probabilities for each text, averaged over all its bytes."""
        return predict_mean_probabilities(self.network, texts)

    def apart_from_noise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return language probabilities renormalised without the noise class, and a noise mask.

        A few unusual words are weak evidence, so a text is flagged only if its noise probability
        exceeds ``0.5 + NOISE_MARGIN / sqrt(n_bytes)``.
        """
        probs = self.probabilities(texts)
        n_languages = len(self.languages)
        if probs.shape[1] == n_languages:
            return probs, np.zeros(len(texts), bool)
        n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        language_probs = probs[:, :n_languages]
        noise_probs = probs[:, n_languages]
        normalised = language_probs / np.maximum(
            language_probs.sum(axis=1, keepdims=True), 1e-30
        )
        return normalised, noise_probs > 0.5 + NOISE_MARGIN / np.sqrt(n_bytes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text (``lang_pred``) and its probability (``score``).

    Reads only the text column and requires no shuffle. For multilingual text, the score is roughly
    the fraction written in the dominant language.

    Returns "und" with score 0 for texts that are null, empty, contain no letters or are classified
    as noise, and for all texts if the model has no languages. Ties go to the language that sorts
    first. Duplicate rows get identical results, empty input gives empty output, and existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> Columns:
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, r"\p{L}")
            ).to_numpy()
            probs, is_noise = model.apart_from_noise(texts.take(rows))
            rows, probs = rows[~is_noise], probs[~is_noise]
            label_ids[rows], scores[rows] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(max=1)
        return labels[label_ids], scores

    return with_computed_columns(
        docs,
        sanitise_text(text_column),
        predict_batch,
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows for which `identify_languages` detects a language scoring at least `min_score`.

    Rows are returned unchanged. Texts that are null, empty or contain no letters are dropped.
    Duplicate rows are kept or dropped together, empty input gives empty output, and other columns
    may have any name. Raises ValueError if the model has no languages, as it would drop every row.
    """
    if not model.languages:
        raise ValueError(
            "The model knows no language; fit it on documents that have one"
        )
    wrapped_df = docs.select(
        F.struct("*").alias("row"), column(text_column).alias("text")
    )
    predicate = f"lang_pred != '{UNDETERMINED}' AND score >= {float(min_score)}D"
    return identify_languages(wrapped_df, model).where(predicate).select("row.*")


def _generate_noise(window: bytes, rng: Random) -> bytes:
    """Generate noise of the window's length by shuffling its characters or sampling random ones."""
    characters = list(window.decode(errors="replace"))
    strategy_draw = rng.random()
    if strategy_draw < 0.5:
        rng.shuffle(characters)
    else:
        alphabet = rng.choice(_NOISE_ALPHABETS)
        if strategy_draw < 0.6:
            alphabet = rng.sample(string.ascii_lowercase, rng.randint(4, 10))
        elif strategy_draw < 0.75:
            first_code_point = rng.randrange(
                *rng.choice([(0x370, 0x7C0), (0x900, 0xD700)])
            )
            alphabet = [chr(first_code_point + n) for n in range(64)]
        space_prob = rng.choice([0, 0.1, 0.2])
        characters = [
            " " if rng.random() < space_prob else rng.choice(alphabet) for _ in window
        ]
    return "".join(characters).encode()[: len(window)]
