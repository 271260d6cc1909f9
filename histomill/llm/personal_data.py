"""Detect and mask personal data (PII).

Regular expressions with validation detect fixed-format values. A conditional random field (CRF)
uses word shape and context to add names, street addresses, dates of birth, and numbers that the
patterns miss.
"""

import itertools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns
from histomill.llm.crf import OUTSIDE_TAG, CONTEXT_RADIUS, WordCrf
from histomill.llm.frames import (
    bounded_sample,
    column,
    sanitise_text,
    temp_column_name,
    with_computed_columns,
)
from histomill.llm.words import WORD_PATTERN, Words

# Patterns for fixed-format PII. (*SKIP) is only an optimisation: a match that fails after a run of
# characters would also fail from any later start in that run, and retrying each is quadratic.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"

TAGGED_CARD = "payment_card"

# Each training example is one line. Long lines are split into chunks of roughly this many words.
EXAMPLE_WORDS = 48

_EXAMPLES_TYPE = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
_HAS_SPAN_EXPR = "string(size(spans) > 0)"

# Punctuation stripped from the start of a span. "+" and "(" are kept for phone numbers.
_LEADING_PUNCTUATION = string.punctuation.replace("+", "").replace("(", "")


class Span(NamedTuple):
    """A PII span covering code points [`start`, `end`). `is_base` marks a base pattern match."""

    kind: str
    start: int
    end: int
    is_base: bool


@dataclass(frozen=True)
class PersonalDataTagger:
    """A CRF tagger using BIO encoding, with a begin tag and an inside tag for each kind of PII."""

    kinds: tuple[str, ...]
    crf: WordCrf

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 20_000,
        n_steps: int = 600,
        seed: int = 0,
    ) -> "PersonalDataTagger":
        """Train on a DataFrame with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

        Texts of any length are split into short examples by line, and a long line is never split
        within a span. At most `max_examples` distinct examples are used, with half the quota
        reserved for those containing a span. Null spans are treated as empty. A tagger trained
        without spans predicts none.
        """

        def split_batch(rows: pa.StructArray) -> Columns:
            return [[list(_split_into_examples(**row)) for row in rows.to_pylist()]]

        is_valid_span = "s -> s.kind IS NOT NULL AND s.start >= 0 AND s.start < s.end"
        spans = F.expr(f"filter(coalesce(spans, array()), {is_valid_span}) AS spans")
        labelled_text = F.struct(sanitise_text("text").alias("text"), spans)
        chunked_df = with_computed_columns(
            examples, labelled_text, split_batch, f"examples {_EXAMPLES_TYPE}"
        )
        sample = (
            bounded_sample(
                chunked_df.selectExpr("inline(examples)"),
                max_examples,
                seed,
                _HAS_SPAN_EXPR,
            )
            .selectExpr("*", f"{_HAS_SPAN_EXPR} AS has_span")
            .toArrow()
            .sort_by([("has_span", "ascending"), ("place", "ascending")])
        )
        words = Words(sample["text"].combine_chunks())
        rows = sample.to_pylist()
        kinds = tuple(sorted({span["kind"] for row in rows for span in row["spans"]}))
        tags = np.full(len(words.starts), OUTSIDE_TAG)
        for offset, row in zip(words.text_offsets, rows):
            for span in row["spans"]:
                start, end = (
                    len(row["text"][: span[key]].encode()) for key in ("start", "end")
                )
                first_word = words.ends.searchsorted(offset + start, "right")
                span_tags = tags[first_word : words.starts.searchsorted(offset + end)]
                span_tags[:] = 2 * kinds.index(span["kind"]) + 2
                span_tags[:1] -= 1
        return cls(kinds, WordCrf.fit(words, tags, 2 * len(kinds) + 1, n_steps, seed))

    def spans(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return spans keyed by text index, sorted by start and kind. Omits texts with no spans."""
        spans_by_text = {}
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            if spans := list(_find_base_spans(texts[text_idx].as_py())):
                spans_by_text[text_idx] = spans
        for text_idx, tagged in itertools.groupby(
            self._tagged(Words(texts)), lambda pair: pair[0]
        ):
            base_spans = spans_by_text.get(text_idx, [])
            spans_by_text[text_idx] = base_spans + _drop_contained_spans(
                base_spans, [span for _, span in tagged]
            )
        return {
            text_idx: sorted(spans, key=lambda s: s.start)
            for text_idx, spans in spans_by_text.items()
        }

    def _tagged(self, words: Words) -> Iterator[tuple[int, Span]]:
        """Decode CRF tags into (text index, span) pairs, stripping surrounding punctuation."""
        tags = np.append(self.crf.decode(words), OUTSIDE_TAG)
        kind_ids = (tags + 1) // 2
        is_continuation = (
            (tags % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)) & (tags != OUTSIDE_TAG)
        )
        is_continuation[words.offsets] = False
        first_words = np.flatnonzero((tags != OUTSIDE_TAG) & ~is_continuation)
        last_words = np.flatnonzero((tags[:-1] != OUTSIDE_TAG) & ~is_continuation[1:])
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        for first_word, last_word in zip(first_words, last_words):
            text_idx = int(words.offsets.searchsorted(first_word, "right")) - 1
            byte_offsets = np.array(
                [words.text_offsets[text_idx], words.starts[first_word]]
            )
            text_start, start = (
                byte_offsets - continuation_bytes.searchsorted(byte_offsets)
            ).tolist()
            phrase = str(
                words.data[words.starts[first_word] : words.ends[last_word]], "utf-8"
            )
            end = start + len(phrase.rstrip(string.punctuation))
            start += len(phrase) - len(phrase.lstrip(_LEADING_PUNCTUATION))
            kind = self.kinds[kind_ids[first_word] - 1]
            if start < end and is_valid_for_kind(kind, phrase):
                yield text_idx, Span(kind, start - text_start, end - text_start, False)


def find_personal_data(
    docs: DataFrame, tagger: PersonalDataTagger, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with every `Span` in each full text, without a shuffle.

    Each base pattern is matched left to right without overlaps, and invalid matches are dropped:
    IP octets must be at most 255, cards need 12 to 19 digits that pass the Luhn check, and phone
    numbers need 9 to 15 digits. Spans of different kinds may overlap. CRF spans are added unless
    contained in a base span, and go through the same validation. `TAGGED_CARD` is validated as a
    card, since shape alone cannot distinguish a card number from a serial number.

    Null or empty texts have no spans. Spans are sorted by start offset, with ties going to base
    kinds in `BASE_PATTERNS` order. Duplicate rows get identical results, empty input gives empty
    output, and an existing ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        spans_by_text = tagger.spans(texts)
        return [[spans_by_text.get(text_idx, []) for text_idx in range(len(texts))]]

    return with_computed_columns(
        docs, sanitise_text(text_column), detect_batch, f"spans {SPANS_TYPE}"
    )


def mask_personal_data(
    docs: DataFrame, tagger: PersonalDataTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. "[EMAIL]".

    Overlapping spans are merged and take the first span's kind. Texts without spans (including
    nulls) and all other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> Columns:
        masked = {
            i: _mask_spans(texts[i].as_py(), spans)
            for i, spans in tagger.spans(texts).items()
        }
        return [list(map(masked.get, range(len(texts))))]

    masked_column = temp_column_name()
    masked_df = with_computed_columns(
        docs, sanitise_text(text_column), mask_batch, f"{masked_column} string"
    )
    return masked_df.withColumn(
        text_column, F.coalesce(masked_column, column(text_column))
    ).drop(masked_column)


def is_valid_for_kind(kind: str, value: str) -> bool:
    """Return whether `value` is valid for `kind`. Kinds without a validation rule always pass."""
    if kind == "ip":
        octets = regex.findall("[1-9][0-9]*", value)
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [
        int(character) for character in reversed(value) if character in string.digits
    ]
    if kind in ("card", TAGGED_CARD):
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _split_into_examples(
    text: str, spans: list[dict]
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield each line of a labelled text with its spans, using relative offsets. Long lines are
    split further, but only at least `CONTEXT_RADIUS` words away from any span."""
    word_bounds = np.array(
        [match.span() for match in regex.finditer(WORD_PATTERN, text)], int
    )
    starts, ends = word_bounds.reshape(-1, 2).T
    word_span_ids = np.full(len(starts), -1)
    can_split = np.ones(len(starts), bool)
    for span_id, span in enumerate(spans):
        first_word = ends.searchsorted(span["start"], "right")
        end_word = starts.searchsorted(span["end"])
        (
            word_span_ids[first_word:end_word],
            can_split[max(first_word - CONTEXT_RADIUS, 0) : end_word + CONTEXT_RADIUS],
        ) = (span_id, False)
    first_word = 0
    for next_word, end in enumerate(ends.tolist(), 1):
        is_line_end = next_word == len(starts) or "\n" in text[end : starts[next_word]]
        if is_line_end or (
            next_word - first_word >= EXAMPLE_WORDS and can_split[next_word]
        ):
            start, span_ids = int(starts[first_word]), np.unique(
                word_span_ids[first_word:next_word]
            )
            example_spans = [spans[span_id] for span_id in span_ids[span_ids >= 0]]
            relative_spans = [
                (s["kind"], max(s["start"] - start, 0), s["end"] - start)
                for s in example_spans
            ]
            yield text[start:end], relative_spans
            first_word = next_word


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, pattern in BASE_PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = regex.finditer(pattern, text)
            yield from (
                Span(kind, *m.span(), True)
                for m in matches
                if is_valid_for_kind(kind, m[0])
            )


def _drop_contained_spans(base_spans: list[Span], candidates: list[Span]) -> list[Span]:
    starts, ends = np.array(
        [(-1, -1), *sorted((span.start, span.end) for span in base_spans)]
    ).T
    max_ends = np.maximum.accumulate(ends)
    return [
        s
        for s in candidates
        if max_ends[starts.searchsorted(s.start, "right") - 1] < s.end
    ]


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
