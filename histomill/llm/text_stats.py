"""Exact word, symbol and repetition counts over whole texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from histomill.functions.arrow import flatten_binary
from histomill.llm.words import Words, segment_sums, word_shapes

SYMBOLS = "#*$%&|<>"

REPETITION_STATS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, top_word_count long"
)
STYLE_STATS_SCHEMA = (
    "n_marks long, n_plain_words long, n_upper_words long, n_stutters long"
)

# Word shape typical of prose: letters, with optional joiners and ordinary surrounding punctuation.
_PLAIN_SHAPE_PATTERN = r"""^["'(~]?[Xx]+(['~-][Xx]+)*["')~]?[.,;:!?~]?["')~]?$"""


def compute_repetition_stats(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute the `REPETITION_STATS_SCHEMA` columns for each text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in `SYMBOLS`.
    Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts lines that
    duplicate an earlier one. ``n_repeat_words`` counts words covered by a word trigram that occurs
    at least twice in the text.
    """
    n_lines, n_distinct_lines = _count_lines(texts)
    text_word_ids, keys = _factorise(words.texts * len(words.distinct) + words.ids)
    text_ids = keys // max(len(words.distinct), 1)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_ids, np.bincount(text_word_ids))
    return [
        words.counts,
        words.total(pc.utf8_length(words.distinct)),
        words.total(_count_characters(SYMBOLS, words.distinct)),
        n_lines - n_distinct_lines,
        segment_sums(_in_repeated_window(text_word_ids), words.offsets),
        n_lines,
        np.bincount(text_ids, minlength=len(texts)),
        top_word_count,
    ]


def compute_style_stats(words: Words) -> list[np.ndarray]:
    """Compute the `STYLE_STATS_SCHEMA` columns: counts of punctuation marks, plain words,
    uppercase words and consecutively repeated words."""
    shapes = word_shapes(words.distinct, 2).dictionary_encode()
    is_plain = pc.match_substring_regex(shapes.dictionary, _PLAIN_SHAPE_PATTERN)
    is_upper = pc.match_substring_regex(shapes.dictionary, "^[^x]*XX[^x]*$")
    return [
        words.total(_count_characters(string.punctuation, words.distinct)),
        words.total(is_plain.take(shapes.indices)),
        words.total(is_upper.take(shapes.indices)),
        segment_sums(flag_consecutive_repeats(words), words.offsets),
    ]


def flag_consecutive_repeats(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    is_repeat = np.zeros(len(words.ids), bool)
    is_repeat[1:] = (words.ids[1:] == words.ids[:-1]) & (
        words.texts[1:] == words.texts[:-1]
    )
    return is_repeat


def _count_characters(characters: str, strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(strings)
    match_table = bytes(chr(byte) in characters for byte in range(256))
    return segment_sums(
        np.frombuffer(data.tobytes().translate(match_table), bool), offsets
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    text_ids = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_ids = lines.dictionary_encode().indices.filter(has_word).to_numpy()
    distinct_line_text_ids = np.unique(text_ids * len(lines) + line_ids) // len(lines)
    return tuple(
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, distinct_line_text_ids)
    )


def _in_repeated_window(text_word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram.

    Ids are not shared between texts, so a trigram that crosses a text boundary is always unique.
    """
    bigram_ids, _ = _factorise(
        text_word_ids[:-2] * len(text_word_ids) + text_word_ids[1:-1]
    )
    trigram_ids, _ = _factorise(bigram_ids * len(text_word_ids) + text_word_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_covered = np.zeros(len(text_word_ids), bool)
    for shift in range(3):
        is_covered[repeat_starts + shift] = True
    return is_covered


def _factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning the integer codes and the distinct keys they index."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()
