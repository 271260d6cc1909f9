"""Vectorised tokenisation of text batches. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from histomill.functions.arrow import flatten_binary, unflatten_binary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """Word offsets into `data`, the concatenated UTF-8 bytes of a batch of texts.

    Text ``i`` starts at byte ``text_offsets[i]`` and contains words ``offsets[i]:offsets[i + 1]``.
    Word ``j`` spans bytes ``starts[j]:ends[j]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_binary(texts)
        self._in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = self.starts.searchsorted(self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def strings(self) -> pa.StringArray:
        """All words in order."""
        return as_strings(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return get_segment_ids(self.counts)

    @property
    def distinct(self) -> pa.StringArray:
        """The vocabulary of distinct words."""
        return self._coded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._coded.indices.to_numpy().astype(np.int64)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum word values per text, given one value for each word in `distinct`."""
        return segment_sums(np.asarray(vocab_values, np.int64)[self.ids], self.offsets)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return unflatten_binary(data, offsets).view(pa.string())


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum segments along axis 0, which `offsets` must fully cover. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def word_shapes(words: pa.Array, max_run: int) -> pa.StringArray:
    """Map words to shapes: ``X`` for uppercase letters, ``x`` for other letters, ``d`` for digits.

    Other ASCII characters are unchanged, and the rest become ``~``. Runs of the same shape
    character are truncated to `max_run`: with 2, "Müller-1984" becomes "Xxx-dd".
    """
    joined = flatten_binary(words)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    lengths = pc.utf8_length(words).to_numpy()
    is_present = np.bincount(code_points, minlength=1) > 0
    class_lookup = np.zeros(len(is_present), np.uint8)
    class_lookup[is_present] = [
        ord(_character_class(chr(code))) for code in np.flatnonzero(is_present)
    ]
    shapes = class_lookup[code_points]
    offsets = lengths_to_offsets(lengths)
    is_repeat = np.zeros(len(shapes) + 1, bool)
    is_repeat[1:-1] = shapes[1:] == shapes[:-1]
    is_repeat[offsets] = False
    exceeds_max_run = is_repeat.copy()
    for lag in range(1, max_run):
        exceeds_max_run[lag:] &= is_repeat[:-lag]
    keep_indices = np.flatnonzero(~exceeds_max_run[:-1])
    return as_strings(shapes[keep_indices], keep_indices.searchsorted(offsets))


def _character_class(character: str) -> str:
    if character.isalpha():
        return "X" if character.isupper() else "x"
    if character.isdigit():
        return "d"
    return character if character.isascii() else "~"
