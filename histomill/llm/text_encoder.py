"""Text encoders that wrap the tokenizers library and avoid redundant tokenisation."""

import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from histomill.functions.arrow import flatten_binary
from histomill.llm.piece_cache import Encoded, PieceCache
from histomill.llm.words import Words, as_list, as_strings, lengths_to_offsets

# Tokenizer calls are expensive enough to justify a 128 MB cache per worker.
CACHE_SLOT_BITS = 21

# Cased Latin, Greek and Cyrillic letters.
_LETTERS = "".join(
    c for c in map(chr, range(0x500)) if c.isalpha() and c.lower() != c.upper()
)


class TextEncoder:
    """Encodes whole texts one at a time, because the library's batch API would use every core."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token ids of each text, without adding special tokens."""
        return _concat_encodings(map(self._ids, as_list(texts)))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster for tokenizers that discard whitespace.

    Texts are split into words, then split again before any punctuation that the tokenizer treats
    as a word boundary. The pieces are cached, so they are rarely encoded twice. Alphabetic pieces
    go directly to the tokenizer's model if normalisation and pre-tokenisation amount to a
    per-character mapping. The tokenizer is probed to determine which of these optimisations apply.
    """

    def __init__(self, spec: str):
        super().__init__(spec)
        if not all(
            self._is_border("It's", f"{space}two", "two") for space in string.whitespace
        ):
            raise ValueError("The ids of this tokenizer depend on white space")
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._ends_word = bytearray(256)
        for punct in set(string.punctuation).difference(*added_tokens):
            suffixes = [punct, punct * 2, f"{punct}s", f"{punct}on", f"{punct}1"]
            self._ends_word[ord(punct)] = all(
                self._is_border("Word", s, s) for s in suffixes
            )
        self._spellings = (
            {} if any(map(str.isalpha, added_tokens)) else self._letter_spellings()
        )
        # Lookup table indexed by the last two UTF-8 bytes of a text.
        self._ends_in_letter = np.zeros((256, 256), bool)
        for code_point in self._spellings:
            self._ends_in_letter[..., *chr(code_point).encode()] = True
        self._cache = PieceCache(self._encode_pieces, CACHE_SLOT_BITS)

    def encode(self, texts: pa.Array) -> Encoded:
        words = Words(texts)
        data, word_offsets = flatten_binary(words.strings)
        punct_indices = np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(self._ends_word), bool)
        )
        split_offsets = (
            punct_indices[
                self._ends_in_letter[data[punct_indices], data[punct_indices + 1]]
            ]
            + 2
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_offsets] = is_boundary[word_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        text_offsets = piece_offsets.searchsorted(word_offsets[words.offsets])
        return self._cache.encode(as_strings(data, piece_offsets), text_offsets)

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        if not self._spellings:
            return _concat_encodings(map(self._ids, pieces))
        is_alphabetic = re.compile(f"[{''.join(map(chr, self._spellings))}]+").fullmatch
        tokenize = self.tokenizer.model.tokenize
        normalised_pieces = " ".join(pieces).translate(self._spellings).split(" ")
        return _concat_encodings(
            (
                [token.id for token in tokenize(normalised)]
                if is_alphabetic(piece)
                else self._ids(piece)
            )
            for piece, normalised in zip(pieces, normalised_pieces)
        )

    def _is_border(self, word: str, suffix: str, standalone_suffix: str) -> bool:
        return self._ids(word + suffix) == self._ids(word) + self._ids(
            standalone_suffix
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter's code point to its form after normalisation and pre-tokenisation.

        Returns an empty mapping if alphabetic words are split or not mapped letter by letter.
        """

        def preprocess(word: str) -> list[str]:
            normaliser = self.tokenizer.normalizer
            pre_tokenizer = self.tokenizer.pre_tokenizer
            word = normaliser.normalize_str(word) if normaliser else word
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
                if pre_tokenizer
                else [word]
            )

        char_map = {
            ord(c): pieces[0] for c in _LETTERS if len(pieces := preprocess(c)) == 1
        }
        probe = "".join(map(chr, [*char_map, *reversed(char_map)]))
        return char_map if preprocess(probe) == [probe.translate(char_map)] else {}


def _concat_encodings(encodings: Iterable[list[int]]) -> Encoded:
    ids, lengths = [], []
    for encoding in encodings:
        ids += encoding
        lengths.append(len(encoding))
    return np.fromiter(ids, np.int32, len(ids)), lengths_to_offsets(lengths)
