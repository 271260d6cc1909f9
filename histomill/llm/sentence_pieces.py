"""SentencePiece BPE encoding and decoding, using vectorised merge rounds on flat symbol arrays."""

import itertools
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from histomill.functions.arrow import Columns, flatten_binary
from histomill.llm.frames import (
    READ_AHEAD_BYTES,
    column,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.piece_cache import Encoded, PieceCache
from histomill.llm.words import (
    as_strings,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)

# The marker that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"

# Piece type enum values from the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Each round applies one merge per word, so the cost is quadratic in word length. Words longer than
# this are merged one window at a time.
WINDOW_SYMBOLS = 1024

CACHE_SLOT_BITS = 19

_NO_MERGE = np.iinfo(np.int32).max


class Piece(NamedTuple):
    """A vocabulary entry. Merges with higher scores are applied first."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


class PieceBpe:
    """A BPE tokenizer with byte fallback whose ids and decoded text match SentencePiece.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus `n_ids`.
    """

    def __init__(self, pieces: Sequence[Piece], unknown_text: str = " ⁇ "):
        self.n_ids = len(pieces)
        self._kinds = np.array([*(piece.kind for piece in pieces), CONTROL], np.int8)
        self._spellings = pa.array(
            [*(_piece_to_bytes(piece, unknown_text) for piece in pieces), b""],
            pa.large_binary(),
        )
        self.byte_lengths = pc.binary_length(self._spellings).to_numpy()
        byte_vocab = {
            piece.text: n for n, piece in enumerate(pieces) if piece.kind == BYTE
        }
        self._byte_ids = np.array(
            [byte_vocab[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        vocab = {
            p.text.replace(SPACE_MARK, " "): n
            for n, p in enumerate(pieces)
            if p.kind == NORMAL
        }
        if any(" " in text.lstrip(" ") for text in vocab):
            raise ValueError("Pieces that reach across words are not supported")
        self._n_characters = np.array([*(len(piece.text) for piece in pieces), 1])
        char_ids = {ord(text): n for text, n in vocab.items() if len(text) == 1}
        self._symbols = self.n_ids + np.arange(
            max(char_ids, default=0) + 1, dtype=np.int32
        )
        self._symbols[list(char_ids)] = list(char_ids.values())

        oov_symbols = {
            c: self.n_ids + ord(c) for text in vocab for c in text if c not in vocab
        }
        symbols = vocab | oov_symbols
        merges = {
            symbols[text[:split]] << 32 | symbols[text[split:]]: merged_id
            for text, merged_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(list(merges.values()), np.int32)
        _, ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)
        self._ranks = np.append(ranks[self._merged], _NO_MERGE).astype(np.int32)
        bigrams = {
            symbols[a] << 32 | symbols[b]
            for text in vocab
            for a, b in itertools.pairwise(text)
        }
        self._joints = pd.Index(sorted(bigrams), np.int64)

    @classmethod
    def from_file(cls, path: str) -> "PieceBpe":
        """Load a BPE ``.model`` file. It must use byte fallback and no text normalisation."""
        with open(path, "rb") as file:
            fields = list(_fields(file.read()))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        pieces = [
            Piece(
                e[1].decode(),
                *struct.unpack("<f", e.get(2, bytes(4))),
                e.get(3, NORMAL),
            )
            for e in entries
        ]
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3, 5)
        )
        requirements = {
            "the model type BPE": trainer.get(3) == 2,
            "byte fallback": trainer.get(35),
            "spaces before words": not trainer.get(24) and normaliser.get(5, 1),
            "a space before the text": normaliser.get(3, 1),
            "all white space kept": not normaliser.get(4, 1),
            "no character map": not normaliser.get(2) and not denormaliser.get(2),
            "no user-defined pieces": {p.kind for p in pieces}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} is not supported; a model needs {', '.join(unmet)}"
            )
        return cls(pieces, *([trainer[44].decode()] if 44 in trainer else []))

    def encode(self, texts: pa.Array, cache: PieceCache | None = None) -> Encoded:
        """Encode texts to token ids. A `cache` of `encode_words` avoids re-merging common words."""
        prefixed = pc.replace_substring(with_leading_space(texts), SPACE_MARK, " ")
        data, text_offsets = flatten_binary(prefixed)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        cache = cache or PieceCache(self.encode_words, slot_bits=1)
        return cache.encode(
            as_strings(data, offsets), offsets.searchsorted(text_offsets)
        )

    def encode_words(self, words: list[str]) -> Encoded:
        """Encode words to token ids. The words must already include their leading spaces."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        mapped = self._symbols.take(code_points, mode="clip")
        symbols = np.where(
            code_points < len(self._symbols), mapped, code_points + self.n_ids
        )
        word_offsets = lengths_to_offsets(list(map(len, words)))

        # A character bigram that occurs in no piece can never merge, so split words there too.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._joints.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged, counts = self._merge_words(symbols, np.diff(boundaries))
        return self._with_fallback(
            merged, lengths_to_offsets(counts)[boundaries.searchsorted(word_offsets)]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode `Encoded` ids to texts, stripping the leading space added by encoding.

        Control ids and out-of-range ids produce no output. Each invalid UTF-8 byte is replaced
        with U+FFFD.
        """
        ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        data, byte_offsets = flatten_binary(self._spellings.take(ids))
        kinds = self._kinds[ids]
        text_offsets = byte_offsets[offsets]
        # A multi-byte character cannot span a control token.
        boundaries = np.union1d(text_offsets, byte_offsets[:-1][kinds == CONTROL])
        parts = [
            _decode_utf8(data[start:end])
            for start, end in itertools.pairwise(boundaries.tolist())
        ]
        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        starts_with_normal = (
            kinds[byte_offsets.searchsorted(starts, "right") - 1] == NORMAL
        )
        for i in boundaries.searchsorted(starts[starts_with_normal]).tolist():
            parts[i] = parts[i].removeprefix(" ")
        parts_by_text = pa.ListArray.from_arrays(
            boundaries.searchsorted(text_offsets), pa.array(parts, "string")
        )
        return pc.binary_join(parts_by_text, "")

    def _merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply all merges to words of any length, and return the symbols and per-word counts."""
        is_long = lengths > WINDOW_SYMBOLS
        if not is_long.any():
            return self._merge_in_rounds(symbols, lengths)
        counts = np.empty_like(lengths)
        starts = lengths_to_offsets(lengths)
        merged_short, counts[~is_long] = self._merge_in_rounds(
            symbols[~is_long.repeat(lengths)], lengths[~is_long]
        )
        spans = zip(starts[:-1][is_long], starts[1:][is_long])
        merged_long = [
            self._merge_in_windows(symbols[start:end], WINDOW_SYMBOLS)
            for start, end in spans
        ]
        counts[is_long] = list(map(len, merged_long))
        merged = np.empty(counts.sum(), np.int32)
        long_mask = is_long.repeat(counts)
        merged[~long_mask], merged[long_mask] = merged_short, np.concatenate(
            merged_long
        )
        return merged, counts

    def _merge_in_rounds(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge all words at once in vectorised rounds, with the same output as `_merge_words`.

        Each symbol tracks the merge table index of the pair it forms with the next symbol, or -1.
        Each round merges the leftmost lowest-rank pair in every word, then compacts the arrays by
        dropping consumed symbols and words with no merges left.
        """
        symbols = symbols.copy()
        active_words = np.arange(len(lengths))
        starts = lengths_to_offsets(lengths)
        pair_ids = np.append(
            self._pairs.get_indexer(_pair_keys(symbols[:-1], symbols[1:])), -1
        )
        pair_ids[starts[1:] - 1] = -1
        output_offsets = starts[:-1]
        counts = np.empty_like(lengths)
        result = np.full_like(symbols, -1)
        while len(active_words):
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            rank_keys = self._ranks[pair_ids].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            min_keys = np.minimum.reduceat(rank_keys, starts[:-1])
            is_done = min_keys >> 32 == _NO_MERGE
            keep_mask = ~is_done.repeat(lengths)
            if is_done.any():
                done_words = active_words[is_done]
                sizes = lengths[is_done]
                counts[done_words] = sizes
                result[
                    output_offsets[done_words].repeat(sizes)
                    + get_segment_positions(sizes)
                ] = symbols[~keep_mask]
            left_pos = min_keys[~is_done] & 0xFFFFFFFF
            symbols[left_pos], keep_mask[left_pos + 1] = (
                self._merged[pair_ids[left_pos]],
                False,
            )
            pos_in_word = left_pos - starts[:-1][~is_done]

            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            active_words = active_words[~is_done]
            lengths = lengths[~is_done] - 1
            starts = lengths_to_offsets(lengths)
            merged_pos = starts[:-1] + pos_in_word
            pair_ids[merged_pos] = -1
            changed_pos = np.append(
                merged_pos[pos_in_word > 0] - 1, merged_pos[pos_in_word < lengths - 1]
            )
            keys = _pair_keys(symbols[changed_pos], symbols[changed_pos + 1])
            pair_ids[changed_pos] = self._pairs.get_indexer(keys)
        return result[result >= 0], counts

    def _merge_in_windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge the symbols of one long word using overlapping windows.

        A piece sequence is a word's encoding if and only if each adjacent pair is the encoding of
        its own text. Windows can therefore be concatenated when they agree on the piece where
        they overlap. If they disagree, retry with double the window width.
        """

        @lru_cache(maxsize=64)
        def merge_window(window: bytes) -> np.ndarray:
            window_symbols = np.frombuffer(window, symbols.dtype)
            return self._merge_in_rounds(
                window_symbols, np.array([len(window_symbols)])
            )[0]

        chunks, start, overlap_symbol = [], 0, None
        while True:
            merged = merge_window(symbols[start : start + width].tobytes())
            if overlap_symbol is not None and merged[0] != overlap_symbol:
                return self._merge_in_windows(symbols, 2 * width)
            if start + width >= len(symbols):
                return np.concatenate([*chunks, merged])
            if len(merged) < 2:
                return self._merge_in_windows(symbols, 2 * width)
            chunks.append(merged[: len(merged) * 7 // 8])
            overlap_symbol = merged[len(chunks[-1])]
            start += self._n_characters.take(chunks[-1], mode="clip").sum()

    def _with_fallback(self, symbols: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Replace out-of-vocabulary characters with the token ids of their UTF-8 bytes."""
        is_oov = symbols >= self.n_ids
        code_points = symbols[is_oov] - self.n_ids
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = symbols[get_segment_ids(sizes)]
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids >= self.n_ids] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(sizes)[offsets]


def encode_pieces(
    docs: DataFrame,
    model: PieceBpe,
    text_column: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add each text's token ``ids`` and token count ``n_tokens``, without a shuffle.

    With `and_decode`, the same pass also adds ``decoded``, as `decode_pieces` would. This equals
    the input text, except that U+2581 is replaced with a space.

    Null or empty texts produce no ids. BOS and EOS tokens are not added, their literal names are
    encoded as plain text, and texts are never truncated. Merges with equal scores are applied
    leftmost first. Duplicate rows get the same result, empty input returns no rows, and existing
    columns with the same names as output columns are overwritten.
    """
    # Workers reuse their copy of a broadcast value across tasks, so it can hold the word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def encode_batch(texts: pa.Array) -> Columns:
        cache = worker_state.value.setdefault(
            "words", PieceCache(model.encode_words, CACHE_SLOT_BITS)
        )
        ids, offsets = model.encode(texts, cache)
        columns = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            np.diff(offsets),
        ]
        return [*columns, model.decode(ids, offsets)] if and_decode else columns

    schema = "ids array<int>, n_tokens long" + ", decoded string" * and_decode
    return with_computed_columns(
        docs, sanitise_text(text_column), encode_batch, schema, READ_AHEAD_BYTES
    )


def decode_pieces(
    rows: DataFrame, model: PieceBpe, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column by applying `PieceBpe.decode` to each row's token ids.

    Null ids produce no output, and a null or empty array decodes to an empty string. Rows are
    independent, empty input returns no rows, and an existing ``decoded`` column is overwritten.
    """

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return [
            model.decode(
                ids,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        ]

    id_lists = column(ids_column).try_cast("array<int>")
    return with_computed_columns(
        rows, id_lists, decode_batch, "decoded string", READ_AHEAD_BYTES
    )


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space (SentencePiece's dummy prefix) to each non-empty text."""
    spaces = pc.if_else(pc.equal(texts, ""), "", " ")
    return pc.binary_join_element_wise(spaces, texts, "")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _piece_to_bytes(piece: Piece, unknown_text: str) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    text_by_kind = {
        NORMAL: piece.text.replace(SPACE_MARK, " "),
        UNKNOWN: unknown_text,
        CONTROL: "",
    }
    return text_by_kind[piece.kind].encode()


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream, 0)) << 7

    for first_byte in stream:
        number, wire_type = divmod(read_varint(first_byte), 8)
        size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream, 0))
        yield number, bytes(itertools.islice(stream, size)) if wire_type else size
