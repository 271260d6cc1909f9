"""Byte-level BPE encoding and decoding of a corpus, with merges on contiguous rank arrays."""

import copy
import heapq
import itertools
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from histomill.functions.arrow import Columns, flatten_binary
from histomill.llm.frames import (
    READ_AHEAD_BYTES,
    column,
    sanitise_text,
    with_computed_columns,
)
from histomill.llm.piece_cache import Encoded, PieceCache
from histomill.llm.words import as_strings, is_space, lengths_to_offsets

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross the word boundaries it sets.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 256

# Vectorised merging is cheap, so 32 MB of cache per worker is enough.
CACHE_SLOT_BITS = 19

_NO_MERGE = np.iinfo(np.int32).max
_NO_TOKEN = -1

# One sample per character class: letter, number and punctuation. The fourth class is whitespace.
_CLASS_SAMPLES = "a1!"

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


class ByteBpe:
    """A byte-level BPE tokenizer whose ids and decoded texts match the tokenizers library."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        added_tokens: dict[str, int],
    ):
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._pair_keys = pd.Index(list(ranks), np.int64)
        self._pair_ranks = np.array([*ranks.values(), _NO_MERGE], np.int32)
        self._added = dict(
            sorted(added_tokens.items(), key=lambda token: -len(token[0]))
        )
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        alphabet_set = set(alphabet)
        token_bytes = [b""] * (max(*vocabulary.values(), *added_tokens.values()) + 2)
        for token, token_id in (vocabulary | added_tokens).items():
            if alphabet_set.issuperset(token):
                token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
            else:
                token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.byte_lengths = pc.binary_length(self._spellings).to_numpy()
        self._classes: dict[int, int] = {}

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a ``tokenizer.json``, ignoring its truncation, padding and post-processing."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported))
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
            or any(regex.search(r"\S\s", t["content"]) for t in added)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            model["vocab"], merges, {token["content"]: token["id"] for token in added}
        )

    def without_added_tokens(self) -> "ByteBpe":
        """Return a copy of the tokenizer that encodes added tokens as plain text."""
        tokenizer = copy.copy(self)
        tokenizer._added = {}
        return tokenizer

    def encode(self, texts: list[str]) -> Encoded:
        """Encode each text as token ids. Added tokens found in a text map to their own ids."""
        words, text_offsets = self._split(texts)
        data, offsets = flatten_binary(words)
        # Each token is stored at its first byte; a trailing sentinel is the boundary of every word.
        tokens = np.append(self._byte_ids[data], np.int32(_NO_TOKEN))
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_added = pc.is_in(words, pa.array(self._added.keys(), pa.string()))
        for word_idx in pc.indices_nonzero(is_added).to_numpy():
            tokens[starts[word_idx] : offsets[word_idx + 1]] = _NO_TOKEN
            tokens[starts[word_idx]], lengths[word_idx] = (
                self._added[words[word_idx].as_py()],
                1,
            )
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(tokens, starts[is_short], lengths[is_short])
        if not is_short.all():
            self._merge_long(tokens, starts[~is_short], lengths[~is_short])
        token_positions = np.flatnonzero(tokens != _NO_TOKEN)
        return tokens[token_positions], token_positions.searchsorted(text_offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode `Encoded` ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, byte_offsets = flatten_binary(token_bytes)
        spans = itertools.pairwise(byte_offsets[offsets].tolist())
        return [str(data[start:end], "utf-8", "replace") for start, end in spans]

    def _split(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """Pre-tokenize a batch, returning all its words and the byte offsets of the texts.

        Apart from contractions, `SPLIT_PATTERN` splits where the character class changes (except
        after a space) and before the last character of a whitespace run. These rules are
        vectorised over the whole batch.
        """
        joined = "".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        class_lookup = np.minimum(np.bincount(code_points), 1).astype(np.int8)
        distinct_points = np.flatnonzero(class_lookup).tolist()
        self._classes |= {
            cp: _get_char_class(cp) for cp in distinct_points if cp not in self._classes
        }
        class_lookup[distinct_points] = list(map(self._classes.get, distinct_points))
        classes = class_lookup[code_points]
        is_word_start = np.zeros(len(code_points) + 1, bool)
        is_word_start[text_offsets] = True
        class_changes = (classes[1:] != classes[:-1]) & ~is_word_start[1:-1]
        is_word_start[1:-1] |= class_changes & (code_points[:-1] != 0x20)
        is_word_start[:-2] |= class_changes & (classes[:-1] == len(_CLASS_SAMPLES))

        fallback_pattern = "|".join(map(regex.escape, ["'", *self._added]))
        matches = regex.finditer(fallback_pattern, joined, overlapped=True)
        fallback_rows = (
            text_offsets.searchsorted([match.start() for match in matches], "right") - 1
        )
        fallback_rows = np.unique(fallback_rows).tolist()
        for row, words in zip(
            fallback_rows, self._split_each([texts[row] for row in fallback_rows])
        ):
            is_word_start[text_offsets[row] : text_offsets[row + 1]] = False
            is_word_start[
                text_offsets[row] + lengths_to_offsets(list(map(len, words)))
            ] = True

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return as_strings(data, byte_offsets[is_word_start]), byte_offsets[text_offsets]

    def _split_each(self, texts: list[str]) -> list[list[str]]:
        split_ascii = regex.compile(SPLIT_PATTERN).findall
        split_unicode = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def find_words(text: str) -> list[str]:
            if text.isascii():
                return split_ascii(text)
            # Which characters are letters and numbers depends on the library's Unicode version.
            return [text[start:end] for _, (start, end) in split_unicode(text)]

        word_lists = list(map(find_words, texts))
        added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, self._added)) or '(?!)'})"
        )
        for i in itertools.compress(
            itertools.count(), map(added_pattern.search, texts)
        ):
            parts = added_pattern.split(texts[i])
            word_lists[i] = [
                w for p in parts for w in ([p] if p in self._added else find_words(p))
            ]
        return word_lists

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pair_keys.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply all merges in place, vectorised across words.

        Each word has a row in `bounds` (its token start positions, between two sentinels) and a
        row in `ranks` (the merge rank of each adjacent pair). Each iteration finds the lowest rank
        per row, deletes that boundary and recomputes the two adjacent ranks. Every row then has one
        token fewer, so words that are one byte shorter are appended for the next iteration.
        """
        max_len = int(lengths.max(initial=0))
        sentinel = len(tokens) - 1
        bounds = np.empty((0, max_len + 2), np.int32)
        ranks = np.empty((0, max_len + 1), np.int32)
        for n_parts in range(max_len, 1, -1):
            new_rows = starts[lengths == n_parts, None] + np.arange(
                -1, n_parts + 1, dtype=np.int32
            )
            new_rows[:, [0, -1]] = sentinel
            bounds = np.vstack([bounds, new_rows])
            ranks = np.vstack(
                [ranks, self._ranks(tokens[new_rows[:, :-1]], tokens[new_rows[:, 1:]])]
            )

            best = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(best)), best]
            can_merge = min_ranks != _NO_MERGE
            bounds = bounds[can_merge]
            ranks = ranks[can_merge]
            best = best[can_merge]
            rows = np.arange(len(best))
            tokens[bounds[rows, best]] = self._merged_ids[min_ranks[can_merge]]
            tokens[bounds[rows, best + 1]] = _NO_TOKEN

            keep_mask = np.arange(n_parts + 2) != best[:, None] + 1
            bounds = bounds[keep_mask].reshape(-1, n_parts + 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(-1, n_parts)
            for pair_idx in (best - 1, best):
                pair = (
                    tokens[bounds[rows, pair_idx]],
                    tokens[bounds[rows, pair_idx + 1]],
                )
                ranks[rows, pair_idx] = self._ranks(*pair)

    def _merge_long(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in the same order as `_merge_short`, using a min-heap of ranks."""
        get_rank = dict(zip(self._pair_keys.tolist(), self._pair_ranks.tolist())).get
        merged_ids = self._merged_ids.tolist()
        for start, length in zip(starts.tolist(), lengths.tolist()):
            parts = [*tokens[start : start + length].tolist(), _NO_TOKEN]
            prev_pos = list(range(-1, length))
            next_pos = list(range(1, length + 2))
            ranks = (
                get_rank(left << 32 | right)
                for left, right in itertools.pairwise(parts)
            )
            heap = [
                rank << 32 | pos for pos, rank in enumerate(ranks) if rank is not None
            ]
            heapq.heapify(heap)
            while heap:
                rank, pos = divmod(heapq.heappop(heap), 1 << 32)
                if get_rank(parts[pos] << 32 | parts[next_pos[pos]]) != rank:
                    continue
                parts[pos], parts[next_pos[pos]] = merged_ids[rank], _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (rank := get_rank(parts[left] << 32 | parts[right])) is not None:
                        heapq.heappush(heap, rank << 32 | left)
            tokens[start : start + length] = parts[:-1]


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, text_column: str = "text", and_decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids`` and token count ``n_tokens``, without a shuffle.

    With `and_decode`, the same pass also adds ``decoded``, as `decode_ids` would.

    Null or empty texts produce no ids. No special tokens, truncation or padding are applied.
    Merges of equal rank are applied leftmost first. Duplicate rows get identical results, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    # Workers reuse their copy of a broadcast value, so the cache persists across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def encode_batch(texts: pa.Array) -> Columns:
        cache = worker_state.value.setdefault(
            "cache", PieceCache(bpe.encode, CACHE_SLOT_BITS)
        )
        ids, offsets = cache.encode(*split_at_whitespace(texts))
        columns = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            np.diff(offsets),
        ]
        return [*columns, bpe.decode(ids, offsets)] if and_decode else columns

    schema = "ids array<int>, n_tokens long" + ", decoded string" * and_decode
    return with_computed_columns(
        docs, sanitise_text(text_column), encode_batch, schema, READ_AHEAD_BYTES
    )


def decode_ids(df: DataFrame, bpe: ByteBpe, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ids, including any added tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. Rows are independent, and an existing ``decoded`` column is overwritten.
    """

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        return [
            bpe.decode(
                ids,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        ]

    id_lists = column(ids_column).try_cast("array<int>")
    return with_computed_columns(
        df, id_lists, decode_batch, "decoded string", READ_AHEAD_BYTES
    )


def split_at_whitespace(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a non-whitespace character.

    `SPLIT_PATTERN` always splits there too and has no lookbehind, so each piece encodes the same
    in isolation as in context. Returns the pieces and the index of each text's first piece.
    """
    data, text_offsets = flatten_binary(texts)
    is_whitespace = is_space(data)
    candidates = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    prev_bytes = data[candidates - 2].astype(np.int32) << 8 | data[candidates - 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates[~np.isin(prev_bytes, _UNICODE_SPACE_SUFFIXES)]] = is_split[
        text_offsets
    ] = True
    offsets = np.flatnonzero(is_split)
    return as_strings(data, offsets), offsets.searchsorted(text_offsets)


def _get_char_class(code_point: int) -> int:
    """Return the first `_CLASS_SAMPLES` index that the library groups with this character."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        *(len(split(sample + chr(code_point))) for sample in _CLASS_SAMPLES),
        1,
    ].index(1)


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character mapping used by the vocabulary. Visible characters map to
    themselves, and the rest to consecutive code points from U+0100."""
    substitutes = map(chr, itertools.count(0x100))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
