"""Cache the token IDs of text pieces so that repeated pieces rarely need re-encoding."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from histomill.functions.arrow import flatten_binary, unflatten_binary
from histomill.llm.words import as_list, lengths_to_offsets

# Each slot takes 64 bytes. Pieces that exceed either limit are rare and bypass the cache.
MAX_PIECE_BYTES, MAX_PIECE_IDS = 23, 9

# Odd multipliers for hashing the three 64-bit words of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# The concatenated int32 token IDs of a batch of texts, and the offsets of the text boundaries.
Encoded = tuple[np.ndarray, np.ndarray]


class PieceCache:
    """A fixed-size, direct-mapped cache of `encode` results with vectorised lookups.

    Each piece hashes to one of ``2 ** slot_bits`` slots and evicts any existing entry. Slots store
    the full key, so hash collisions never cause false hits.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], slot_bits: int):
        self._encode = encode
        self._slot_bits = slot_bits

    def encode(self, pieces: pa.StringArray, text_offsets: np.ndarray) -> Encoded:
        """Encode a batch in which text ``i`` is ``pieces[text_offsets[i]:text_offsets[i + 1]]``."""
        dict_array = pieces.dictionary_encode()
        keys, key_fits = _pack_rows(
            *flatten_binary(dict_array.dictionary), MAX_PIECE_BYTES
        )
        hashes = keys.view(np.uint64) @ _HASH_MULTIPLIERS
        slots = (
            (hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[0] >> 64 - self._slot_bits
        ).view(np.int64)
        keys = keys.view(np.int32)
        entries = self._table.take(slots, axis=0)
        is_hit = key_fits & (entries[:, : keys.shape[1]] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        ids, lengths = _unpack_rows(entries[hits, keys.shape[1] :])
        if len(misses):
            new_ids, new_offsets = self._encode(
                as_list(dict_array.dictionary.take(misses))
            )
            values, value_fits = _pack_rows(new_ids, new_offsets, MAX_PIECE_IDS)
            is_cacheable = value_fits & key_fits[misses]
            self._table[slots[misses[is_cacheable]]] = np.hstack(
                [keys[misses], values]
            )[is_cacheable]
            ids = np.append(ids, new_ids)
            lengths = np.append(lengths, np.diff(new_offsets))

        inverse_order = np.empty(len(keys), np.int32)
        inverse_order[np.append(hits, misses)] = np.arange(len(keys))
        encoded_pieces = unflatten_binary(
            ids, lengths_to_offsets(lengths) * ids.itemsize
        )
        data, offsets = flatten_binary(
            encoded_pieces.take(inverse_order.take(dict_array.indices.to_numpy()))
        )
        return (
            data.view(np.int32),
            offsets[text_offsets].astype(np.int64) // ids.itemsize,
        )

    @cached_property
    def _table(self) -> np.ndarray:
        width = (MAX_PIECE_BYTES + 1) // 4 + MAX_PIECE_IDS + 1
        return np.zeros((1 << self._slot_bits, width), np.int32)


def _pack_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return segments zero-padded to `width` plus a length column, and a mask of those that fit."""
    lengths = np.diff(offsets)
    fits = lengths <= width
    rows = np.zeros((len(lengths), width + 1), values.dtype)
    rows[:, width] = lengths * fits
    rows[np.arange(width + 1, dtype=rows.dtype) < rows[:, width:]] = values[
        fits.repeat(lengths)
    ]
    return rows, fits


def _unpack_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and segment lengths of rows built by `_pack_rows`."""
    return rows[np.arange(rows.shape[1]) < rows[:, -1:]], rows[:, -1]
