"""Run a recurrent network over full texts by processing chunks in parallel.

Processing a long text sequentially, one byte per step, would be very slow. Instead, each text is
split into chunks and the hidden state at each boundary is estimated from the surrounding bytes.
Chunks whose initial state differs from their neighbour's final state are rerun from that state.
Once all boundaries converge, the result matches a single pass over the full text, regardless of
the network's long-range dependencies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from histomill.functions.arrow import flatten_binary
from histomill.llm.gru import PADDING, ByteGru
from histomill.llm.words import (
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    segment_sums,
)

STRETCH_BYTES, GUESS_BYTES = 512, 80

# Convergence threshold: the maximum per-unit difference between hidden states, which lie in [-1, 1].
STATE_TOLERANCE = 1e-4

_STRETCHES_AT_ONCE, _BLOCK_MULTIPLE = 256, 16


def predict_mean_probabilities(network: ByteGru, texts: pa.Array) -> np.ndarray:
    """Return each text's class probabilities, averaged over all of its bytes."""
    data, offsets = flatten_binary(texts)
    n_bytes = np.diff(offsets)
    n_chunks = -(-n_bytes // STRETCH_BYTES)
    text_ids = get_segment_ids(n_chunks)
    chunk_positions = get_segment_positions(n_chunks)
    starts = offsets[text_ids] + STRETCH_BYTES * chunk_positions
    text_ends = offsets[text_ids + 1]
    lengths = np.minimum(text_ends - starts, STRETCH_BYTES)

    initial_states = network.first_state(len(text_ids))
    final_states = network.first_state(len(text_ids))
    continuation_ids = np.flatnonzero(chunk_positions)
    for batch in _blocks(continuation_ids):
        boundaries = starts[batch]
        left_context = extract_padded_windows(
            data, boundaries - GUESS_BYTES, boundaries, GUESS_BYTES
        )
        right_context = extract_padded_windows(
            data, boundaries, text_ends[batch], GUESS_BYTES
        )
        initial_states[0, batch], initial_states[1, batch - 1] = network.state_between(
            left_context, right_context
        )

    sums = np.empty((len(text_ids), len(network.weights["bias"])))
    pending_ids = np.arange(len(text_ids))
    while len(pending_ids):
        for batch in _blocks(pending_ids[np.argsort(-lengths[pending_ids])]):
            tokens = extract_padded_windows(
                data, starts[batch], text_ends[batch], lengths[batch].max()
            )
            probabilities, final_states[:, batch] = network.read(
                tokens, initial_states.take(batch, axis=1)
            )
            sums[batch] = probabilities.sum(axis=0, dtype=float).T
        updated_states = np.zeros_like(initial_states)
        updated_states[0, continuation_ids] = final_states[0, continuation_ids - 1]
        updated_states[1, continuation_ids - 1] = final_states[1, continuation_ids]
        pending_ids = np.flatnonzero(
            np.abs(updated_states - initial_states).max(axis=(0, 2)) > STATE_TOLERANCE
        )
        initial_states[:, pending_ids] = updated_states[:, pending_ids]
    return (
        segment_sums(sums, lengths_to_offsets(n_chunks))
        / np.maximum(n_bytes, 1)[:, None]
    )


def extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return `size`-byte windows at `starts`, padded from `ends` on, shaped (position, window)."""
    positions = starts + np.arange(size)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _blocks(chunk_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of chunk indices, edge-padded to a multiple of `_BLOCK_MULTIPLE`.

    Without padding, the remainder rows of a matrix product may be rounded differently.
    """
    for start in range(0, len(chunk_ids), _STRETCHES_AT_ONCE):
        batch = chunk_ids[start : start + _STRETCHES_AT_ONCE]
        yield np.pad(batch, (0, -len(batch) % _BLOCK_MULTIPLE), "edge")
