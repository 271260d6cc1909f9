"""A linear-chain conditional random field (Lafferty et al. 2001) for tagging words line by line."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from histomill.llm.words import Words, word_shapes
from histomill.models.bags import Weights
from histomill.models.optimiser import AdamW, TrainingSettings

# The tag for words outside any entity. It is also the implicit tag before and after each line.
OUTSIDE_TAG = 0

# A word's tag depends on the features of this many words on either side.
CONTEXT_RADIUS = 2
_CONTEXT_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)

# Reserved feature ids for values too rare in training, and for the padding between lines.
_UNKNOWN, _GAP = 0, 1
_MIN_FEATURE_COUNT = 8
_IMPOSSIBLE_SCORE = -1e4
_LINES_PER_STEP = 64


class PaddedSequence:
    """All words as one flat sequence, with `CONTEXT_RADIUS` padding positions around each line."""

    def __init__(self, words: Words):
        self.words = words
        is_line_start = np.zeros(len(words.starts) + 1, bool)
        is_line_start[
            words.starts.searchsorted(np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_line_start[words.offsets] = True
        positions = (
            np.arange(len(is_line_start)) + CONTEXT_RADIUS * is_line_start.cumsum()
        )
        self.positions = positions[:-1]
        self.length = int(positions[-1])
        self.line_starts = positions[is_line_start][:-1]
        self.line_lengths = np.diff(np.flatnonzero(is_line_start))

    def spread(self, word_values: np.ndarray, pad_value: int) -> np.ndarray:
        """Scatter per-word values into the sequence, filling the padding with `pad_value`."""
        values = np.full(self.length, pad_value)
        values[self.positions] = word_values
        return values


@dataclass(frozen=True)
class WordCrf:
    """A CRF with a vocabulary per feature, and the weights ``emission`` (offset, feature, tag) and
    ``transition`` (from, to)."""

    vocabularies: list[pa.Array]
    weights: Weights

    @classmethod
    def fit(
        cls, words: Words, tags: np.ndarray, n_tags: int, n_steps: int, seed: int
    ) -> "WordCrf":
        """Maximise the conditional likelihood of the word tags on random mini-batches of lines."""
        counts = (
            values.take(words.ids).value_counts()
            for values in _extract_word_features(words.distinct)
        )
        vocabs = [
            c.field(0).filter(c.field(1).to_numpy() >= _MIN_FEATURE_COUNT)
            for c in counts
        ]
        emission = np.zeros((len(_CONTEXT_OFFSETS), 2 + sum(map(len, vocabs)), n_tags))
        crf = cls(
            vocabs, {"emission": emission, "transition": np.zeros((n_tags, n_tags))}
        )
        sequence = PaddedSequence(words)
        features, group_ids = crf.kinds_of_word(sequence)
        targets = sequence.spread(tags, OUTSIDE_TAG)
        rng = np.random.default_rng(seed)
        optimiser = AdamW(
            TrainingSettings(epochs=n_steps, peak_rate=0.2, weight_decay=0.02)
        )
        length_order = sequence.line_lengths.argsort(kind="stable")
        window_size = max(len(length_order) // 8, _LINES_PER_STEP)
        for _ in range(n_steps if len(tags) else 0):
            # Batch lines of similar length to minimise padding.
            sample_idx = rng.integers(len(length_order)) + rng.integers(
                window_size, size=_LINES_PER_STEP
            )
            lines = length_order.take(sample_idx, mode="wrap")
            starts = sequence.line_starts[lines]
            lengths = sequence.line_lengths[lines]
            offsets = np.arange(-CONTEXT_RADIUS, lengths.max() + CONTEXT_RADIUS)[
                :, None
            ]
            positions = np.where(offsets < lengths, starts + offsets, 0)
            batch_groups, local_ids = np.unique(
                group_ids[positions], return_inverse=True
            )
            gradient = crf.gradient(
                features[batch_groups], local_ids, targets[positions]
            )
            crf = cls(vocabs, optimiser.step(crf.weights, gradient))
        return crf

    def kinds_of_word(self, sequence: PaddedSequence) -> tuple[np.ndarray, np.ndarray]:
        """Group words with identical features; a corpus has few such groups.

        Returns each group's feature ids and the group id at each position (padding is the last id).
        """
        feature_ids = []
        base_id = _GAP + 1
        key = np.zeros(len(sequence.words.distinct), np.int64)
        for values, vocab in zip(
            _extract_word_features(sequence.words.distinct), self.vocabularies
        ):
            indices = pc.index_in(values, vocab).fill_null(-1).to_numpy()
            feature_ids.append(np.where(indices < 0, _UNKNOWN, base_id + indices))
            key = (
                pa.array(key * (len(vocab) + 1) + indices)
                .dictionary_encode()
                .indices.to_numpy()
            )
            base_id = base_id + len(vocab)
            key = key.astype(np.int64)
        features = np.full((key.max(initial=-1) + 2, len(feature_ids)), _GAP)
        features[key] = np.column_stack(feature_ids)
        return features, sequence.spread(key[sequence.words.ids], len(features) - 1)

    def emissions(self, features: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Compute each tag's emission score at each position, with positions on the first axis."""
        group_scores = (
            self.weights["emission"][:, features].sum(axis=2).astype(np.float32)
        )
        group_scores[CONTEXT_RADIUS, -1, OUTSIDE_TAG + 1 :] = _IMPOSSIBLE_SCORE
        scores = np.zeros((*group_ids.shape, group_scores.shape[-1]), np.float32)
        for table, offset in zip(group_scores, _CONTEXT_OFFSETS):
            scores += table.take(np.roll(group_ids, -offset, axis=0), axis=0)
        return scores

    def gradient(
        self, features: np.ndarray, group_ids: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute the mean negative log-likelihood gradient for a padded (position, line) batch.

        This is the expected counts from the forward-backward algorithm minus the observed counts.
        """
        scores = self.emissions(features, group_ids).astype(float)
        factors = np.exp(scores - scores.max(axis=2, keepdims=True))
        transitions = np.exp(self.weights["transition"])
        forward = factors.copy()
        backward = np.ones_like(factors)
        scales = np.ones(group_ids.shape)
        for pos in range(1, len(group_ids)):
            forward[pos] *= forward[pos - 1] @ transitions
            scales[pos] = forward[pos].sum(axis=1)
            forward[pos] /= scales[pos, :, None]
        messages = factors / scales[..., None]
        for pos in reversed(range(1, len(group_ids))):
            messages[pos] *= backward[pos]
            backward[pos - 1] = messages[pos] @ transitions.T
        n_tags = len(transitions)
        d_transition = transitions * (
            forward[:-1].reshape(-1, n_tags).T @ messages[1:].reshape(-1, n_tags)
        )
        np.subtract.at(d_transition, (targets[:-1], targets[1:]), 1)

        errors = forward * backward - np.eye(n_tags)[targets]
        d_emission = np.empty_like(self.weights["emission"])
        for d_table, offset in zip(d_emission, _CONTEXT_OFFSETS):
            group_errors = _scatter_add_rows(
                np.roll(group_ids, -offset, axis=0), errors, len(features)
            )
            d_table[:] = _scatter_add_rows(
                features, group_errors.repeat(features.shape[1], 0), len(d_table)
            )
        return {
            "emission": d_emission / group_ids.shape[1],
            "transition": d_transition / group_ids.shape[1],
        }

    def decode(self, words: Words) -> np.ndarray:
        """Return each word's tag on the most likely path through its line.

        Where `OUTSIDE_TAG` outscores every other tag by more than the two adjacent transitions
        could offset, it is guaranteed to be on that path. The spans between such words can be
        decoded independently, and are short regardless of line length.
        """
        sequence = PaddedSequence(words)
        transitions = self.weights["transition"].astype(np.float32)
        scores = self.emissions(*self.kinds_of_word(sequence))
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_candidate = np.zeros(sequence.length, bool)
        for tag in range(OUTSIDE_TAG + 1, len(transitions)):
            is_candidate |= scores[:, tag] + max_gain[tag] > scores[:, OUTSIDE_TAG]
        starts, ends = (np.flatnonzero(np.diff(is_candidate)) + 1).reshape(-1, 2).T
        return viterbi(scores, transitions, starts, ends - starts)[sequence.positions]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Find the highest-scoring tags for spans bounded by `OUTSIDE_TAG` positions.

    Spans are decoded as one batch, sorted longest first so the active ones always form a prefix.
    Ties resolve to the lower tag id.
    """
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    trellis = []
    for step, n in enumerate(n_active):
        incoming = (
            (trellis[-1][:, None, :n] + transitions[..., None]).max(axis=0)
            if step
            else transitions[:1].T
        )
        trellis.append(incoming + scores[starts[:n] + step].T)
    path = np.full(len(scores), OUTSIDE_TAG)
    for step in reversed(range(len(trellis))):
        positions = starts[: n_active[step]] + step
        path[positions] = (trellis[step] + transitions[:, path[positions + 1]]).argmax(
            axis=0
        )
    return path


def _scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Sum `rows` into a new matrix at the given row `indices`."""
    width = rows.shape[-1]
    flat_indices = indices[..., None] * width + np.arange(width)
    return np.bincount(
        flat_indices.ravel(), rows.ravel(), n_output_rows * width
    ).reshape(-1, width)


def _extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Extract each word's lowercase form and fine and coarse shapes, all stripped of surrounding
    punctuation, plus its nearest leading and trailing punctuation marks."""
    fine, coarse = (
        word_shapes(words, max_run).dictionary_encode() for max_run in (20, 1)
    )

    def rewrite_shapes(shapes: pa.DictionaryArray, pattern: str) -> pa.Array:
        return pc.replace_substring_regex(shapes.dictionary, pattern, r"\1").take(
            shapes.indices
        )

    return [
        pc.utf8_lower(pc.ascii_trim(words, string.punctuation)),
        rewrite_shapes(fine, "^[[:punct:]]+|[[:punct:]]+$|(xx|XX)[Xx]*"),
        rewrite_shapes(coarse, "^[[:punct:]]*(.*?)[[:punct:]]*$"),
        rewrite_shapes(coarse, "^.*?([^Xxd]?)[Xxd].*"),
        rewrite_shapes(coarse, "^.*[Xxd](.?).*"),
    ]
