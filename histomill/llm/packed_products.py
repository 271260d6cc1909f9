"""Compute several exact integer inner products at once using Kronecker substitution."""

import math

import numpy as np

WORD_BITS = 64

# Inner products of vectors up to this L2 norm fit in a 64-bit integer.
MAX_NORM = 2.0**31


class PackedVectors:
    """Integer vectors bit-packed into 64-bit words.

    Each word stores one component of `n_fields` vectors in separate bit fields, with a bias added
    to make them non-negative. Multiplying a word by an anchor's component multiplies all its fields
    at once. Fields are sized for the largest possible score, so the final sums never overflow them.
    """

    def __init__(self, vectors: np.ndarray, max_anchor_norm: float):
        """Pack the rows of `vectors` for anchors with an L2 norm of at most `max_anchor_norm`."""
        self._n_vectors, n_dims = vectors.shape
        # Cauchy-Schwarz bound on the absolute score, with a margin for rounding error in the norms.
        self._bound = math.ceil(
            max(max_anchor_norm, 1) * max_row_norm(vectors) * (1 + 1e-9)
        )
        self._bias = -int(vectors.min(initial=0))
        self.field_bits = max((2 * self._bound).bit_length(), 1)
        self.n_fields = WORD_BITS // self.field_bits
        if not self.n_fields:
            raise OverflowError("The scores of such long vectors do not fit 64 bits")
        self._shifts = np.arange(self.n_fields, dtype=np.uint64) * np.uint64(
            self.field_bits
        )

        n_words = -(-self._n_vectors // self.n_fields)
        biased = np.full((self.n_fields * n_words, n_dims), self._bias, np.uint64)
        biased[: self._n_vectors] = vectors.astype(np.int64) + self._bias
        fields = (
            biased.reshape(self.n_fields, n_words, n_dims)
            << self._shifts[:, None, None]
        )
        self._words = np.bitwise_or.reduce(fields)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return all anchor-vector inner products, with shape (n_anchors, n_vectors).

        Words are summed modulo 2^64. Negative terms and the bias may temporarily carry into other
        fields, but after removing the bias and adding the bound, each field holds only its own sum.
        """
        anchors = anchors.astype(np.int64).view(np.uint64)
        sums = np.einsum("ak,wk->aw", anchors, self._words)
        packed_ones = (np.uint64(1) << self._shifts).sum()
        corrections = np.uint64(self._bound) - np.uint64(self._bias) * anchors.sum(
            axis=1
        )
        sums += (corrections * packed_ones)[:, None]
        fields = sums[:, None, :] >> self._shifts[:, None]
        fields &= np.uint64((1 << self.field_bits) - 1)
        fields -= np.uint64(self._bound)
        return fields.view(np.int64).reshape(len(anchors), -1)[:, : self._n_vectors]


def max_row_norm(vectors: np.ndarray) -> float:
    """Return the largest L2 norm of any row."""
    return math.sqrt(
        np.einsum("ij,ij->i", vectors, vectors, dtype=float).max(initial=0)
    )
