"""Map-side pooling of feature vectors, so that each task emits about one row per slide."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.functions.arrow import (
    Batches,
    Columns,
    from_matrix,
    map_batches,
    split_by_column,
    to_matrix,
)
from histomill.functions.sql import named_columns
from histomill.models.extractors import Extractor
from histomill.operators.softmax import weighted_mean_vector
from histomill.operators.vectors import (
    BAG_KEY,
    VECTOR_KEY,
    good_vectors,
    filter_by_extractors,
)
from histomill.operators.wide_rows import deduplicate_by_key

# A task merges an extractor's buffered partial sums once they exceed this many values, and
# flushes them if the buffer is still more than half full.
HELD_VALUES = 1 << 23

_SUMS_SCHEMA = """
    extractor string, slide string, n_tiles long, top double, logit double, value array<double>
"""


class SoftmaxSums(NamedTuple):
    """Partial softmax aggregates, with one entry per set of tiles.

    An entry holds the slide, the tile count, the maximum logit `top`, and the sums of
    ``exp(logit - top)`` and of that weight times the vector. Entries of one slide merge exactly.
    """

    slide: pa.Array
    n_tiles: np.ndarray
    top: np.ndarray
    mass: np.ndarray
    weighted: np.ndarray

    @classmethod
    def merge(cls, partials: Sequence["SoftmaxSums"]) -> "SoftmaxSums":
        """Merge partial sums into one entry per slide, rescaled to the slide's maximum logit."""
        slides, *columns = zip(*partials)
        encoded = pa.concat_arrays(slides).dictionary_encode("encode")
        order = encoded.indices.to_numpy().argsort(kind="stable")
        sizes = np.bincount(encoded.indices)
        n_tiles, partial_max, mass, weighted = (
            np.concatenate(column)[order] for column in columns
        )
        offsets = sizes.cumsum() - sizes
        slide_max = np.maximum.reduceat(partial_max, offsets)
        scale = np.exp(partial_max - slide_max.repeat(sizes))
        weighted *= scale[:, None]
        sums = [
            np.add.reduceat(values, offsets)
            for values in (n_tiles, mass * scale, weighted)
        ]
        return cls(encoded.dictionary, sums[0], slide_max, *sums[1:])


def pool_within_partitions(
    vectors: DataFrame,
    extractors: Iterable[Extractor],
    logit_fn: Callable[[np.ndarray], np.ndarray],
    are_distinct: bool = False,
) -> DataFrame:
    """Pre-aggregate valid, deduplicated vectors into about one softmax term per bag and scan task.

    `logit_fn` returns a logit for each row of a matrix. A term has ``n_tiles``, their maximum
    logit ``top``, their log-sum-exp ``logit`` and their weighted mean ``value``. Deduplication
    shuffles only keys, and is skipped if `are_distinct` is set, e.g. for vectors from a bag store.
    """

    def pool_partition(batches: Batches) -> Iterator[Columns]:
        buffers: dict[str, list[SoftmaxSums]] = {}
        for extractor, batch in split_by_column(batches, "extractor"):
            matrix = to_matrix(batch["features"])
            ones = np.ones(len(batch), np.int64)
            tile_sums = SoftmaxSums(
                batch["slide"], ones, logit_fn(matrix), ones, matrix
            )
            partials = buffers.setdefault(extractor, [])
            partials.append(SoftmaxSums.merge([tile_sums]))
            if sum(partial.weighted.size for partial in partials) > HELD_VALUES:
                partials[:] = [SoftmaxSums.merge(partials)]
                if partials[0].weighted.size > HELD_VALUES // 2:
                    yield _to_softmax_terms(extractor, buffers.pop(extractor)[0])
        for extractor, partials in buffers.items():
            yield _to_softmax_terms(extractor, SoftmaxSums.merge(partials))

    extractors = list(extractors)
    if not are_distinct:
        vectors = deduplicate_by_key(
            filter_by_extractors(vectors, extractors), VECTOR_KEY
        )
    return map_batches(good_vectors(vectors, extractors), pool_partition, _SUMS_SCHEMA)


def mean_pool(vectors: DataFrame, extractors: Iterable[Extractor]) -> DataFrame:
    """Return the count and mean of the valid vectors for each extractor and slide."""
    terms = pool_within_partitions(
        vectors, extractors, lambda matrix: np.zeros(len(matrix))
    )
    return terms.groupBy(*BAG_KEY).agg(
        *named_columns(n_tiles="sum(n_tiles)"),
        weighted_mean_vector("value", "n_tiles").alias("mean_features"),
    )


def _to_softmax_terms(extractor: str, sums: SoftmaxSums) -> Columns:
    logits = sums.top + np.log(sums.mass)
    means = from_matrix(sums.weighted / sums.mass[:, None])
    return (
        pa.repeat(extractor, len(logits)),
        sums.slide,
        sums.n_tiles,
        sums.top,
        logits,
        means,
    )
