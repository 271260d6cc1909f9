"""Compression-ratio quality rules that flag repetitive text and incompressible noise."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns
from histomill.functions.sql import named_columns
from histomill.llm.frames import sanitise_text, with_computed_columns
from histomill.llm.length_curves import (
    BIN_LENGTHS,
    LENGTH_BIN_EXPR,
    MIN_BYTES,
    fit_curve,
)
from histomill.llm.text_stats import REPETITION_STATS_SCHEMA, compute_repetition_stats
from histomill.llm.words import (
    Words,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
    segment_sums,
)

Limits = Sequence[tuple[float, float, float]]

# Rows of (text bytes, min ratio, max ratio) of compressed to uncompressed size, for prose at
# level 3. The band covers scripts with one, two and three bytes per character, which makes it
# too wide to catch most junk. It is the outer bound for the limits fitted to a corpus.
PROSE_LIMITS = (
    (1, 0.50, 12.0),
    (16, 0.50, 1.70),
    (64, 0.45, 1.20),
    (256, 0.36, 1.05),
    (1 << 10, 0.28, 0.76),
    (1 << 12, 0.22, 0.68),
    (1 << 16, 0.15, 0.60),
    (1 << 20, 0.12, 0.56),
)

# A foreign passage or a key can raise clean text's ratio by this fraction, regardless of spread.
MIN_HEADROOM = 0.2

_LENGTH_WEIGHT = 1 << 20

_SIZES_SCHEMA = "n_bytes long, ratio double, char_bytes long"
_METRICS_SCHEMA = (
    "n_bytes long, ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ranges of zstandard compression ratio, by text length.

    `limits` holds (bytes, min ratio, max ratio) in ascending length order. Limits are interpolated
    on log length between rows, and held constant beyond the first and last row.
    Up to `max_odd_share` of a text's chunks may fall below their band, and as many above it.
    `learned` narrows `limits` and is keyed by bytes per character, rounded to the nearest integer.
    """

    limits: Limits = PROSE_LIMITS
    chunk_bytes: int = 1024
    max_odd_share: float = 0.3
    level: int = 3
    learned: Mapping[int, Limits] = field(default_factory=dict)

    def __post_init__(self) -> None:
        lengths = [length for length, _, _ in self.limits]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(lengths[0], self.chunk_bytes) < 1
        ):
            raise ValueError(
                "Bands need positive, rising lengths and a positive chunk size"
            )

    def at(
        self, n_bytes: np.ndarray | int, char_bytes: np.ndarray | int = 1
    ) -> list[np.ndarray]:
        """Return the min and max accepted ratio for the given lengths and bytes per character."""
        min_ratio, max_ratio = _interpolate_limits(self.limits, n_bytes)
        for char_width, limits in self.learned.items():
            lower, upper = _interpolate_limits(limits, n_bytes)
            min_ratio = np.where(
                char_bytes == char_width, np.maximum(min_ratio, lower), min_ratio
            )
            max_ratio = np.where(
                char_bytes == char_width, np.minimum(max_ratio, upper), max_ratio
            )
        return [min_ratio, max_ratio]

    def fitted_to(
        self,
        docs: DataFrame,
        spreads_below: float = 4.0,
        spreads_above: float = 8.0,
        max_repeat_percent: int = 50,
        text_column: str = "text",
    ) -> "CompressionBands":
        """Return a copy with limits the given number of spreads from the `fit_curve` estimate.

        The fit uses all texts that have at least `MIN_BYTES`, lie within `limits` and have at most
        `max_repeat_percent` of their words in repeated windows; most of them must be clean. Only a
        histogram is collected. A few dozen texts give nearly the same limits as a large corpus.

        Each distinct length has equal weight, so a large group of duplicates cannot skew the fit.
        The upper margin is wider because names, numbers and quotations raise the ratio of clean
        text. Scripts of different byte widths compress differently and are fitted separately.
        """
        texts = docs.select(sanitise_text(text_column).alias("text"))
        compute_metrics = partial(_compute_document_metrics, self.level)
        weight = f"count * {_LENGTH_WEIGHT} div sum(count) OVER (PARTITION BY char_bytes, n_bytes)"
        histogram = (
            with_computed_columns(
                texts,
                texts.text,
                compute_metrics,
                f"{REPETITION_STATS_SCHEMA}, {_SIZES_SCHEMA}",
            )
            .where(
                f"n_bytes >= {MIN_BYTES} AND NOT ({_exceeds_repeat_limit(max_repeat_percent)})"
            )
            .groupBy("char_bytes", "n_bytes", *named_columns(ratio="round(ratio, 3)"))
            .count()
            .select(
                "char_bytes",
                "ratio",
                *named_columns(bin=LENGTH_BIN_EXPR, weight=weight),
            )
            .groupBy("char_bytes", "bin", "ratio")
            .agg(*named_columns(weight="sum(weight)"))
            .toArrow()
            .to_pandas()
            .sort_values(["char_bytes", "bin", "ratio"])
        )
        min_ratio, max_ratio = _interpolate_limits(
            self.limits, BIN_LENGTHS[histogram.bin]
        )
        inliers = histogram[
            histogram.ratio.between(min_ratio, max_ratio) & (histogram.ratio > 0)
        ]
        learned = {
            int(char_width): _fit_limits(
                group, spreads_below, spreads_above, self.limits
            )
            for char_width, group in inliers.groupby("char_bytes")
        }
        return replace(self, learned=learned)


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """Add word statistics, compression metrics and quality flags to documents, without a shuffle.

    If `bands` is not given, it is first fitted to the documents in a separate pass.

    ``base_failed`` flags texts with under `min_words` words, or over `max_repeat_percent` of them
    in repeated windows. ``band`` is "repetitive" or "incompressible" if the whole text, or too
    many of its chunks, fall outside the band for their length, and "normal" otherwise. The overall
    ratio detects long-range repetition; chunks detect bad sections that would be averaged out.
    ``kept`` is true for normal texts that pass the base rules.

    A null or empty text has counts of 0, a null ``ratio`` and the band "empty". Texts are never
    truncated. The last chunk overlaps the previous one so that all chunks are the same size, and
    a text shorter than one chunk has none. Band limits are inclusive.
    Duplicate rows get identical results and empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    bands = bands or CompressionBands().fitted_to(
        docs, max_repeat_percent=max_repeat_percent, text_column=text_column
    )
    schema = f"{REPETITION_STATS_SCHEMA}, {_METRICS_SCHEMA}"
    metrics_df = with_computed_columns(
        docs,
        sanitise_text(text_column),
        partial(_compute_quality_metrics, bands),
        schema,
    )
    max_outlier_chunks = f"{float(bands.max_odd_share)}D * n_chunks"
    band = f"""CASE
        WHEN n_bytes = 0 THEN 'empty'
        WHEN ratio < min_ratio OR n_repetitive_chunks > {max_outlier_chunks} THEN 'repetitive'
        WHEN ratio > max_ratio OR n_incompressible_chunks > {max_outlier_chunks} THEN 'incompressible'
        ELSE 'normal' END"""
    base_failed = (
        f"n_words < {min_words} OR {_exceeds_repeat_limit(max_repeat_percent)}"
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": F.expr(base_failed), "band": F.expr(band)}
    )
    return flagged_df.withColumn("kept", F.expr("NOT base_failed AND band = 'normal'"))


def _exceeds_repeat_limit(max_repeat_percent: int) -> str:
    return f"100 * n_repeat_words > {max_repeat_percent} * n_words"


def _interpolate_limits(
    limits: Limits, n_bytes: np.ndarray | float
) -> list[np.ndarray]:
    lengths, *bounds = zip(*limits)
    return [
        np.interp(np.log(np.maximum(n_bytes, 1)), np.log(lengths), bound)
        for bound in bounds
    ]


def _fit_limits(
    histogram: pd.DataFrame,
    spreads_below: float,
    spreads_above: float,
    defaults: Limits,
) -> Limits:
    """Fit limits for each length bin, prepending the `defaults` rows for texts too short to fit."""
    weights = histogram.weight.to_numpy() / _LENGTH_WEIGHT
    centres, spreads = fit_curve(
        histogram.bin.to_numpy(), histogram.ratio.to_numpy(), weights
    )
    min_ratios = np.exp(centres - spreads_below * spreads)
    max_ratios = np.exp(centres) * (
        1 + np.maximum(spreads_above * spreads, MIN_HEADROOM)
    )
    fitted = np.column_stack([BIN_LENGTHS, min_ratios, max_ratios]).tolist()
    return (*(row for row in defaults if row[0] < MIN_BYTES), *map(tuple, fitted))


def _compute_compression_ratios(
    level: int, words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=level).compress
    data = memoryview(words.data)
    sizes = np.array(
        [len(compress(data[a:b])) for a, b in zip(starts.tolist(), ends.tolist())]
    )
    return sizes / np.maximum(ends - starts, 1)


def _compute_sizes(level: int, texts: pa.Array, words: Words) -> Columns:
    """Compute the columns of `_SIZES_SCHEMA`."""
    starts = words.text_offsets[:-1]
    ends = words.text_offsets[1:]
    n_bytes = (ends - starts).astype(np.int64)
    char_bytes = np.rint(n_bytes / np.maximum(pc.utf8_length(texts).to_numpy(), 1))
    ratios = pa.array(
        _compute_compression_ratios(level, words, starts, ends), mask=n_bytes == 0
    )
    return [n_bytes, ratios, char_bytes.astype(np.int64)]


def _compute_document_metrics(level: int, texts: pa.Array) -> Columns:
    words = Words(texts)
    return [
        *compute_repetition_stats(texts, words),
        *_compute_sizes(level, texts, words),
    ]


def _compute_quality_metrics(bands: CompressionBands, texts: pa.Array) -> Columns:
    words = Words(texts)
    starts = words.text_offsets[:-1]
    ends = words.text_offsets[1:]
    chunk_bytes = bands.chunk_bytes
    n_bytes, ratios, char_bytes = _compute_sizes(bands.level, texts, words)
    n_chunks = np.where(n_bytes < chunk_bytes, 0, -(-n_bytes // chunk_bytes))
    text_idx = get_segment_ids(n_chunks)
    chunk_starts = np.minimum(
        starts[text_idx] + chunk_bytes * get_segment_positions(n_chunks),
        ends[text_idx] - chunk_bytes,
    )
    chunk_ratios = _compute_compression_ratios(
        bands.level, words, chunk_starts, chunk_starts + chunk_bytes
    )
    min_ratio, max_ratio = bands.at(chunk_bytes, char_bytes[text_idx])
    return [
        *compute_repetition_stats(texts, words),
        n_bytes,
        ratios,
        *bands.at(n_bytes, char_bytes),
        n_chunks,
        segment_sums(chunk_ratios < min_ratio, lengths_to_offsets(n_chunks)),
        segment_sums(chunk_ratios > max_ratio, lengths_to_offsets(n_chunks)),
    ]
