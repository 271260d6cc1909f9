"""Mine hard negatives for contrastive training: rows of other labels scoring close to a positive.

Vectors are quantised to integers, so scores are exact and reproducible across machines. Anchors are
scored in two blockwise passes: against their own label for positives, then against the other labels
for negatives. Each task emits only the top-k rows of its block.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histomill.functions.arrow import Columns
from histomill.functions.sql import named_columns
from histomill.llm.block_search import search_in_blocks
from histomill.llm.frames import column
from histomill.llm.packed_products import MAX_NORM, PackedVectors, max_row_norm
from histomill.workspace import materialise, observe_metrics

log = logging.getLogger(__name__)

# Small enough for the score matrix to stay in the CPU cache during top-k selection.
_MAX_SCORES_PER_BATCH = 1 << 16
_EXCLUDED = np.iinfo(np.int64).min

_POSITIVES_SCHEMA = "row long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = """
    row long, place long, anchor_id long, positive_id long, positive_score long,
    negative_id long, negative_score long
"""


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Build (anchor, positive, hard negative) training triplets by exact search.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its inner product
    with the anchor. An anchor's positives are the top `n_positives` other rows with the same label.
    For each positive, the negatives are the top `n_negatives` rows with a different label that
    score within `percent_range` (inclusive) of the positive's score. Rows above that range are
    likely mislabelled positives, and rows below it are too easy. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties are broken by ascending id. A row is skipped if its id, label or vector is null, or if a
    component is null or non-finite. Rows whose scaled norm exceeds 2^31 are skipped with a warning,
    since their scores could overflow a long. Vectors of different dimensions are never compared.
    Duplicate rows all count, but a row with the anchor's id is never its positive or negative.
    Positives without a negative are dropped. Empty input produces empty output, and other columns
    are ignored.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one of each, and a rising range within 0 and 100"
        )
    input_df = vectors.select(
        column(id_column).cast("long"),
        column(label_column).cast("string"),
        column(vector_column).cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)),
    )
    rows = _quantise_vectors(input_df.toDF("id", "label", "vector", "is_anchor"), scale)

    by_label_df = rows.select(
        "*", *named_columns(scope="struct(label, size(vector) AS width)")
    )
    candidates_df = search_in_blocks(
        by_label_df.where("is_anchor"),
        by_label_df,
        partial(_find_positives, n_positives),
        _POSITIVES_SCHEMA,
    )
    positives_df = (
        _rank_candidates(candidates_df, "row", "positive", n_positives)
        .groupBy("row")
        .agg(
            *named_columns(
                positives="collect_list(struct(positive_id, positive_score))"
            )
        )
    )

    by_dimension_df = rows.select("*", *named_columns(scope="size(vector)"))
    anchors = materialise(by_dimension_df.where("is_anchor").join(positives_df, "row"))
    find_negatives = partial(_find_negatives, n_negatives, percent_range)
    candidates_df = search_in_blocks(
        anchors, by_dimension_df, find_negatives, _NEGATIVES_SCHEMA
    )
    return _rank_candidates(
        candidates_df, "row, place", "negative", n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Materialise the valid rows with integer-quantised vectors and a unique ``row`` id."""
    scaled_expr = f"{float(scale)}D * x"
    # Spark sorts NaN above infinity.
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    within_max_norm = f"aggregate(vector, 0D, (sum, x) -> sum + pow({scaled_expr}, 2)) < {MAX_NORM**2}D"
    valid_df, metrics = observe_metrics(
        rows.where(f"id IS NOT NULL AND label IS NOT NULL AND {is_finite}").select(
            "*", *named_columns(fits=within_max_norm)
        ),
        n_too_long="count_if(NOT fits)",
    )
    quantised_columns = named_columns(
        vector=f"transform(vector, x -> int(floor({scaled_expr})))",
        row="monotonically_increasing_id()",
    )
    quantised_df = materialise(
        valid_df.where("fits").select("id", "label", "is_anchor", *quantised_columns)
    )
    if n_too_long := metrics.get["n_too_long"]:
        log.warning(
            "%d vectors are too long for exact scores at a scale of %s",
            n_too_long,
            scale,
        )
    return quantised_df


def _rank_candidates(
    candidates_df: DataFrame, partition_keys: str, prefix: str, limit: int
) -> DataFrame:
    window_spec = (
        f"PARTITION BY {partition_keys} ORDER BY {prefix}_score DESC, {prefix}_id"
    )
    ranked_df = candidates_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS rank"
    )
    return ranked_df.where(f"rank <= {int(limit)}")


def _find_positives(limit: int, anchors: pa.Table, rows: pa.Table) -> Iterator[Columns]:
    for batch, ids, _, scores in _score_anchor_batches(anchors, rows):
        anchor_idx, candidate_idx, top_scores = _pop_top_k(scores, limit)
        yield batch["row"].to_numpy()[anchor_idx], ids[candidate_idx], top_scores


def _find_negatives(
    limit: int, percent_range: tuple[int, int], anchors: pa.Table, rows: pa.Table
) -> Iterator[Columns]:
    for batch, ids, same_label, scores in _score_anchor_batches(anchors, rows):
        scores[same_label] = _EXCLUDED
        n_positives = batch["positives"].value_lengths().to_numpy()
        positive_ids, positive_scores = map(
            np.asarray, batch["positives"].flatten().flatten()
        )
        min_scores = -_percent_of(-positive_scores, percent_range[0])
        max_scores = _percent_of(positive_scores, percent_range[1])
        for position in range(n_positives.max()):
            active_anchors = np.flatnonzero(n_positives > position)
            positive_idx = (n_positives.cumsum() - n_positives)[
                active_anchors
            ] + position
            masked_scores = scores[active_anchors]
            masked_scores[masked_scores > max_scores[positive_idx, None]] = _EXCLUDED
            active_idx, candidate_idx, top_scores = _pop_top_k(
                masked_scores, limit, min_scores[positive_idx]
            )
            anchor_idx = active_anchors[active_idx]
            positive_idx = positive_idx[active_idx]
            yield (
                batch["row"].to_numpy()[anchor_idx],
                np.full(len(anchor_idx), position),
                batch["id"].to_numpy()[anchor_idx],
                positive_ids[positive_idx],
                positive_scores[positive_idx],
                ids[candidate_idx],
                top_scores,
            )


def _score_anchor_batches(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Yield (anchor batch, sorted candidate ids, same-label mask, score matrix) for each batch."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks])
    anchor_labels, labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    anchor_vectors = _vectors_to_matrix(anchors)
    batch_size = max(_MAX_SCORES_PER_BATCH // len(rows), 1)
    packed = PackedVectors(_vectors_to_matrix(rows), max_row_norm(anchor_vectors))
    [anchors] = anchors.drop_columns("vector").combine_chunks().to_batches()
    for start in range(0, len(anchors), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = packed.scores(anchor_vectors[batch_slice])
        scores[anchors[batch_slice]["id"].to_numpy()[:, None] == ids] = _EXCLUDED
        yield anchors[batch_slice], ids, anchor_labels[
            batch_slice, None
        ] == labels, scores


def _vectors_to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), len(values) // len(rows))


def _pop_top_k(
    scores: np.ndarray, limit: int, min_score: np.ndarray | int = _EXCLUDED + 1
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of each row's top `limit` scores that are
    at least `min_score`. Popped scores are masked in place. Ties go to the lowest column index.
    """
    row_idx, results = np.arange(len(scores)), []
    for _ in range(min(limit, scores.shape[1])):
        col_idx = scores.argmax(axis=1)
        values = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = _EXCLUDED
        results.append(np.stack([row_idx, col_idx, values])[:, values >= min_score])
    return tuple(np.hstack(results))


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(scores * percent / 100)`` without integer overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100
