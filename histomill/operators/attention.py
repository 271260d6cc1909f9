"""Apply saved attention models to compute tile weights, pooled vectors and bag-level scores.

Each vector is reduced to two scalars per model in the task that reads it. Deduplication and
pooling then run on those scalars, so scoring never shuffles a vector.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from histomill.defaults import CLASS_NAMES
from histomill.functions.arrow import (
    Batches,
    Columns,
    map_batches,
    split_by_column,
    to_matrix,
)
from histomill.functions.sql import decode, double_array, literal, named_columns
from histomill.models.attention import AttentionMil, get_log_odds_head
from histomill.models.bags import BagModel, Weights
from histomill.operators.joins import Lookup
from histomill.operators.pooling import pool_within_partitions
from histomill.operators.softmax import (
    POOLED_LOGIT,
    softmax_weight_sql,
    class_probabilities_sql,
    cross_entropy_sql,
    pool_terms,
)
from histomill.operators.tiles import TILE_KEY
from histomill.operators.vectors import good_vectors
from histomill.workspace import materialise

TILES_TO_REVIEW = 8

_MODEL_TERMS_TYPE = "array<struct<model string, logit double, value double>>"


def score_tiles(vectors: DataFrame, models: Sequence[BagModel]) -> DataFrame:
    """Compute ``logit_I`` and ``value_I`` per valid row; null if model I uses another extractor.

    This is a map-only step: it does not deduplicate, and it supports streaming DataFrames.
    """
    extractors = {model.extractor.name: model.extractor for model in models}
    scorers = [
        (model.extractor.name, _get_validated_weights(model)) for model in models
    ]

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for extractor, batch in split_by_column(batches, "extractor"):
            matrix = to_matrix(batch["features"])
            columns = [batch[key] for key in TILE_KEY]
            for model_extractor, weights in scorers:
                if model_extractor == extractor:
                    columns += AttentionMil.score_tiles(weights, matrix)
                else:
                    columns += [pa.nulls(len(batch), pa.float64())] * 2
            yield columns

    term_fields = "".join(
        f", logit_{i} double, value_{i} double" for i in range(len(models))
    )
    valid_vectors = good_vectors(vectors, extractors.values())
    return map_batches(
        valid_vectors,
        score_batches,
        f"slide string, grid_x int, grid_y int{term_fields}",
    )


def compute_attention_weights(vectors: DataFrame, model: BagModel) -> DataFrame:
    """Return each tile's logit and its attention weight, normalised within its slide."""
    tiles = materialise(_compute_tile_terms(vectors, model))
    slides = Lookup.of(
        pool_terms(tiles, ["slide"]).select("slide", "shift", "mass"), "slide"
    )
    return slides.attach(tiles).select(
        *TILE_KEY, "logit", *named_columns(attention=softmax_weight_sql("logit"))
    )


def select_top_tiles(
    cohort: DataFrame,
    vectors: DataFrame,
    model: BagModel,
    per_patient: int = TILES_TO_REVIEW,
) -> DataFrame:
    """Return each patient's highest-attention tiles, ranked from 1."""
    slides = Lookup.of(cohort.select("slide", "patient"), "slide")
    tiles = slides.attach(
        _compute_tile_terms(slides.prefilter(vectors), model), keys_from=vectors
    )
    window = "PARTITION BY patient ORDER BY logit DESC, slide, grid_y, grid_x"
    # Spark also applies the rank limit map-side, so no task sorts a whole bag.
    top_tiles = tiles.selectExpr(
        "*", f"row_number() OVER ({window}) AS tile_rank"
    ).where(f"tile_rank <= {int(per_patient)}")
    bags = pool_terms(tiles, ["patient"]).select("patient", "shift", "mass")
    return top_tiles.join(bags, "patient").select(
        "patient",
        "tile_rank",
        *TILE_KEY,
        *named_columns(attention=softmax_weight_sql("logit")),
    )


def compute_attention_terms(
    vectors: DataFrame, model: BagModel, are_distinct: bool = False
) -> DataFrame:
    """Compute the `pool_within_partitions` terms using the model's attention logits."""
    weights = _get_validated_weights(model)

    def compute_logits(matrix: np.ndarray) -> np.ndarray:
        return AttentionMil.score_tiles(weights, matrix)[0]

    return pool_within_partitions(
        vectors, [model.extractor], compute_logits, are_distinct
    )


def log_odds_sql(pooled_column: str, model: BagModel) -> str:
    """Build SQL that applies the model's linear head to a pooled vector to get its log-odds."""
    [head], [bias] = get_log_odds_head(_get_validated_weights(model))
    products = f"zip_with({pooled_column}, {double_array(head.tolist())}, (x, weight) -> x * weight)"
    return f"aggregate({products}, {literal(float(bias))}, (sum, product) -> sum + product)"


def attention_pool(cohort: DataFrame, vectors: DataFrame, model: BagModel) -> DataFrame:
    """Return each patient's attention-pooled vector and maximum attention weight.

    Each task emits one partial softmax sum per slide, regardless of cohort size.
    """
    slides = Lookup.of(cohort.select("slide", "patient"), "slide")
    terms = compute_attention_terms(slides.prefilter(vectors), model)
    return pool_terms(
        slides.attach(terms, keys_from=vectors), ["patient"], top="top"
    ).select(
        "patient",
        "n_tiles",
        *named_columns(max_attention=softmax_weight_sql("top"), pooled="value"),
    )


def score_patients(
    cohort: DataFrame, vectors: DataFrame, models: Sequence[BagModel]
) -> DataFrame:
    """Return the label, bag size, ``log_odds`` and class probabilities per model and patient bag.

    Tiles are pooled by slide before the join to patients, so it needs no broadcast or salting.
    """
    slides = Lookup.of(cohort.select("slide", "patient", "driver"), "slide")
    tiles = _score_distinct_tiles(slides.prefilter(vectors), models)
    model_structs = ", ".join(
        f"struct({literal(model.name)}, logit_{i} AS logit, value_{i} AS value)"
        for i, model in enumerate(models)
    )
    terms = tiles.selectExpr(
        "slide",
        "n_tiles",
        f"inline(CAST(array({model_structs}) AS {_MODEL_TERMS_TYPE}))",
    )
    pooled = pool_terms(terms.where("logit IS NOT NULL"), ["model", "slide"]).select(
        "model", "slide", "n_tiles", "value", *named_columns(logit=POOLED_LOGIT)
    )
    bags = pool_terms(
        pooled.join(slides.rows, "slide"), ["model", "patient"], y_true="driver"
    )
    return bags.select(
        "model",
        "patient",
        "y_true",
        "n_tiles",
        *named_columns(log_odds="value", **class_probabilities_sql("value")),
    )


def score_slides(vectors: DataFrame, model: BagModel) -> DataFrame:
    """Predict the driver mutation probability per slide, treating each slide as its own bag."""
    slides = pool_terms(_compute_tile_terms(vectors, model), ["slide"])
    return slides.select(
        "slide",
        "n_tiles",
        *named_columns(y_pred1=class_probabilities_sql("value")["y_pred1"]),
    )


def compute_ensemble_predictions(
    scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each patient's min, max and mean model score, and the class predicted by the mean."""
    predicted_label = f"int(avg(y_pred1) >= {literal(float(threshold))})"
    return scores.groupBy("patient").agg(
        *named_columns(
            n_tiles="max(n_tiles)",
            mean_score="avg(y_pred1)",
            min_score="min(y_pred1)",
            max_score="max(y_pred1)",
            class_name=decode(predicted_label, CLASS_NAMES),
        )
    )


def compute_validation_loss(
    scores: DataFrame, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the unweighted and class-balanced mean cross-entropy for each model."""
    positive_loss, negative_loss = (
        f"avg(loss) FILTER (WHERE y_true = {label})" for label in (1, 0)
    )
    return (
        scores.select(
            *keys,
            "y_true",
            *named_columns(loss=cross_entropy_sql("log_odds", "y_true")),
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                n_patients="count(*)",
                n_driver="count_if(y_true = 1)",
                plain_loss="avg(loss)",
                weighted_loss=f"coalesce(({positive_loss} + {negative_loss}) / 2, avg(loss))",
            )
        )
    )


def _get_validated_weights(model: BagModel) -> Weights:
    if not isinstance(model.network, AttentionMil):
        raise TypeError(
            f"{model.name} is not a plain attention model; score it with jobs.predict"
        )
    return model.weights


def _score_distinct_tiles(vectors: DataFrame, models: Sequence[BagModel]) -> DataFrame:
    # A later join would push this filter into only one branch of the plan, preventing shuffle reuse.
    scored = score_tiles(vectors, models).where("slide IS NOT NULL")
    agg_exprs = {
        name: f"max({name})" for name in scored.columns if name not in TILE_KEY
    }
    return scored.groupBy(*TILE_KEY).agg(*named_columns(n_tiles="1", **agg_exprs))


def _compute_tile_terms(vectors: DataFrame, model: BagModel) -> DataFrame:
    tiles = _score_distinct_tiles(vectors, [model])
    return tiles.withColumnsRenamed({"logit_0": "logit", "value_0": "value"})
