"""Streaming jobs over store file listings, tiles and tile feature vectors."""

from pyspark.sql import DataFrame

from histomill.defaults import EXTRACTOR
from histomill.functions.sql import named_columns
from histomill.models.bags import BagModel
from histomill.models.extractors import Extractor
from histomill.operators.attention import score_tiles
from histomill.operators.embedding import embed_tiles
from histomill.operators.softmax import (
    POOLED_LOGIT,
    class_probabilities_sql,
    pool_terms,
)
from histomill.operators.store_files import slide_states
from histomill.operators.tiles import IS_VALID_TILE, TILE_KEY, bad_tiles
from histomill.streaming.feed import Feed, LiveTable, deduplicate_stream

_SCORES_SCHEMA = (
    "slide string, n_tiles long, y_pred1 double, logit double, value double"
)


def track_cleanup(feed: Feed, extractor: str = EXTRACTOR) -> LiveTable:
    """Track whether each slide's bag is complete and whether its tile record can be deleted."""
    states = slide_states(feed.read("store_files"), extractor)
    return feed.upsert(states, "slide_states", keys=["slide"])


def embed_arriving_tiles(feed: Feed, extractor: Extractor) -> LiveTable:
    """Deduplicate valid tiles and append their embeddings; route invalid tiles to ``bad_tiles``."""
    tiles = feed.read("slide_tiles")
    deduplicated_df = deduplicate_stream(tiles.where(IS_VALID_TILE), TILE_KEY)
    vectors = feed.append(embed_tiles(deduplicated_df, [extractor]), "tile_features")
    rejected = feed.append(bad_tiles(tiles), "bad_tiles")
    return LiveTable([*vectors.queries, *rejected.queries], vectors.read)


def maintain_slide_scores(feed: Feed, model: BagModel) -> LiveTable:
    """Incrementally update each slide's score without rereading earlier feature vectors.

    The stored ``logit`` and ``value`` are a partial aggregate that merges like a single tile.
    """
    scored_df = score_tiles(feed.read("tile_features"), [model])
    terms = deduplicate_stream(scored_df, TILE_KEY).selectExpr(
        "slide", "1L AS n_tiles", "logit_0 AS logit", "value_0 AS value"
    )
    return feed.upsert(
        terms, "slide_scores", ["slide"], _merge_slide_scores, _SCORES_SCHEMA
    )


def _merge_slide_scores(new_tiles: DataFrame, stored: DataFrame) -> DataFrame:
    previous_df = stored.selectExpr("slide", "struct(n_tiles, logit, value) AS earlier")
    batch_term_expr = f"struct(n_tiles, {POOLED_LOGIT} AS logit, value)"
    terms = (
        pool_terms(new_tiles, ["slide"])
        .join(previous_df, "slide", "left")
        .selectExpr("slide", f"inline(array({batch_term_expr}, earlier))")
        .where("n_tiles IS NOT NULL")
    )
    probability_expr = class_probabilities_sql("value")["y_pred1"]
    return pool_terms(terms, ["slide"]).select(
        "slide",
        "n_tiles",
        *named_columns(y_pred1=probability_expr, logit=POOLED_LOGIT),
        "value",
    )
