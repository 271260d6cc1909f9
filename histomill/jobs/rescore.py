"""Incrementally update patient scores as a bag store grows, reading only the changed bags.

    FOLDER/MODEL-DIGEST/   per slide: its bag's checksum, and its softmax term under that model

A pooled slide is equivalent to a single tile, so any cohort can be scored from these terms alone.
Changing labels or reassigning a slide to another patient therefore requires no vector reads.
"""

import hashlib
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from histomill.functions.sql import named_columns
from histomill.models.bags import BagModel, flatten_weights
from histomill.operators.attention import compute_attention_terms, log_odds_sql
from histomill.operators.joins import Lookup
from histomill.operators.softmax import (
    POOLED_LOGIT,
    softmax_weight_sql,
    class_probabilities_sql,
    pool_terms,
)
from histomill.sources.bag_store import BagStore
from histomill.sources.files import safe_name
from histomill.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

# When a slide's bag is removed, every column except slide is null.
_TERMS_SCHEMA = """
    slide string, revision string, n_tiles long, top double, logit double, value array<double>
"""

# A bag without a checksum is versioned by its write ID, so it is pooled again when it moves.
_REVISION_EXPR = "coalesce(concat(n_tiles, ':', checksum), write_id)"


class RefreshResult(NamedTuple):
    """Counts of the slides added, replaced and removed by a refresh."""

    n_added: int
    n_replaced: int
    n_removed: int


class PooledSlides:
    """Per-slide pooled terms for one attention model. Each set of weights has its own table."""

    def __init__(self, spark: SparkSession, folder: str, model: BagModel):
        self._model = model
        self._log_odds = log_odds_sql("value", model)
        digest = hashlib.sha256(model.extractor.name.encode())
        digest.update(flatten_weights(model.weights))
        path = f"{folder}/{safe_name(model.name)}-{digest.hexdigest()[:16]}"
        self._table = UpsertTable(spark, path, _TERMS_SCHEMA, keys=["slide"])

    def refresh(self, store: BagStore) -> RefreshResult:
        """Pool new and changed bags and clear the terms of removed bags, in one commit.

        Only writes containing new or changed bags are read, and no vectors are shuffled. Changes
        are detected by checksum, so repacking or compacting the store triggers no recomputation.
        If a bag's size differs from its committed size, the job fails and the table is unchanged.
        """
        extractor = self._model.extractor.name
        current = store.inventory(extractor).select(
            "slide",
            "write_id",
            *named_columns(revision=_REVISION_EXPR, n_confirmed="n_tiles"),
        )
        previous = self._terms().selectExpr("slide", "revision AS known")
        changes = Lookup.of(
            current.join(previous, "slide", "full").where("NOT revision <=> known"),
            "slide",
            n_added="count_if(known IS NULL)",
            n_replaced="count_if(known != revision)",
            n_removed="count_if(revision IS NULL)",
            writes="collect_set(write_id)",
        )
        counts = RefreshResult(
            *(changes.measures[name] for name in RefreshResult._fields)
        )
        if write_ids := changes.measures["writes"]:
            self._table.upsert(
                self._pooled(store.vectors(extractor, write_ids=write_ids), changes)
            )
        elif counts.n_removed:
            self._table.upsert(changes.rows.select("slide"))
        log.info("Pooled %d new and %d replaced bags, and forgot %d", *counts)
        return counts

    def score_patients(self, cohort: DataFrame) -> DataFrame:
        """Return bag size, max attention and score per patient with a bag as of the last refresh.

        ``y_true`` is null for unlabelled patients, and ``pooled`` is the bag's pooled vector.
        """
        terms = self._terms().join(cohort.select("slide", "patient", "driver"), "slide")
        bags = pool_terms(terms, ["patient"], top="top", driver="driver")
        return bags.select("*", *named_columns(log_odds=self._log_odds)).select(
            "patient",
            *named_columns(
                y_true="nullif(driver, -1)",
                n_tiles="n_tiles",
                max_attention=softmax_weight_sql("top"),
                y_pred1=class_probabilities_sql("log_odds")["y_pred1"],
                pooled="value",
            ),
        )

    def _terms(self) -> DataFrame:
        return self._table.read().where("revision IS NOT NULL")

    def _pooled(self, vectors: DataFrame, changes: Lookup) -> DataFrame:
        terms = compute_attention_terms(
            changes.prefilter(vectors), self._model, are_distinct=True
        )
        error_message = (
            "concat('The bag of ', slide, ' is not whole; repair the store')"
        )
        n_tiles = f"if(n_tiles <=> n_confirmed, n_tiles, raise_error({error_message}))"
        return changes.rows.join(
            pool_terms(terms, ["slide"], top="top"), "slide", "left"
        ).select(
            "slide",
            "revision",
            "top",
            "value",
            *named_columns(n_tiles=n_tiles, logit=POOLED_LOGIT),
        )
