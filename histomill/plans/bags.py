"""Queries on feature bags and the outputs of the saved attention models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from histomill.defaults import EXTRACTOR, MODEL
from histomill.operators import attention, bags
from histomill.operators.cohorts import select_unlabelled_cohort
from histomill.operators.pooling import mean_pool
from histomill.sources.tables import StudyTables
from histomill.workspace import materialise_with_metrics

log = logging.getLogger(__name__)


def patient_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training patient's bag size, omitting and warning about patients with no bag."""
    tables = StudyTables(spark, data_dir)
    extractor = tables.extractors[EXTRACTOR]
    sizes = bags.compute_bag_sizes(
        tables.training_cohort(), tables["tile_features"], extractor
    )
    sizes, counts = materialise_with_metrics(sizes, n_without="count_if(n_tiles = 0)")
    if counts["n_without"]:
        log.warning("%d cohort patients have no bag", counts["n_without"])
    return sizes.where("n_tiles > 0")


def capped_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a seeded random sample of up to 512 tiles per training patient."""
    tables = StudyTables(spark, data_dir)
    extractor = tables.extractors[EXTRACTOR]
    return bags.capped_bags(
        tables.training_cohort(), tables["tile_features"], extractor
    )


def bag_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean feature vector per slide and extractor."""
    tables = StudyTables(spark, data_dir)
    return mean_pool(tables.vectors(), tables.extractors)


def attention_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's attention weight within its slide, e.g. for a heat map."""
    tables = StudyTables(spark, data_dir)
    return attention.compute_attention_weights(
        tables["tile_features"], tables.models[MODEL]
    )


def top_attention_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight highest-attention tiles per patient for review by a pathologist."""
    tables = StudyTables(spark, data_dir)
    model = tables.models[MODEL]
    return attention.select_top_tiles(
        tables.training_cohort(), tables["tile_features"], model
    )


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each training patient's bag into one attention-weighted vector."""
    tables = StudyTables(spark, data_dir)
    model = tables.models[MODEL]
    return attention.attention_pool(tables.training_cohort(), tables.vectors(), model)


def mil_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities for each training patient with every saved model."""
    return _score_cohort(StudyTables(spark, data_dir)).drop("log_odds")


def slide_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each slide with the main model to show which slides drive a patient's prediction."""
    tables = StudyTables(spark, data_dir)
    return attention.score_slides(tables["tile_features"], tables.models[MODEL])


def mil_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's unweighted and class-weighted cross-entropy on the cohort."""
    return attention.compute_validation_loss(
        _score_cohort(StudyTables(spark, data_dir))
    )


def score_unlabelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify patients without a mutation report using an ensemble of the saved models."""
    tables = StudyTables(spark, data_dir)
    models = [
        model for model in tables.models.values() if model.extractor.name == EXTRACTOR
    ]
    cohort = select_unlabelled_cohort(tables.annotations())
    scores = attention.score_patients(cohort, tables["tile_features"], models)
    return attention.compute_ensemble_predictions(scores)


def _score_cohort(tables: StudyTables) -> DataFrame:
    models = list(tables.models.values())
    return attention.score_patients(
        tables.training_cohort(), tables["tile_features"], models
    )
