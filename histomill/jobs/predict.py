"""Score patients with a trained model of any architecture, from their bags or their slide files."""

import logging

from pyspark.sql import DataFrame

from histomill.defaults import PRIMARY_TUMOUR
from histomill.functions.sql import literal, named_columns, total
from histomill.jobs.audit_files import quarantine_files
from histomill.jobs.extract import ExtractionOptions, extract_slides, get_slide_outcomes
from histomill.models.attention import AttentionMil
from histomill.models.bags import BagModel
from histomill.models.optimiser import TrainingSettings
from histomill.operators.attention import score_patients
from histomill.operators.bag_parts import (
    NO_FOLD,
    Scorer,
    predict_bag_probabilities,
    build_bag_parts,
)
from histomill.operators.inventory import deduplicate_slides
from histomill.sources.bag_store import BagStore
from histomill.sources.files import Folder, ManagedFolder, safe_name
from histomill.sources.tile_sources import ScannerFiles
from histomill.workspace import observe_metrics

log = logging.getLogger(__name__)


def predict(
    cohort: DataFrame,
    vectors: DataFrame,
    model: BagModel,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict the driver probability of each full bag; ``y_true`` is null for unlabelled patients.

    The attention model scores vectors in their input partitions. Other models read bags in parts;
    `settings` control how the work is partitioned and do not affect the scores.
    """
    if isinstance(model.network, AttentionMil):
        scores = score_patients(cohort, vectors, [model])
    else:
        parts = build_bag_parts(cohort, vectors, model.extractor, settings)
        scores = predict_bag_probabilities(
            parts, [Scorer(model.network, model.weights, [NO_FOLD])]
        )
    return scores.select(
        "patient", *named_columns(y_true="nullif(y_true, -1)"), "n_tiles", "y_pred1"
    )


def predict_from_files(
    listing: DataFrame,
    files: DataFrame,
    model: BagModel,
    output_folder: str,
    options: ExtractionOptions = ExtractionOptions(),
) -> DataFrame:
    """Score every patient who has a listed primary tumour file; no mutation sheet is needed.

    `files` has the input schema of `cut_tiles`. Bags are extracted with the model's extractor into
    ``store`` under the output folder, so an interrupted run resumes and other models reuse them.
    A patient's bag holds all vectors from their ``n_files``, of which ``n_slides`` have vectors;
    if none do, ``y_pred1`` is null. The result is also written to ``predictions/MODEL.parquet``,
    and files without vectors are recorded in ``quarantine/slide_files.parquet`` with a reason.
    """
    output = Folder(listing.sparkSession, output_folder)
    extractor = model.extractor
    store = BagStore(output.spark, output / "store")
    primary_slides = (
        deduplicate_slides(listing)
        .where(f"sample_type_code = '{PRIMARY_TUMOUR}'")
        .join(files.select("slide"), "slide", "left_semi")
        .selectExpr("slide", "patient", "-1 AS driver")
    )
    extraction = extract_slides(
        primary_slides, ScannerFiles(files), extractor, store, options=options
    )
    cohort = extraction.plan.steps
    outcomes = get_slide_outcomes(extraction.plan, store, extractor.name)
    reason = "coalesce(reason, decode(outcome, 'empty', 'no_tissue', 'refused', 'unusable_vectors'))"
    quarantine_reasons = outcomes.join(extraction.sizes, "slide").select(
        "slide", *named_columns(reason=reason)
    )
    quarantine_files(quarantine_reasons, output.path)

    count_columns = named_columns(
        n_files="count(*)", n_slides="count(n_tiles)", n_tiles=total("n_tiles")
    )
    bags = cohort.join(store.manifest(extractor.name), "slide", "left")
    scores = predict(cohort, store.vectors(extractor.name), model)["patient", "y_pred1"]
    predictions = (
        bags.groupBy("patient").agg(*count_columns).join(scores, "patient", "left")
    )
    predictions = predictions.select(*named_columns(model=literal(model.name)), "*")

    staging = ManagedFolder(output, "_staging")
    output_name = f"predictions/{safe_name(model.name)}.parquet"
    predictions, observation = observe_metrics(
        predictions, n_scored="count(y_pred1)", n_patients="count(*)"
    )
    predictions.write.parquet(staging.path)
    output.publish(staging.name, output_name)
    log.info(
        "Scored %d of %d patients into %s",
        *observation.get.values(),
        output / output_name,
    )
    return output.read_parquet([output_name], predictions.schema.toDDL())
