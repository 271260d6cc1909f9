"""Seeded sampling and cross-validation folds.

Randomness comes from hashing the seed with a row's key rather than from a random number
generator, so a given seed produces the same result regardless of partitioning or retries.
"""

import logging

from pyspark.sql import DataFrame

from histomill.defaults import FOLDS, SEED
from histomill.functions.sql import named_columns, total
from histomill.operators.cohorts import get_cohort_patients
from histomill.operators.joins import Lookup
from histomill.operators.ordering import shuffle_within_groups

log = logging.getLogger(__name__)


def draw_balanced_sample(
    slides: DataFrame, n_per_class: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `n_per_class` driver and wild-type slides each, capped at the driver count."""
    if n_per_class < 1:
        raise ValueError(
            f"A sample needs at least one slide per class, not {n_per_class}"
        )
    class_sizes = {"n_driver": "count_if(driver = 1)", "n_wt": "count_if(driver = 0)"}
    shuffled = shuffle_within_groups(slides, ["driver"], "slide", seed, **class_sizes)
    n_driver = min(n_per_class, shuffled.measures["n_driver"])
    n_wt = min(n_driver, shuffled.measures["n_wt"])
    if n_wt < n_per_class:
        log.warning(
            "Asked for %d slides per class, but can draw only %d driver and %d wild-type slides",
            n_per_class,
            n_driver,
            n_wt,
        )
    return shuffled.rows.where(f"driver IN (0, 1) AND place <= {n_driver}").select(
        *slides.columns
    )


def stratified_folds(
    cohort: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the label and stratified fold assignment of each patient in the cohort."""
    return with_folds(
        get_cohort_patients(cohort).select("patient", "y_true"), n_folds, seed
    )


def with_folds(
    patients: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Shuffle patients within each ``y_true`` class and assign ``fold`` 1, 2, ... round-robin.

    Assignment starts with the class of the smallest patient id and continues through the other,
    so fold sizes differ by at most one patient, overall and within each class.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    shuffled = shuffle_within_groups(
        patients, ["y_true"], "patient", seed, first_class="min_by(y_true, patient)"
    )
    first_class = shuffled.measures["first_class"] or 0
    n_patients = shuffled.measures["n_rows"]
    class_offset = f"if(y_true = {first_class}, 0, {n_patients} - place_total)"
    fold_expr = f"int(({class_offset} + place - 1) % {n_folds}) + 1"
    return shuffled.rows.select(*patients.columns, *named_columns(fold=fold_expr))


def assign_train_val_splits(
    cohort: DataFrame, patient_folds: DataFrame, n_folds: int = FOLDS
) -> DataFrame:
    """Return one row per fold and slide, marked "val" in the patient's fold and "train" otherwise."""
    val_folds = patient_folds.selectExpr("patient", "fold AS own_fold")
    return (
        Lookup.of(val_folds, "patient")
        .attach(cohort)
        .selectExpr("*", f"explode(sequence(1, {n_folds})) AS fold")
        .selectExpr(
            "fold",
            "slide",
            "patient",
            "driver",
            "if(fold = own_fold, 'val', 'train') AS split_role",
        )
    )


def fold_sizes(patient_folds: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Count patients by class in each fold's train and validation splits, with zeros if empty."""
    split_structs = ", ".join(
        f"""struct(
            {fold} AS fold,
            '{role}' AS split_role,
            count_if({in_split}) AS n_patients,
            count_if({in_split} AND y_true = 1) AS n_driver,
            count_if({in_split} AND y_true = 0) AS n_wt
        )"""
        for fold in range(1, n_folds + 1)
        for role, in_split in (("train", f"fold != {fold}"), ("val", f"fold = {fold}"))
    )
    return patient_folds.agg(
        *named_columns(sides=f"array({split_structs})")
    ).selectExpr("inline(sides)")


def build_fold_report(
    cohort: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Report patient and driver counts for each fold's train and validation splits.

    Folds where either split lacks a class are flagged. Every row also includes the cohort's
    ``n_slides``.
    """
    fold_structs = ", ".join(f"""struct(
            {fold} AS fold,
            count_if(fold != {fold}) AS n_train,
            count_if(fold != {fold} AND y_true = 1) AS n_train_driver,
            count_if(fold = {fold}) AS n_val,
            count_if(fold = {fold} AND y_true = 1) AS n_val_driver
        )""" for fold in range(1, n_folds + 1))
    totals = with_folds(get_cohort_patients(cohort), n_folds, seed).agg(
        *named_columns(lines=f"array({fold_structs})", n_slides=total("n_slides"))
    )
    sizes = totals.selectExpr("inline(lines)", "n_slides")
    lacks_class = "n_train_driver IN (0, n_train) OR n_val_driver IN (0, n_val)"
    return sizes.select(
        *sizes.columns[:-1], *named_columns(lacks_class=lacks_class), "n_slides"
    )
