"""Select cohorts of annotated slides for feature extraction, training and prediction."""

from itertools import product

from pyspark.sql import DataFrame

from histomill.defaults import DIAGNOSTIC_SLIDE, FOLDS
from histomill.functions.sql import literal, named_columns
from histomill.operators.annotations import IS_MAIN_TYPE, IS_PRIMARY

IS_LABELLED_TUMOUR = f"{IS_PRIMARY} AND driver IN (0, 1)"


def select_extraction_cohort(annotations: DataFrame) -> DataFrame:
    """Return labelled primary tumour slides of any cancer type, keeping all columns."""
    return annotations.where(IS_LABELLED_TUMOUR)


def training_cohort(
    annotations: DataFrame, all_cancer_types: bool = False, dx_only: bool = False
) -> DataFrame:
    """Return labelled primary tumour slides (default: main cancer type, any slide type)."""
    return (
        select_extraction_cohort(annotations)
        .where(_eligibility_sql(literal(all_cancer_types), literal(dx_only)))
        .select("slide", "patient", "slide_type", "driver")
    )


def select_unlabelled_cohort(annotations: DataFrame) -> DataFrame:
    """Return primary tumour slides for patients without a mutation report."""
    slides = annotations.where(f"{IS_PRIMARY} AND driver = -1")
    return slides.select("slide", "patient", "slide_type", "driver")


def get_cohort_patients(cohort: DataFrame) -> DataFrame:
    """Aggregate to one row per patient, with ``y_true`` set to 1 if any slide is a driver slide."""
    return cohort.groupBy("patient").agg(
        *named_columns(y_true="max(driver)", n_slides="count(*)")
    )


def class_weights(cohort: DataFrame) -> DataFrame:
    """Compute the size of each observed class and the weight that gives it half of the loss."""
    class_structs = ", ".join(f"""struct(
            {label} AS y_true,
            count_if(y_true = {label}) AS n_patients,
            sum(n_slides) FILTER (WHERE y_true = {label}) AS n_slides,
            try_divide(count(*), 2 * count_if(y_true = {label})) AS class_weight
        )""" for label in (0, 1))
    totals = get_cohort_patients(cohort).agg(
        *named_columns(classes=f"array({class_structs})")
    )
    return totals.selectExpr("inline(classes)").where("n_patients > 0")


def summarise_cohort_options(annotations: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Summarise training cohort size and class balance for all four option combinations."""
    option_structs = ", ".join(
        f"struct({all_cancer_types} AS include_lusc, {dx_only} AS dx_only)"
        for all_cancer_types, dx_only in product((False, True), repeat=2)
    )
    options_sql = f"inline(array({option_structs}))"
    patients = (
        select_extraction_cohort(annotations)
        .selectExpr("*", options_sql)
        .where(_eligibility_sql("include_lusc", "dx_only"))
        .groupBy("include_lusc", "dx_only", "patient")
        .agg(
            *named_columns(
                positive="count_if(driver = 1)", negative="count_if(driver = 0)"
            )
        )
    )
    # Add a null-patient row per combination so that empty cohorts still appear with zero counts.
    placeholders = annotations.sparkSession.sql(
        f"SELECT {options_sql}, string(NULL), 0L, 0L"
    )
    return (
        patients.union(placeholders)
        .groupBy("include_lusc", "dx_only")
        .agg(
            *named_columns(
                n_slides="sum(positive + negative)",
                n_driver_slides="sum(positive)",
                n_wt_slides="sum(negative)",
                n_patients="count(patient)",
                n_driver_patients="count_if(positive > 0)",
                n_drivers_per_fold=f"count_if(positive > 0) DIV {n_folds}",
            )
        )
    )


def _eligibility_sql(all_cancer_types: str, dx_only: str) -> str:
    is_diagnostic = f"slide_type = {literal(DIAGNOSTIC_SLIDE)}"
    return (
        f"({all_cancer_types} OR {IS_MAIN_TYPE}) AND (NOT {dx_only} OR {is_diagnostic})"
    )
