"""Resolve one label per patient from three manually maintained mutation sheets.

The sheets are unioned and aggregated once, so applying precedence takes one shuffle and no joins.
Patient IDs are compared exactly, since normalising whitespace or case could mislabel a patient.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from histomill.defaults import MAIN_CANCER_TYPE
from histomill.functions.sql import decode, literal, named_columns, total

HAS_PATIENT = "coalesce(patient_id, '') != ''"

_REPORT_COLUMNS = ("cancer_type", "protein_change", "driver_category", "mutation_class")


class MutationSheets(NamedTuple):
    """The mutation sheets, ordered from highest to lowest precedence."""

    driver: DataFrame
    other: DataFrame
    wild_type: DataFrame


def union_sheets(sheets: MutationSheets) -> DataFrame:
    """Union all sheets into one reports table, with a ``sheet`` column identifying the source.

    The wild-type sheet has no cancer type; it lists patients of the main type only.
    """
    wild_type = sheets.wild_type.selectExpr(
        "sheet_row", "patient_id", f"{literal(MAIN_CANCER_TYPE)} AS cancer_type"
    )
    aligned_sheets = []
    for name, sheet in sheets._replace(wild_type=wild_type)._asdict().items():
        existing_columns = sheet.columns
        column_exprs = {
            c: c if c in existing_columns else "string(NULL)" for c in _REPORT_COLUMNS
        }
        aligned_sheets.append(
            sheet.select(
                *named_columns(sheet=literal(name)),
                "sheet_row",
                "patient_id",
                *named_columns(**column_exprs),
            )
        )
    return reduce(DataFrame.union, aligned_sheets)


def resolve_patient_labels(reports: DataFrame) -> DataFrame:
    """Resolve each patient's label and mutation details from their highest-precedence sheet only.

    The cancer type is the patient's first non-null value in that sheet.
    """
    precedence = decode(
        "sheet", {name: rank for rank, name in enumerate(MutationSheets._fields)}
    )
    sort_key = (
        f"struct({precedence}, cancer_type IS NULL, sheet_row, sheet, cancer_type)"
    )
    patients = (
        reports.where(HAS_PATIENT)
        .groupBy("patient_id")
        .agg(
            *named_columns(
                top=f"min({sort_key})",
                driver_changes=_string_agg_sql("protein_change", "sheet = 'driver'"),
                other_changes=_string_agg_sql("protein_change", "sheet = 'other'"),
                categories=_string_agg_sql(
                    "driver_category", "sheet = 'driver'", separator=" | "
                ),
                classes=_string_agg_sql("mutation_class", "sheet = 'other'"),
            )
        )
    )
    return patients.select(
        *named_columns(
            patient="patient_id",
            cancer_type="top.cancer_type",
            driver="int(top.sheet = 'driver')",
            mutated="int(top.sheet != 'wild_type')",
            protein_change="if(top.sheet = 'driver', driver_changes, other_changes)",
            driver_category="categories",
            mutation_class="""
                CASE top.sheet WHEN 'driver' THEN 'Driver' WHEN 'other' THEN classes ELSE 'WT' END
            """,
        )
    )


def label_conflicts(reports: DataFrame) -> DataFrame:
    """Return patients with multiple sheets or cancer types, and the sheet that takes precedence."""
    patients = _count_rows_per_sheet(
        reports.where(HAS_PATIENT),
        types="sort_array(collect_set(cancer_type) FILTER (WHERE sheet != 'wild_type'))",
    )
    has_conflict = "sign(driver) + sign(other) + sign(wild_type) > 1 OR size(types) > 1"
    return patients.where(has_conflict).select(
        "patient",
        *named_columns(
            n_driver_rows="driver",
            n_other_rows="other",
            n_wild_type_rows="wild_type",
            cancer_types="array_join(types, ', ')",
            winning_sheet="if(driver > 0, 'driver', 'other')",
        ),
    )


def summarise_sheets(reports: DataFrame) -> DataFrame:
    """Count rows and patients for each sheet, and for ``driver`` and ``other`` combined."""
    row_count_exprs = {
        "driver": ("driver", "0"),
        "other": ("other", "driver"),
        "wild_type": ("wild_type", "driver + other"),
        "mutated": ("driver + other", "0"),
    }
    sheet_structs = ", ".join(f"""struct(
            '{sheet}' AS sheet,
            {total(n_rows)} AS n_rows,
            {total(f"if(patient IS NULL, {n_rows}, 0)")} AS n_without_patient,
            count(patient) FILTER (WHERE {n_rows} > 0) AS n_patients,
            count(patient) FILTER (WHERE {n_rows} > 0 AND {n_overriding_rows} > 0) AS n_overruled
        )""" for sheet, (n_rows, n_overriding_rows) in row_count_exprs.items())
    return (
        _count_rows_per_sheet(reports)
        .agg(*named_columns(lines=f"array({sheet_structs})"))
        .selectExpr("inline(lines)")
    )


def _count_rows_per_sheet(reports: DataFrame, **aggregates: str) -> DataFrame:
    counts = {sheet: f"count_if(sheet = '{sheet}')" for sheet in MutationSheets._fields}
    patients = reports.groupBy(*named_columns(patient="nullif(patient_id, '')"))
    return patients.agg(*named_columns(**counts, **aggregates))


def _string_agg_sql(column: str, condition: str, separator: str = ", ") -> str:
    values = f"collect_set({column}) FILTER (WHERE {condition})"
    return f"array_join(sort_array({values}), {literal(separator)})"
