"""Test parsing, label precedence and the annotation jobs against hand-computed values."""

import csv
import tracemalloc

import pytest

from histomill.jobs.annotate import (
    AnnotationsTable,
    annotate,
    audit_listing,
    load_sheet_exports,
    scan_archive,
)
from histomill.operators import inventory
from histomill.operators.annotations import build_annotations
from histomill.operators.cohorts import training_cohort
from histomill.operators.labels import HAS_PATIENT, resolve_patient_labels
from histomill.sources.archive import list_folder_entries
from histomill.sources.csv_files import write_csv
from histomill.sources.schemas import ANNOTATION_COLUMNS, SHEET_TABLES
from tests.odd_study import day, listing_row, patient, slide
from tests.support import assert_same_rows, collect_by_key, collect_rows, table

PARSED = {
    "a/TCGA-0W-F000-01Z-00-DX1.x.svs": (
        "TCGA-0W-F000",
        "TCGA-0W-F000-01Z",
        "Primary Tumor",
        "DX",
    ),
    "a/tcga-0w-f_00-05a-1b-ts12.svs": (
        "TCGA-0W-F_00",
        "TCGA-0W-F_00-05A",
        "Code-05",
        "TS",
    ),
    "TCGA-0W-F000/é_TCGA-0W-F000-06A-00-BS1.svs": (
        "TCGA-0W-F000",
        "TCGA-0W-F000/é_T",
        "Metastatic",
        "BS",
    ),
}


def test_barcodes_are_parsed_from_file_names(spark):
    listing = table(
        spark, "slide_listing", [(f" {path}\n", "x", 1, day(0)) for path in PARSED]
    )
    parsed_df = inventory.slide_inventory(listing)
    assert (
        collect_by_key(
            parsed_df["gcs_path", "patient", "sample_id", "sample_type", "slide_type"]
        )
        == PARSED
    )


def test_deduplication_follows_configurable_folder_priority(odd):
    def get_bucket_by_slide(*priority):
        slides = inventory.deduplicate_slides(odd["slide_listing"], *priority)
        return collect_by_key(slides["slide", "source_bucket"])

    assert get_bucket_by_slide()[slide(1)] == "lung_main"
    assert get_bucket_by_slide()[slide(19)] == "annex"
    assert get_bucket_by_slide(["zoo", "exon_cases"])[slide(1)] == "exon_cases"


def test_patient_labels_use_only_highest_priority_sheet(odd):
    labels = collect_by_key(resolve_patient_labels(odd.reports()))
    assert labels[patient(1)] == (
        "LUAD",
        1,
        1,
        ", L1R, Δ9",
        "Deletion | Point",
        "Driver",
    )
    assert labels[patient(3)] == (None, 1, 1, "", "", "Driver")
    assert labels[patient(6)] == ("LUAD", 0, 1, "A2V", "", "Missense, Splice")
    assert labels[patient(7)] == ("LUAD", 0, 0, "", "", "WT")
    assert not {None, "", patient(17), patient(18)} & set(labels)


def test_cohort_options(odd):
    def get_slides(**options):
        return set(collect_by_key(training_cohort(odd.annotations(), **options)))

    assert get_slides(all_cancer_types=True) - get_slides() == {
        slide(3),
        slide(13),
        slide(14),
    }
    assert get_slides(dx_only=True) == {
        name for name in get_slides() if "-DX1." in name.upper()
    }


def test_approximate_counts_are_within_tolerance_and_ignore_duplicates(spark):
    path_expr = "format_string('TCGA-%02d-%04d-01Z-00-DX%d.svs', id % 7, id % 9973, id)"
    listing = spark.range(120_000).selectExpr(
        f"{path_expr} gcs_path", "string(id % 2) source_bucket"
    )
    estimates = collect_by_key(inventory.approximate_counts(listing), 2)
    assert set(estimates) == {
        ("0", "DX"),
        ("1", "DX"),
        ("0", None),
        ("1", None),
        (None, None),
    }
    assert estimates[None, None] == pytest.approx((120_000, 7 * 9973), rel=0.03)
    assert estimates["0", "DX"] == pytest.approx((60_000, 60_000), rel=0.03)
    duplicated_df = listing.union(listing).repartition(3)
    assert collect_by_key(inventory.approximate_counts(duplicated_df), 2) == estimates


def test_annotate_writes_reports_and_overwrites_output(odd, tmp_path, log):
    annotate(odd["slide_listing"].limit(2), odd.reports(), str(tmp_path))
    result = annotate(odd["slide_listing"], odd.reports(), str(tmp_path))

    assert_same_rows(collect_rows(result.rows), collect_rows(odd.annotations()))
    assert (result.summary["n_unmatched"], result.n_copies_dropped) == (4, 6)
    assert "4 slides have no label" in log.text and "'cancer_type': 'LUSC'" in log.text
    [part_file] = (tmp_path / "annotations.csv").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as stream:
        header, *records = csv.reader(stream)
    assert tuple(header) == ANNOTATION_COLUMNS and records == sorted(records)
    assert {record[5] for record in records} == {"01", "06", "07", "11"}


def test_cancer_types_are_written_to_csv_when_over_log_limit(
    odd, tmp_path, monkeypatch, log
):
    monkeypatch.setattr("histomill.jobs.annotate.MAX_LOGGED_CANCER_TYPES", 1)
    annotate(odd["slide_listing"], odd.reports(), str(tmp_path))
    cancer_types_df = odd.spark.read.csv(
        str(tmp_path / "cancer_types.csv"), header=True
    )
    assert sorted(collect_by_key(cancer_types_df)) == [
        "LUAD",
        "LUSC",
        "Unknown",
        "luad",
    ]
    assert log.text.count("'cancer_type'") == 1


def test_rejected_rows_are_quarantined_with_reason(odd, tmp_path):
    audit_listing(odd["slide_listing"], str(tmp_path))
    rejected_df = odd.spark.read.parquet(
        str(tmp_path / "quarantine/listing_lines.parquet")
    )
    counts = collect_by_key(rejected_df.groupBy("reason").count())
    assert counts == {"blank": 3, "wrong_suffix": 2, "no_barcode": 4}


def test_sheet_exports_round_trip(odd, tmp_path):
    for name in SHEET_TABLES:
        write_csv(odd[name], str(tmp_path), name)
    loaded_df = load_sheet_exports(odd.spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        collect_rows(loaded_df), collect_rows(odd.reports().where(HAS_PATIENT))
    )
    assert (
        odd.spark.read.parquet(str(tmp_path / "quarantine/sheet_rows.parquet")).count()
        == 5
    )


def test_archive_is_listed_recursively(spark, tmp_path, log):
    expected = {"a/x.svs": "a", "a/_b/c.svs/d e%20+é.svs": "a", "b/.hidden.svs": "b"}
    for path in [*expected, "a/x.SVS", "a/x.svs.bak", "a_old/x.svs"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    listing = scan_archive(
        spark, {tag: f"{tmp_path}/{tag}/" for tag in ("a", "b", "gone")}
    )
    actual = collect_by_key(listing["gcs_path", "source_bucket"])
    assert actual == {f"{tmp_path}/{path}": tag for path, tag in expected.items()}
    assert "holds 2 slide files" in log.text and "holds 0 slide files" in log.text


def test_incremental_merges_match_full_rebuild(odd, tmp_path):
    listing = odd["slide_listing"]
    reports = odd.reports()
    initial_rows = [
        listing_row(slide(12), "inbox"),
        listing_row(slide(2)),
        listing_row(slide(9)),
    ]
    initial_listing = table(odd.spark, "slide_listing", initial_rows)
    target_table = AnnotationsTable(odd.spark, str(tmp_path))
    target_table.merge(initial_listing, reports.where("sheet != 'driver'"))
    counts = target_table.merge(listing, reports)

    expected = collect_rows(build_annotations(listing, reports))
    assert_same_rows(collect_rows(target_table.read().drop("change_kind")), expected)
    assert counts == {"inserted": len(expected) - 3, "updated": 2}
    change_kinds = collect_by_key(target_table.read()["slide", "change_kind"])
    expected_kinds = {12: "updated", 2: "updated", 9: "unchanged", 1: "inserted"}
    assert {
        number: change_kinds[slide(number)] for number in expected_kinds
    } == expected_kinds

    assert target_table.merge(listing, reports) == {"inserted": 0, "updated": 0}
    assert_same_rows(collect_rows(target_table.read().drop("change_kind")), expected)


def test_flat_folder_listing_is_paginated_and_reads_sizes_in_parallel(spark, tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i:060d}.svs").write_bytes(b"x" * (i % 1000 == 0))
    tracemalloc.start()
    n_entries = sum(1 for _ in list_folder_entries(str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_entries == 20_000 and peak_bytes < 100_000
    listing = scan_archive(spark, {"flat": str(tmp_path)})
    sizes, partition_ids = zip(
        *listing.selectExpr("size_bytes", "spark_partition_id()").collect()
    )
    assert (len(sizes), sum(sizes)) == (20_000, 20)
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism
