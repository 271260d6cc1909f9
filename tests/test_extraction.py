import json
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from histomill.jobs.extract import (
    ExtractionOptions,
    ExtractorError,
    extract_features,
    extract_slides,
    plan_extraction,
    get_slide_outcomes,
    find_stale_folders,
)
from histomill.jobs.study import run_study
from histomill.models.optimiser import TrainingSettings
from histomill.operators.joins import Lookup
from histomill.operators.store_files import get_observed_progress
from histomill.operators.tiles import bad_tiles
from histomill.operators.wide_rows import with_row_ids
from histomill.plans.catalogue import QUERIES
from histomill.plans.definitions import read_definition
from histomill.sources import tile_sources
from histomill.sources.bag_store import BagStore
from histomill.sources.csv_files import read_annotations
from histomill.sources.runs import RunFolders
from histomill.sources.tile_records import TileRecords
from histomill.sources.tile_sources import TileTable, iter_slide_ranges
from tests import brute_force
from tests.odd_study import slide
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_rows,
    run_sql,
    session_settings,
    table,
    work_done,
)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def extract(tables, folder, extractor=None, **options):
    store = BagStore(tables.spark, str(folder))
    inputs = (
        tables.annotations(),
        tables.tiles(),
        extractor or tables.extractors["vit_large"],
    )
    return extract_features(
        *inputs, store, tables["store_files"], ExtractionOptions(**options)
    )


def stored_vectors(tables, folder):
    return collect_by_key(
        BagStore(tables.spark, str(folder)).vectors().drop("extractor"), 3
    )


def get_pending_slides(tables):
    steps = collect_rows(run_sql(read_definition("next_steps"), tables.folder))
    return {name for name, _, _, step in steps if step in ("embed", "tile")}


def expected_vectors(tables, normaliser):
    tiles = collect_rows(tables["slide_tiles"])
    extractor = tables.extractors["vit_large"]
    return brute_force.extract(tiles, get_pending_slides(tables), extractor, normaliser)


def file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def count_vectors_on_disk(store_folder):
    return sum(
        pq.read_metadata(path).num_rows
        for path in store_folder.glob("vectors/**/*.parquet")
    )


def test_plan_fills_batches_and_is_deterministic(shared):
    plan = QUERIES["extraction_plan"](shared.spark, shared.folder)
    assert_matches_sql(
        plan.drop("batch_no"), read_definition("next_steps"), shared.folder
    )
    batches = {
        name: n
        for name, n in collect_by_key(plan["slide", "batch_no"]).items()
        if n is not None
    }
    assert batches.keys() == get_pending_slides(shared)
    assert Counter(batches.values()) == {1: 150, 2: len(batches) - 150}
    assert collect_by_key(
        QUERIES["extraction_plan"](shared.spark, shared.folder)
    ) == collect_by_key(plan)


def test_extracted_bags_match_brute_force_reference(shared):
    actual = collect_by_key(
        QUERIES["extract_feature_bags"](shared.spark, shared.folder), 3
    )
    brute_force.assert_same_arrays(actual, expected_vectors(shared, "macenko"))


@pytest.mark.usefixtures("any_size")
def test_extraction_reports_counts_cleans_up_and_is_idempotent(odd, tmp_path, log):
    result = extract(odd, tmp_path)
    expected = expected_vectors(odd, "macenko")
    brute_force.assert_same_arrays(stored_vectors(odd, tmp_path), expected)
    assert (result.n_new_bags, result.n_bad_tiles) == (
        len({key[0] for key in expected}),
        5,
    )
    quarantined = odd.spark.read.parquet(str(tmp_path / "quarantine/tiles.parquet"))
    assert collect_by_key(quarantined, 3) == collect_by_key(
        bad_tiles(odd["slide_tiles"]).distinct(), 3
    )
    assert "stay to do" in log.text and not list(tmp_path.glob("records/**/*.parquet"))
    assert (
        json.loads((tmp_path / "extractors/vit_large.json").read_text())["input_px"]
        == 7
    )

    mtimes_before = file_mtimes(tmp_path)
    rerun = extract(odd, tmp_path)
    assert rerun.n_new_bags == 0 and file_mtimes(tmp_path) == mtimes_before
    assert rerun.plan.n_remaining == result.plan.n_remaining - result.n_new_bags > 0


def test_dry_run_writes_nothing(odd, tmp_path):
    result = extract(odd, tmp_path, dry_run=True, sample=2, slides_per_batch=1)
    assert result.plan.n_batches == result.plan.n_remaining == 4 - result.plan.n_done
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("owner", "step"),
    [(BagStore, "stage"), (BagStore, "confirm"), (TileRecords, "remove")],
)
def test_restart_after_crash_matches_uninterrupted_run(
    odd, tmp_path, monkeypatch, owner, step
):
    original, calls = getattr(owner, step), []

    def crash_on_second_call(self, *args, **kwargs):
        calls.append(step)
        if len(calls) == 2:
            raise SimulatedCrash
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, crash_on_second_call)
        extract(
            odd,
            tmp_path,
            normaliser="reinhard",
            slides_per_batch=7,
            batches_per_commit=1,
        )
    records = TileRecords(
        BagStore(odd.spark, str(tmp_path)).journal, "records/vit_large/reinhard"
    )
    committed = stored_vectors(odd, tmp_path)
    mtimes_before = file_mtimes(tmp_path / "vectors")
    assert committed and len(records.sets()) == 1

    result = extract(odd, tmp_path, normaliser="reinhard")
    expected = expected_vectors(odd, "reinhard")
    brute_force.assert_same_arrays(stored_vectors(odd, tmp_path), expected)
    n_added = len({key[0] for key in expected.keys() - committed.keys()})
    assert result.n_new_bags + result.n_recovered_bags == n_added
    assert bool(result.n_recovered_bags) == (step == "confirm")
    assert mtimes_before.items() <= file_mtimes(tmp_path).items() and not records.sets()
    assert count_vectors_on_disk(tmp_path) == len(expected)
    assert list(
        collect_by_key(find_stale_folders(BagStore(odd.spark, str(tmp_path))))
    ) == ["tile_records"]


def test_commits_respect_size_limit_and_read_only_their_partition(
    shared, tmp_path, monkeypatch
):
    original_write = TileRecords.write
    commit_bytes = []
    partitions_read = []

    def write_spy(records, tiles):
        written = original_write(records, tiles)
        commit_bytes.append(records.read().selectExpr("sum(length(pixels))").first()[0])
        partitions_read.append({path.split("/")[-2] for path in tiles.inputFiles()})
        return written

    monkeypatch.setattr(TileRecords, "write", write_spy)
    result = extract(
        shared, tmp_path, normaliser="none", slides_per_batch=9, commit_gb=1.5e-4
    )
    expected = expected_vectors(shared, "none")
    brute_force.assert_same_arrays(stored_vectors(shared, tmp_path), expected)
    assert result.n_new_bags == len({key[0] for key in expected})
    assert (
        1 < len(commit_bytes) < result.plan.n_batches and max(commit_bytes) <= 150_000
    )
    assert partitions_read == [
        {f"range_no={i + 1}"} for i in range(len(partitions_read))
    ]
    assert not list(tmp_path.glob("staging/*")) and not list(tmp_path.glob("journal/*"))


@pytest.mark.parametrize("is_sorted", [False, True])
def test_read_amplification_is_bounded_across_twenty_commits(
    spark, tmp_path, is_sorted
):
    slide_expr = (
        f"format_string('s%03d', {'id DIV 20' if is_sorted else 'id % 200'}) AS slide"
    )
    noise_expr = "unhex(array_join(transform(sequence(1, 48), n -> sha2(concat(id, ':', n), 512)), ''))"
    df = spark.range(0, 4000, numPartitions=20).selectExpr(
        slide_expr, "id", f"{noise_expr} AS pixels"
    )
    df.write.parquet(str(tmp_path / "tiles"))
    table_bytes = sum(path.stat().st_size for path in tmp_path.glob("tiles/*.parquet"))
    tiles = with_row_ids(spark.read.parquet(str(tmp_path / "tiles")))
    ranges = [(f"s{start:03d}", f"s{start + 9:03d}") for start in range(0, 200, 10)]
    slide_lookup = Lookup.of(tiles["slide",].distinct(), "slide")
    store = BagStore(spark, tmp_path / "store")

    pushdown_pattern = (
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(slide[^]]*LessThanOrEqual\(slide"
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        with work_done(spark) as metrics:
            for bounds, range_df in zip(
                ranges,
                iter_slide_ranges(tiles, ranges, slide_lookup, store.journal),
                strict=True,
            ):
                slides = range_df.toArrow()["slide"].to_pylist()
                assert (min(slides), max(slides), len(slides)) == (*bounds, 200)
                plan = range_df._jdf.queryExecution().executedPlan().toString()
                assert bool(re.search(pushdown_pattern, plan)) == is_sorted
    assert 0.9 < metrics["bytes_read"] / table_bytes < (1.5 if is_sorted else 2.5)
    assert (tmp_path / "store").exists() != is_sorted and not list(
        tmp_path.glob("store/*/*")
    )


def test_sparse_slide_selection_scans_pixels_once(odd, tmp_path):
    spark = odd.spark
    slide_expr = "format_string('s%02d', id % 40) AS slide"
    noise_expr = "unhex(array_join(transform(sequence(1, 48), n -> sha2(concat(id, ':', n), 512)), ''))"
    geometry_exprs = ["int(id) AS grid_x", "0 AS grid_y", "32 AS tile_px"]
    df = spark.range(0, 4000, numPartitions=2).selectExpr(
        slide_expr, *geometry_exprs, f"{noise_expr} AS pixels"
    )
    df.write.parquet(str(tmp_path / "tiles"))
    table_bytes = sum(path.stat().st_size for path in tmp_path.glob("tiles/*.parquet"))
    source = TileTable(with_row_ids(spark.read.parquet(str(tmp_path / "tiles"))))
    boundary_slides = spark.range(0, 40, 39).selectExpr(
        slide_expr, "'p' AS patient", "1 AS driver"
    )
    inputs = source, odd.extractors["vit_large"], BagStore(spark, tmp_path / "store")
    with work_done(spark) as metrics:
        result = extract_slides(
            boundary_slides, *inputs, options=ExtractionOptions("none")
        )
    assert result.n_new_bags == 2 and 0.9 < metrics["bytes_read"] / table_bytes < 1.5


@pytest.mark.parametrize("has_addresses", [True, False])
def test_copying_tiles_preserves_results_with_duplicate_invalid_or_null_slide_rows(
    odd, tmp_path, monkeypatch, has_addresses
):
    base_tiles = odd["slide_tiles"]
    null_slide_tiles = base_tiles.selectExpr(
        "string(NULL) AS slide", *base_tiles.columns[1:]
    )
    base_tiles.union(base_tiles).union(null_slide_tiles).write.parquet(
        str(tmp_path / "tiles")
    )
    tiles = odd.spark.read.parquet(str(tmp_path / "tiles"))
    tiles = with_row_ids(tiles) if has_addresses else tiles
    monkeypatch.setattr(tile_sources, "MAX_COPIED_SHARE", 2)
    inputs = odd.annotations(), tiles, odd.extractors["vit_large"]
    result = extract_features(
        *inputs, BagStore(odd.spark, tmp_path / "store"), odd["store_files"]
    )
    actual = stored_vectors(odd, tmp_path / "store")
    brute_force.assert_same_arrays(actual, expected_vectors(odd, "macenko"))
    assert result.n_bad_tiles == 5


def single_batch_commits(odd, slide_names: list, sizes) -> list[tuple]:
    cohort = table(odd.spark, "slide string", zip(slide_names))
    cohort = cohort.selectExpr("slide", "'p' AS patient", "1 AS driver")
    plan = plan_extraction(
        cohort, get_observed_progress(odd["store_files"].limit(0)), 2
    )
    commits = plan.commits(sizes, ExtractionOptions(batches_per_commit=1))
    return [
        (c.first_batch, c.last_batch, c.first_slide, c.last_slide, c.share)
        for c in commits
    ]


def test_single_batch_commits_are_planned_without_reading_tiles(odd):
    sizes = odd.tiles().selectExpr(
        "slide", "double(raise_error('tiles were read')) AS n_bytes"
    )
    names = sorted({slide for [slide] in collect_rows(odd.tiles().select("slide"))})[:3]
    expected = [(1, 1, names[0], names[1], 1.0), (2, 2, names[2], names[2], 1.0)]
    assert single_batch_commits(odd, names, sizes) == expected


def test_single_batch_commits_handle_null_slides_duplicates_and_missing_sizes(odd):
    rows = [(None, 1.0), ("a", None), ("b", 1e15)]
    sizes = table(odd.spark, "slide string, n_bytes double", rows)
    expected = [(1, 1, "a", "a", 1.0), (2, 2, "b", "b", 1.0), (3, 3, "c", "c", 1.0)]
    assert single_batch_commits(odd, [None, *"abbc"], sizes) == expected


def test_fully_selected_range_is_read_without_copying(odd):
    source = TileTable(odd.tiles())
    cohort = source.rows.selectExpr("slide", "'p' AS patient", "1 AS driver").distinct()
    plan = plan_extraction(cohort, get_observed_progress(odd["store_files"].limit(0)))
    [commit] = plan.commits(
        source.sizes(plan.batches(1, plan.n_batches)), ExtractionOptions()
    )
    with source.tiles(source.rows, commit.share) as tiles:
        assert commit.share == 1 and tiles.inputFiles() == source.rows.inputFiles()


def test_nan_vectors_are_rejected_and_recomputed_with_valid_extractor(odd, tmp_path):
    valid_extractor = odd.extractors["vit_large"]
    nan_extractor = replace(
        valid_extractor,
        network=replace(
            valid_extractor.network, bias=valid_extractor.network.bias * np.nan
        ),
    )
    expected = expected_vectors(odd, "macenko")
    result = extract(odd, tmp_path, nan_extractor)
    assert (result.n_new_bags, result.n_refused_bags) == (
        0,
        len({key[0] for key in expected}),
    )
    assert not stored_vectors(odd, tmp_path)
    outcomes = get_slide_outcomes(
        result.plan, BagStore(odd.spark, str(tmp_path)), "vit_large"
    )
    assert collect_by_key(outcomes.where("outcome = 'refused'")).keys() == {
        key[0] for key in expected
    }
    assert extract(odd, tmp_path, valid_extractor).n_new_bags == result.n_refused_bags
    brute_force.assert_same_arrays(stored_vectors(odd, tmp_path), expected)


def test_commit_with_no_valid_bags_raises_extractor_error(odd, tmp_path):
    valid_extractor = odd.extractors["vit_large"]
    nan_extractor = replace(
        valid_extractor,
        network=replace(
            valid_extractor.network, bias=valid_extractor.network.bias * np.nan
        ),
    )
    cohort = (
        odd["slide_tiles"]
        .selectExpr("slide", "'p' AS patient", "1 AS driver")
        .distinct()
    )
    store = BagStore(odd.spark, str(tmp_path))
    options = ExtractionOptions("none", slides_per_batch=1, batches_per_commit=3)
    with pytest.raises(ExtractorError, match="no good one in the batches 1 to 3"):
        extract_slides(
            cohort, TileTable(odd.tiles()), nan_extractor, store, options=options
        )
    assert (tmp_path / "staging").exists() and not list(tmp_path.glob("staging/*"))


def test_store_rejects_incomplete_bags_and_mismatched_extractor_config(odd, tmp_path):
    vit_large = odd.extractors["vit_large"]
    store = BagStore(odd.spark, str(tmp_path))
    vectors = odd["tile_features"].where(f"slide IN ('{slide(4)}', '{slide(9)}')")
    assert store.put(vectors.where("extractor = 'vit_large'"), vit_large, "none") == (
        1,
        1,
    )
    assert list(collect_by_key(store.manifest().drop("extractor"))) == [slide(9)]
    assert {key[0] for key in stored_vectors(odd, tmp_path)} == {slide(9)}
    wider = replace(odd.extractors["vit_giant"], name="vit_large")
    retrained = replace(
        vit_large, network=replace(vit_large.network, bias=vit_large.network.bias + 1)
    )
    mismatches = {"normaliser": (vit_large, "macenko"), "num_features": (wider, "none")}
    for field, (extractor, normaliser) in (
        mismatches | {"network": (retrained, "none")}
    ).items():
        with pytest.raises(ValueError, match=field):
            extract(odd, tmp_path, extractor, normaliser=normaliser)


def test_sample_run_extracts_only_sampled_slides(odd, tmp_path):
    result = extract(odd, tmp_path, normaliser="none", sample=6)
    annotations = read_annotations(odd.spark, str(tmp_path / "sampled_annotations.csv"))
    sample = collect_by_key(annotations["slide", "sample_type_code"])
    assert list(sample.values()) == ["01"] * 12
    expected = {
        key: v for key, v in expected_vectors(odd, "none").items() if key[0] in sample
    }
    brute_force.assert_same_arrays(stored_vectors(odd, tmp_path), expected)

    outcomes = collect_by_key(
        get_slide_outcomes(result.plan, BagStore(odd.spark, str(tmp_path)), "vit_large")
    )
    assert outcomes.keys() == sample.keys()
    assert {row[1] for row in outcomes.values()} == {"done", "extracted", "empty"}
    pending_slides = get_pending_slides(odd)
    for name, (_, *actual) in outcomes.items():
        norms = [
            np.linalg.norm(vector) for key, vector in expected.items() if key[0] == name
        ]
        if norms:
            assert actual == ["extracted", len(norms), pytest.approx(np.mean(norms))]
        else:
            assert actual == ["empty" if name in pending_slides else "done", 0, None]


def test_upsert_merges_extracted_bags_into_imported_bags(odd):
    tiles = collect_rows(odd["slide_tiles"])
    extractor = odd.extractors["vit_large"]
    new_vectors = brute_force.extract(
        tiles, {row[0] for row in tiles}, extractor, "none"
    )
    existing_bags = collect_rows(
        run_sql(read_definition("feature_bag_store"), odd.folder)
    )
    expected = {row[:2]: ("kept", row[2]) for row in existing_bags}
    for bag_key, n_tiles in Counter(
        ("vit_large", key[0]) for key in new_vectors
    ).items():
        expected[bag_key] = "replaced" if bag_key in expected else "added", n_tiles
    merged = QUERIES["bag_store_upsert"](odd.spark, odd.folder)
    assert collect_by_key(merged.drop("mean_norm"), 2) == expected


def test_study_runs_end_to_end_and_reuses_store_on_rerun(shared, tmp_path):
    extractor = shared.extractors["vit_large"]
    training = TrainingSettings(epochs=5, peak_rate=0.05)
    summary = run_study(shared, str(tmp_path), extractor, training=training).first()

    new_vectors = expected_vectors(shared, "macenko")
    pending_slides = get_pending_slides(shared)
    vectors = [
        row
        for row in collect_rows(shared["tile_features"])
        if row[0] not in pending_slides
    ]
    vectors += [
        (name, "vit_large", x, y, list(vector))
        for (name, x, y), vector in new_vectors.items()
    ]
    bags = brute_force.patient_bags(
        collect_rows(shared.training_cohort()), vectors, extractor
    ).values()
    n_driver = sum(label for label, _ in bags)
    assert summary[:6] == (
        shared.annotations().count(),
        len({key[0] for key in new_vectors}),
        len(bags),
        n_driver,
        len(bags) - n_driver,
        sum(len(tiles) for _, tiles in bags),
    )
    folders = RunFolders(shared.spark, str(tmp_path / "runs"))
    labels, scores = zip(
        *collect_rows(folders.pooled(folders.runs())["y_true", "y_pred1"])
    )
    assert summary.oof_auc == pytest.approx(brute_force.auc(labels, scores))
    assert summary.oof_auc >= 0.7

    mtimes_before = file_mtimes(tmp_path / "store")
    rerun = run_study(shared, str(tmp_path), extractor, training=training).first()
    assert tuple(rerun) == pytest.approx(tuple(summary))
    assert file_mtimes(tmp_path / "store") == mtimes_before
