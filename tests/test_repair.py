"""Tests for detecting and isolating bag store corruption. All corruption is simulated."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from histomill.cli import main
from histomill.jobs.maintain import compact_store, repack_store
from histomill.jobs.repair import repair_store, verify_store
from histomill.operators import joins
from histomill.sources.bag_store import BagStore, MissingVectorsError
from tests import brute_force
from tests.support import collect_by_key, session_settings, work_done
from tests.test_extraction import (
    SimulatedCrash,
    expected_vectors,
    extract,
    file_mtimes,
    stored_vectors,
)
from tests.test_store_upkeep import NO_COALESCE_CONF, bags, summarize_slides, stop
from tests.test_wide_rows import is_column_shuffled

SIZES = {"huge": 300, **{f"s{n}": n + 1 for n in range(30)}}


@pytest.fixture
def store(odd, tmp_path) -> BagStore:
    """Create a store from one multi-file write, with the "huge" bag spanning several files."""
    store = BagStore(odd.spark, str(tmp_path / "store"))
    with session_settings(odd.spark, NO_COALESCE_CONF):
        store.put(bags(odd.spark, 1.0, **SIZES), odd.extractors["vit_large"])
    return store


def slides_by_file(folder: Path) -> dict[Path, set[str]]:
    paths = sorted(folder.glob("store/vectors/**/*.parquet"))
    return {
        path: set(pq.ParquetFile(path).read()["slide"].to_pylist()) for path in paths
    }


def find_slide_file(slide: str, folder: Path) -> tuple[Path, set[str]]:
    """Return a file containing vectors for the slide, along with all slides in that file. Also
    delete its .crc sidecar to mimic object storage, which has no filesystem checksum.
    """
    files = slides_by_file(folder)
    path = next(path for path, slides in files.items() if slide in slides)
    path.with_name(f".{path.name}.crc").unlink()
    return path, files[path]


def corrupt_one_value(slide: str, folder: Path) -> set[str]:
    path, slides = find_slide_file(slide, folder)
    arrow_table = pq.ParquetFile(path).read()
    rows = arrow_table.to_pylist()
    next(row for row in rows if row["slide"] == slide)["features"][3] = 1e-6
    pq.write_table(pa.Table.from_pylist(rows, arrow_table.schema), path)
    return slides


def damaged_bag_states(report) -> dict[str, str]:
    return collect_by_key(report.where("state != 'sound'")["slide", "state"])


def expected_bags_except(*lost_slides: str) -> dict:
    return {
        slide: (n_tiles, 1.0)
        for slide, n_tiles in SIZES.items()
        if slide not in lost_slides
    }


def test_verify_and_repair_do_not_modify_intact_store(odd, store, tmp_path, capsys):
    store.put(bags(odd.spark, 2.0, s0=4), odd.extractors["vit_large"])
    mtimes_before = file_mtimes(tmp_path)
    report = verify_store(store)
    expected = {slide: (n, n, "sound") for slide, n in (SIZES | {"s0": 4}).items()}
    assert collect_by_key(
        report.drop("extractor")
    ) == expected and not is_column_shuffled(report, "features")
    assert repair_store(store).isEmpty() and file_mtimes(tmp_path) == mtimes_before
    main(["repair", "--store", str(tmp_path / "store"), "--dry-run"])
    assert f"|sound|{len(SIZES)}" in capsys.readouterr().out


def test_repair_is_noop_on_empty_store(spark, tmp_path):
    store = BagStore(spark, str(tmp_path))
    assert (
        verify_store(store).isEmpty()
        and repair_store(store).isEmpty()
        and store.is_empty()
    )


@pytest.mark.parametrize(("damage", "limit"), [("deleted", 1 << 27), ("cut short", 9)])
def test_repair_drops_only_bags_in_missing_or_truncated_file(
    store, tmp_path, monkeypatch, damage, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    path, lost_slides = find_slide_file("huge", tmp_path)
    colocated_slides = set().union(
        *(slides for slides in slides_by_file(tmp_path).values() if "huge" in slides)
    )
    if damage == "deleted":
        path.unlink()
    else:
        path.write_bytes(path.read_bytes()[:100])
    assert damaged_bag_states(repair_store(store)) == dict.fromkeys(
        lost_slides, "missing"
    ) | {"huge": "incomplete"}
    assert summarize_slides(store.vectors()) == expected_bags_except(*lost_slides) != {}
    expected = {
        slide: "damaged" if slide in lost_slides else "replaced"
        for slide in colocated_slides
    }
    assert collect_by_key(store.tombstones()["slide", "tombstone"]) == expected
    assert store.bag("vit_large", "huge").isEmpty() and not damaged_bag_states(
        verify_store(store)
    )


@pytest.mark.parametrize(
    "history", ["one write", "further writes", "no recorded count"]
)
def test_reading_bag_with_missing_file_raises(odd, store, tmp_path, history):
    path, lost_slides = find_slide_file("huge", tmp_path)
    if history == "further writes":
        store.put(bags(odd.spark, 1.0, s0=1), odd.extractors["vit_large"])
    elif history == "no recorded count":
        next(tmp_path.glob("store/vectors/*/_FILES-*")).unlink()
        assert summarize_slides(store.vectors()) == expected_bags_except()
    path.unlink()
    with pytest.raises(MissingVectorsError, match="repair the store"):
        store.vectors()
    with pytest.raises(MissingVectorsError, match=r"huge has \d+ of its 300 vectors"):
        store.bag("vit_large", "huge")
    intact_slide = min(SIZES.keys() - lost_slides)
    assert store.bag("vit_large", intact_slide).count() == SIZES[intact_slide]
    assert store.vectors("vit_giant").isEmpty()


def test_store_missing_all_vector_files_is_not_treated_as_empty(store, tmp_path):
    for path in sorted(tmp_path.glob("store/vectors/**/*"), reverse=True):
        path.rmdir() if path.is_dir() else path.unlink()
    with pytest.raises(MissingVectorsError, match="has 0 of its"):
        store.vectors()
    assert damaged_bag_states(repair_store(store)) == dict.fromkeys(SIZES, "missing")
    assert store.vectors().isEmpty()


def test_missing_file_of_replaced_bags_does_not_fail_reads(odd, store, tmp_path):
    path, slides = find_slide_file("s7", tmp_path)
    store.put(
        bags(odd.spark, 1.0, **{s: SIZES[s] for s in slides}),
        odd.extractors["vit_large"],
    )
    path.unlink()
    assert summarize_slides(store.vectors()) == expected_bags_except()


def test_opening_intact_store_triggers_no_spark_job(spark, store):
    with work_done(spark) as metrics:
        store.vectors()
    assert metrics["jobs"] == 0


def test_repair_detects_single_corrupt_value_and_resumes_after_crash(
    store, tmp_path, monkeypatch
):
    colocated_slides = corrupt_one_value("s7", tmp_path) - {"s7"}
    with pytest.raises(ValueError, match="still shares a file"):
        store.give_up(store.inventory().where("slide = 's7'"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BagStore, "give_up", stop)
        repair_store(store)
    assert damaged_bag_states(repair_store(store)) == {"s7": "altered"}
    assert summarize_slides(store.vectors()) == expected_bags_except("s7")
    rewritten = store.tombstones().where("tombstone = 'replaced'")
    assert (
        set(collect_by_key(rewritten["slide", "n_tiles"])) == colocated_slides != set()
    )


def test_compaction_fails_on_checksum_mismatch(spark, store, tmp_path):
    corrupt_one_value("s7", tmp_path)
    target_store = BagStore(spark, str(tmp_path / "new"))
    with pytest.raises(OSError, match="s7 are not those that were confirmed"):
        compact_store(store, target_store)
    assert target_store.is_empty()


def test_transient_read_failure_drops_no_bags(store, monkeypatch):
    original_remains = store.remains
    read_filters = ["slide != 's3'", "true"]
    monkeypatch.setattr(
        store, "remains", lambda bags: original_remains(bags).where(read_filters.pop(0))
    )
    assert (
        repair_store(store).isEmpty()
        and not read_filters
        and store.tombstones().isEmpty()
    )


def test_missing_checksums_fall_back_to_size_check_and_are_backfilled_on_repack(
    odd, store, tmp_path
):
    for path in tmp_path.glob("store/manifest/*/*.parquet"):
        pq.write_table(pq.read_table(path).drop_columns("checksum"), path)
        path.with_name(f".{path.name}.crc").unlink()
    assert store.inventory().where("checksum IS NULL").count() == len(SIZES)
    assert not damaged_bag_states(verify_store(store))
    store.put(bags(odd.spark, 1.0, s0=1), odd.extractors["vit_large"])
    repack_store(store)
    assert store.inventory().where("checksum IS NULL").isEmpty()


def test_extraction_rebuilds_lost_bags_after_repair(odd, tmp_path):
    n_bags = extract(odd, tmp_path, normaliser="none").n_new_bags
    for path in tmp_path.glob("vectors/**/*.parquet"):
        path.unlink()
    main(["repair", "--store", str(tmp_path)])
    assert extract(odd, tmp_path, normaliser="none").n_new_bags == n_bags > 0
    brute_force.assert_same_arrays(
        stored_vectors(odd, tmp_path), expected_vectors(odd, "none")
    )
