"""Tests for a bag store across multiple writes: tombstones, file pruning, journaling and compaction."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from histomill.cli import main
from histomill.jobs.extract import find_stale_folders
from histomill.jobs.maintain import compact_store, import_vectors, repack_store
from histomill.operators import joins
from histomill.plans.catalogue import QUERIES
from histomill.plans.definitions import read_definition
from histomill.sources.bag_store import BagStore
from histomill.sources.files import Folder
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    final_plan,
    collect_by_key,
    collect_rows,
    run_sql,
    session_settings,
    table,
    work_done,
)
from tests.test_extraction import SimulatedCrash, file_mtimes, count_vectors_on_disk
from tests.test_wide_rows import is_column_shuffled

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Expected state after all writes: slide -> (tile count, first feature value).
CURRENT_SLIDES = {
    "a": (3, 1.0),
    "b": (2, 3.0),
    "c": (5, 2.0),
    "e": (1, 4.0),
    "huge": (700, 1.0),
}


def bags(spark, value: float, **sizes: int):
    rows = [
        (s, "vit_large", x, 0, [value, 0, 0, 0])
        for s, n in sizes.items()
        for x in range(n)
    ]
    return table(spark, "tile_features", rows)


def summarize_slides(vectors) -> dict:
    counts = Counter((row[1], row[4][0]) for row in collect_rows(vectors))
    assert len({slide for slide, _ in counts}) == len(counts), "a bag mixes two writes"
    return {slide: (n_tiles, value) for (slide, value), n_tiles in counts.items()}


def stop(*_):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def grown(odd, tmp_path_factory) -> BagStore:
    spark = odd.spark
    extractor = odd.extractors["vit_large"]
    store = BagStore(spark, str(tmp_path_factory.mktemp("grown")))
    with session_settings(spark, NO_COALESCE_CONF):
        store.put(bags(spark, 1.0, a=3, b=4, huge=700), extractor, "none")
    store.put(bags(spark, 2.0, b=6, c=5), extractor)
    store.put(
        bags(spark, 3.0, b=2).union(bags(spark, float("nan"), a=1, d=1)), extractor
    )
    store.put(bags(spark, 4.0, e=1), extractor)
    store.stage(bags(spark, 5.0, a=9))
    return store


@pytest.mark.parametrize("limit", [1 << 27, 9])
def test_reading_multiple_writes_does_not_shuffle_vectors(grown, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    vectors = grown.vectors()
    assert summarize_slides(vectors) == CURRENT_SLIDES and not is_column_shuffled(
        vectors, "features"
    )
    assert grown.vectors("vit_giant").collect() == []


def test_replaced_and_refused_bags_have_tombstones(grown):
    actual = sorted(collect_rows(grown.tombstones()["slide", "tombstone", "n_tiles"]))
    assert actual == [
        ("a", "refused", 0),
        ("b", "replaced", 4),
        ("b", "replaced", 6),
        ("d", "refused", 0),
    ]


def test_single_bag_read_prunes_unrelated_files(grown):
    small_bag, huge_bag = (grown.bag("vit_large", slide) for slide in ("a", "huge"))
    assert summarize_slides(small_bag.union(huge_bag)) == {
        slide: CURRENT_SLIDES[slide] for slide in ("a", "huge")
    }
    assert (
        1
        == len(small_bag.inputFiles())
        < len(huge_bag.inputFiles())
        < len(grown.vectors().inputFiles())
    )
    assert (
        "EqualTo(slide,a)" in small_bag._jdf.queryExecution().executedPlan().toString()
    )
    assert summarize_slides(grown.bag("vit_large", "b")) == {"b": CURRENT_SLIDES["b"]}
    assert grown.bag("vit_large", "d").collect() == []


def test_single_bag_read_skips_other_bags_in_same_file(spark, tmp_path):
    vectors = spark.range(10_000).selectExpr(
        *[
            "string(id % 40) AS slide",
            "'wide' AS extractor",
            "int(id DIV 40) AS grid_x",
            "0 grid_y",
        ],
        "transform(sequence(1, 128), n -> float(hash(id, n))) AS features",
    )
    store = BagStore(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store.confirm(store.stage(vectors))
    [file] = tmp_path.glob("vectors/**/*.parquet")
    with work_done(spark) as metrics:
        assert store.bag("wide", "17").toArrow().num_rows == 250
    assert metrics["bytes_read"] < file.stat().st_size / 10


def test_repack_rewrites_only_small_or_fragmented_writes(odd, tmp_path, monkeypatch):
    spark = odd.spark
    extractor = odd.extractors["vit_large"]
    store = BagStore(spark, str(tmp_path))
    for value, sizes in enumerate(
        [{"a": 90, "b": 9}, {"b": 40, "c": 20}, {"b": 2}, {"d": 3}]
    ):
        store.put(bags(spark, float(value), **sizes), extractor)
    pre_repack_df = store.vectors()
    thresholds = {"max_dead_share": 0.2, "min_write_gb": 100e-9}
    expected = {"a": (90, 0.0), "b": (2, 2.0), "c": (20, 1.0), "d": (3, 3.0)}

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BagStore, "confirm", stop)
        repack_store(BagStore(spark, str(tmp_path)), **thresholds)
    assert store.recover() == (0, 0) and len(store.unused_writes()) == 1

    moved = collect_by_key(repack_store(store, **thresholds)["slide", "moved"])
    assert moved == {"a": False, "b": True, "c": True, "d": True}
    assert (
        summarize_slides(store.vectors()) == summarize_slides(pre_repack_df) == expected
    )
    live_usage = store.usage().where("live_bytes > 0").drop("write_id")
    assert sorted(collect_rows(live_usage)) == [(25 * 16, 0), (90 * 16, 9 * 16)]
    assert len(store.unused_writes()) == 4

    mtimes_before = file_mtimes(tmp_path)
    main(["repack", "--store", str(tmp_path), "--min-write-gb", "1e-6"])
    assert file_mtimes(tmp_path) == mtimes_before


def test_reimport_filters_existing_bags_at_scan(odd, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 9)
    store = BagStore(odd.spark, str(tmp_path))
    original_stage = BagStore.stage
    assert import_vectors(odd.vectors().where("hash(slide) > 0"), odd.extractors, store)

    def checked_stage(self, vectors):
        assert not is_column_shuffled(vectors, "features")
        return original_stage(self, vectors)

    monkeypatch.setattr(BagStore, "stage", checked_stage)
    assert import_vectors(odd.vectors(), odd.extractors, store)
    assert_matches_sql(
        store.manifest().drop("write_id"),
        read_definition("feature_bag_store"),
        odd.folder,
    )
    assert store.tombstones().where("tombstone = 'replaced'").isEmpty()


def test_compaction_keeps_only_live_vectors_and_reports_dropped_counts(
    spark, grown, tmp_path
):
    source_dir = Path(grown.folder.path.removeprefix("file:"))
    target = BagStore(spark, tmp_path / "new")
    mtimes_before = file_mtimes(source_dir)
    listing = table(spark, "slide string", zip([*"abbdE", "huge"]))
    assert collect_by_key(compact_store(grown, target, listing).drop("extractor")) == {
        "a": (True, 3, 0, 1.0),
        "b": (True, 2, 10, 3.0),
        "c": (False, 0, 5, None),
        "e": (False, 0, 1, None),
        "huge": (True, 700, 0, 1.0),
    }
    assert (
        file_mtimes(source_dir) == mtimes_before
        and target.registrations() == grown.registrations()
    )
    assert summarize_slides(target.vectors()) == {
        slide: CURRENT_SLIDES[slide] for slide in ("a", "b", "huge")
    }
    assert count_vectors_on_disk(tmp_path / "new") == 705

    main(
        [
            "compact",
            "--store",
            str(tmp_path / "new"),
            "--output",
            str(tmp_path / "again"),
        ]
    )
    second_report = spark.read.parquet(str(tmp_path / "again/compaction.parquet"))
    assert set(collect_rows(second_report["kept", "n_dropped"])) == {(True, 0)}
    with pytest.raises(FileExistsError):
        compact_store(grown, target)


def test_compaction_reads_source_manifest_once(spark, grown, tmp_path, monkeypatch):
    read_counts = Counter()
    original_read = Folder.read_parquet

    def counting_read(folder, *args, **options):
        read_counts[folder.path] += 1
        return original_read(folder, *args, **options)

    monkeypatch.setattr(Folder, "read_parquet", counting_read)
    listing = table(spark, "slide string", zip("ab"))
    report = compact_store(grown, BagStore(spark, str(tmp_path)), listing)
    assert read_counts[grown.folder / "manifest"] == 1
    assert "Window" not in final_plan(report)


@pytest.mark.parametrize("names", [[], [None], [None, *"b" * 50, "A", "a ", "d"]])
def test_compaction_handles_empty_null_and_duplicate_listings(
    spark, grown, tmp_path, names
):
    target = BagStore(spark, str(tmp_path))
    listing = table(spark, "slide string", zip(names))
    stored_counts = {"a": 3, "b": 12, "c": 5, "e": 1, "huge": 700}
    expected = {
        slide: (False, 0, n_vectors, None) for slide, n_vectors in stored_counts.items()
    }
    if "b" in names:
        expected["b"] = (True, 2, 10, 3.0)
    assert (
        collect_by_key(compact_store(grown, target, listing).drop("extractor"))
        == expected
    )


def test_compaction_of_empty_store_returns_empty_report(spark, tmp_path):
    source, target = (BagStore(spark, str(tmp_path / name)) for name in ("old", "new"))
    listing = table(spark, "slide string", zip("a"))
    assert compact_store(source, target, listing).collect() == []
    assert (
        compact_store(
            target, BagStore(spark, str(tmp_path / "again")), listing
        ).collect()
        == []
    )


def test_compaction_fails_on_null_slide(spark, tmp_path):
    source, target = (BagStore(spark, str(tmp_path / name)) for name in ("old", "new"))
    null_slide_df = table(
        spark, "tile_features", [(None, "vit_large", 0, 0, [1.0, 0, 0, 0])]
    )
    source.confirm(source.stage(bags(spark, 1.0, a=2).union(null_slide_df)))
    with pytest.raises(OSError, match="None should have"):
        compact_store(source, target)
    assert target.is_empty()


def test_store_snapshot_is_isolated_from_later_writes(odd, tmp_path):
    store = BagStore(odd.spark, str(tmp_path))
    extractor = odd.extractors["vit_large"]
    store.put(bags(odd.spark, 1.0, a=3), extractor)
    snapshot = store.frozen()
    store.put(bags(odd.spark, 2.0, a=1), extractor)
    assert summarize_slides(snapshot.vectors()) == {"a": (3, 1.0)}
    assert summarize_slides(store.vectors()) == {"a": (1, 2.0)}


def test_compaction_with_missing_vector_fails_and_leaves_target_empty(
    spark, grown, tmp_path, monkeypatch
):
    target = BagStore(spark, str(tmp_path))
    read_vectors = grown.vectors
    monkeypatch.setattr(
        grown,
        "vectors",
        lambda **options: read_vectors(**options).where("grid_x != 699"),
    )
    with pytest.raises(OSError, match="huge should have 700 vectors, but has 699"):
        compact_store(grown, target)
    reopened = BagStore(spark, str(tmp_path))
    assert (
        reopened.recover() == (0, 0)
        and reopened.is_empty()
        and reopened.vectors().isEmpty()
    )


def test_compaction_query_drops_replaced_and_unlisted_bags(odd):
    tiles = collect_rows(odd["slide_tiles"])
    extractor = odd.extractors["vit_large"]
    extracted = brute_force.extract(tiles, {row[0] for row in tiles}, extractor, "none")
    extracted = Counter(("vit_large", key[0]) for key in extracted)
    stored = Counter(
        row[:2]
        for row in collect_rows(run_sql(read_definition("good_vectors"), odd.folder))
    )
    listed_slides = run_sql(read_definition("slide_inventory"), odd.folder)[
        "slide"
    ].to_pylist()
    expected = {}
    for bag_key, n_vectors in (stored + extracted).items():
        n_kept = (extracted[bag_key] or stored[bag_key]) * (bag_key[1] in listed_slides)
        expected[bag_key] = n_kept > 0, n_kept, n_vectors - n_kept
    actual = QUERIES["bag_store_compaction"](odd.spark, odd.folder)
    assert collect_by_key(actual.drop("mean_norm"), 2) == expected


@pytest.mark.parametrize(
    "meanwhile", ["nothing", "a newer bag", "another network", "a torn write"]
)
def test_interrupted_write_is_recovered_only_when_safe(
    odd, tmp_path, monkeypatch, meanwhile
):
    spark = odd.spark
    extractor = odd.extractors["vit_large"]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BagStore, "confirm", stop)
        BagStore(spark, str(tmp_path)).put(bags(spark, 1.0, a=3), extractor)
    store = BagStore(spark, str(tmp_path))
    expected = {"a": (3, 1.0)} if meanwhile == "nothing" else {}
    if meanwhile == "a newer bag":
        store.put(bags(spark, 2.0, a=1), extractor)
        expected = {"a": (1, 2.0)}
    elif meanwhile == "another network":
        store.register(replace(extractor, input_px=99))
    elif meanwhile == "a torn write":
        next(tmp_path.glob("vectors/*/_SUCCESS")).unlink()
    assert store.recover() == (meanwhile == "nothing", 0) and store.recover() == (0, 0)
    assert summarize_slides(store.vectors()) == expected
    assert list(collect_by_key(find_stale_folders(store))) == ["vectors"] * (
        meanwhile != "nothing"
    )


def test_failed_write_cleans_up_its_folder(spark, tmp_path):
    failing_df = bags(spark, 1.0, a=3).where(
        "assert_true(grid_x < 2, 'on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="on purpose"):
        BagStore(spark, str(tmp_path)).stage(failing_df)
    assert not list(tmp_path.glob("*/*"))


def test_journal_tracks_incomplete_folders_of_crashed_run(spark, tmp_path):
    crashed_store = BagStore(spark, str(tmp_path))
    paths = {}
    parent = Folder(spark, crashed_store.folder / "work")
    for kind in ("tile_records", "staged_rows"):
        folder = crashed_store.journal.new_folder(kind, parent, "half")
        folder.write_bytes("part", b"cut short")
        paths[kind] = folder.path
    crashed_store.journal.new_folder("never_made", parent, "none")
    crashed_store.folder.write_bytes("journal/torn/entry.json", b'{"kind": ')
    assert crashed_store.journal.unfinished() == []
    assert collect_by_key(find_stale_folders(BagStore(spark, str(tmp_path)))) == paths
