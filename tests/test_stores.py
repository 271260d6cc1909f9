import re

import pytest

from histomill.jobs.maintain import FileCatalogue, import_vectors, replace_bags
from histomill.models.extractors import Extractor, OnnxNetwork
from histomill.operators.cohorts import select_extraction_cohort
from histomill.plans.definitions import read_definition
from histomill.sources import upsert_table
from histomill.sources.bag_store import BagStore
from histomill.sources.files import safe_name
from histomill.sources.upsert_table import UpsertTable
from tests.odd_study import BIG_SLIDE, day, record_path, slide
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql, table

KEY_VALUE_SCHEMA = "k string, v int"


def test_upserts_replace_by_key_across_snapshots_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "COMMITS_PER_SNAPSHOT", 2)
    target = UpsertTable(spark, str(tmp_path / "t[1]"), KEY_VALUE_SCHEMA, ["k"])
    expected = {}
    assert collect_by_key(target.read()) == {}
    for version, keys in enumerate(["ab", "bc", "", "a", "d"]):
        changes = dict.fromkeys(keys, version)
        for _ in range(2):
            target.upsert(table(spark, KEY_VALUE_SCHEMA, changes.items()), version)
        assert collect_by_key(target.read(before=version)) == expected
        expected |= changes
        assert collect_by_key(target.read()) == expected
    assert {int(path.name[:10]) for path in (tmp_path / "t[1]").iterdir()} == {2, 3, 4}


def test_writer_never_deletes_other_writers_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "COMMITS_PER_SNAPSHOT", 1)
    for value in range(4):
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"]).upsert(
            table(spark, KEY_VALUE_SCHEMA, [("a", value)])
        )
    assert len(list(tmp_path.iterdir())) == 4


def test_read_ignores_uncommitted_write(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_by_key(target.read()) == {"a": 1}
    target.upsert(table(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert collect_by_key(target.read()) == {"a": 1, "c": 3}


def test_import_preserves_vectors_and_is_idempotent(odd, tmp_path):
    store = BagStore(odd.spark, str(tmp_path / "store[1]"))
    vectors = odd["tile_features"]
    n_first = import_vectors(
        vectors.where("extractor = 'vit_giant'"), odd.extractors, store
    )
    n_second = import_vectors(vectors, odd.extractors, store)
    assert import_vectors(vectors, odd.extractors, store) == 0
    assert n_first + n_second == store.manifest().count()
    expected = collect_rows(run_sql(read_definition("good_vectors"), odd.folder))
    assert sorted(collect_rows(store.vectors())) == sorted(expected)
    defect_counts = collect_by_key(store.quarantine().groupBy("defect").count())
    assert defect_counts == {
        "missing": 1,
        "wrong_width": 3,
        "not_finite": 4,
        "unknown_extractor": 1,
    }


@pytest.mark.usefixtures("any_size")
def test_new_bag_fully_replaces_existing_bag(odd, tmp_path):
    store = BagStore(odd.spark, str(tmp_path))
    import_vectors(odd["tile_features"], odd.extractors, store)
    unchanged_rows = [
        row
        for row in collect_rows(store.vectors())
        if row[:2] != ("vit_large", BIG_SLIDE)
    ]
    rows = [
        (name, "vit_large", 0, 0, [3.0, 0.0, 4.0, 0.0]) for name in (BIG_SLIDE, "new")
    ]
    new_vectors = table(odd.spark, "tile_features", rows)

    bags = collect_by_key(
        replace_bags(new_vectors, store, odd.extractors["vit_large"]), 2
    )
    assert bags.pop(("vit_large", BIG_SLIDE)) == ("replaced", 1, 5.0)
    assert bags.pop(("vit_large", "new")) == ("added", 1, 5.0)
    assert {origin for origin, _, _ in bags.values()} == {"kept"}
    replace_bags(new_vectors, store, odd.extractors["vit_large"])
    assert_same_rows(
        collect_rows(store.vectors()),
        unchanged_rows + [(e, s, *rest) for s, e, *rest in rows],
    )


def test_staged_vectors_are_not_visible_until_committed(spark, tmp_path):
    store = BagStore(spark, str(tmp_path))
    write_id = store.stage(table(spark, "tile_features", [("s", "1.50", 0, 0, [1.0])]))
    assert store.vectors().count() == 0
    assert store.confirm(write_id) == (1, 0)
    assert collect_rows(store.vectors("1.50")) == [("1.50", "s", 0, 0, [1.0])]
    with pytest.raises(FileNotFoundError):
        store.confirm("never_written")


@pytest.mark.parametrize("n_bags", [0, 2])
def test_put_returns_bag_counts_for_snapshot_commits(
    spark, tmp_path, monkeypatch, n_bags
):
    monkeypatch.setattr(upsert_table, "COMMITS_PER_SNAPSHOT", 1)
    store = BagStore(spark, str(tmp_path))
    for extractor_name in "ab":
        rows = [(str(n), extractor_name, 0, 0, [1.0]) for n in range(n_bags)]
        extractor = Extractor(
            extractor_name, 1, 1, [0.5] * 3, [0.5] * 3, OnnxNetwork("unused")
        )
        assert store.put(table(spark, "tile_features", rows), extractor) == (n_bags, 0)
    assert store.vectors().count() == 2 * n_bags


def test_cleanup_removes_exactly_the_returned_records(odd, tmp_path, log):
    cohort = select_extraction_cohort(odd.annotations())
    catalogue = FileCatalogue(odd.spark, str(tmp_path))
    catalogue.update(odd["store_files"])
    initial_paths = set(collect_by_key(catalogue.files()))

    planned_removals = collect_by_key(
        catalogue.clean_tile_records(cohort, dry_run=True)
    )
    assert (
        set(collect_by_key(catalogue.files())) == initial_paths
        and "Would remove 2" in log.text
    )
    assert collect_by_key(catalogue.clean_tile_records(cohort)) == planned_removals
    removed_paths = {record_path(slide(3)), record_path(slide(4))}
    assert {path for path, _, _ in planned_removals.values()} == removed_paths
    assert set(collect_by_key(catalogue.files())) == initial_paths - removed_paths

    rewritten_df = table(odd.spark, "store_files", [(record_path(slide(3)), 5, day(9))])
    catalogue.update(odd["store_files"].union(rewritten_df))
    assert set(collect_by_key(catalogue.files())) == initial_paths - {
        record_path(slide(4))
    }


def test_safe_name_prevents_path_traversal_and_hidden_files():
    unsafe_names = [
        "",
        "..",
        "../up",
        "a/b",
        "a:b",
        "_hidden",
        ".hidden",
        "é" * 200,
        "a\nb",
    ]
    names = [safe_name(name) for name in unsafe_names]
    assert len(set(names)) == len(unsafe_names)
    assert all(re.fullmatch(r"[a-z0-9][a-z0-9_-]{,150}", name) for name in names)
    assert list(map(safe_name, names)) == names
    assert safe_name("20250610_clam_mb_rate1e-05") == "20250610_clam_mb_rate1e-05"
