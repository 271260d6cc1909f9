"""Incremental scoring of a bag store matches a full recompute and processes only changed bags."""

from dataclasses import replace

import pytest

from histomill.cli import main
from histomill.jobs.maintain import compact_store, import_vectors
from histomill.jobs.repair import repair_store
from histomill.jobs.rescore import PooledSlides
from histomill.operators import joins
from histomill.operators.attention import score_patients
from histomill.operators.cohorts import select_unlabelled_cohort
from histomill.plans.definitions import read_definition
from histomill.sources.bag_store import BagStore
from histomill.sources.csv_files import write_annotations
from histomill.sources.upsert_table import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    table,
)
from tests.test_extraction import file_mtimes
from tests.test_store_upkeep import bags
from tests.test_wide_rows import is_column_shuffled

COHORT = [
    ("a", "p", 1),
    ("b", "p", 1),
    ("c", "q", 0),
    ("d", "r", -1),
    ("no bag", "s", 0),
]


@pytest.fixture
def cohort(spark):
    return table(spark, "slide string, patient string, driver int", COHORT)


@pytest.fixture
def store(spark, tmp_path) -> BagStore:
    return BagStore(spark, str(tmp_path / "store"))


@pytest.fixture
def slides(odd, tmp_path) -> PooledSlides:
    return PooledSlides(odd.spark, str(tmp_path / "pooled"), odd.models["large_a"])


def test_incremental_imports_above_broadcast_limit_match_reference_sql(
    odd, store, slides, monkeypatch
):
    for batch_df in (odd.vectors().where("hash(slide) > 0"), odd.vectors()):
        import_vectors(batch_df, odd.extractors, store)
        with monkeypatch.context() as patch:
            patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 9)
            assert slides.refresh(store).n_added
    scores = slides.score_patients(
        odd.training_cohort().union(select_unlabelled_cohort(odd.annotations()))
    )
    assert_matches_sql(scores, read_definition("pooled_patient_scores"), odd.folder)


def test_rescore_command_matches_reference_sql(shared, store, tmp_path):
    import_vectors(shared.vectors(), shared.extractors, store)
    annotations = write_annotations(shared.annotations(), str(tmp_path))
    path_args = [
        "--tables",
        shared.folder,
        "--store",
        store.folder.path,
        "--output",
        str(tmp_path),
    ]
    main(["rescore", *path_args, "--annotations", annotations])
    scores = shared.spark.read.parquet(str(tmp_path / "scores/large_a.parquet"))
    assert_matches_sql(scores, read_definition("pooled_patient_scores"), shared.folder)


def test_refresh_reads_only_changed_bags(
    odd, store, slides, cohort, tmp_path, monkeypatch
):
    spark = odd.spark
    model = odd.models["large_a"]
    original_upsert = UpsertTable.upsert
    assert (
        slides.refresh(store) == (0, 0, 0) and slides.score_patients(cohort).isEmpty()
    )
    store.put(bags(spark, 1.0, a=300, b=4, c=2), model.extractor)
    assert slides.refresh(store) == (3, 0, 0)
    initial_files = set(store.vectors().inputFiles())
    store.put(bags(spark, -2.0, b=4, d=1).union(bags(spark, 1.0, c=2)), model.extractor)

    def checked_upsert(self, df):
        assert df.inputFiles() and initial_files.isdisjoint(df.inputFiles())
        assert not is_column_shuffled(df, "features")
        original_upsert(self, df)

    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "upsert", checked_upsert)
        assert slides.refresh(store) == (1, 1, 0)
    actual = slides.score_patients(cohort)
    expected = score_patients(cohort, store.vectors(), [model])
    assert_same_rows(
        *(
            collect_rows(df["patient", "n_tiles", "y_pred1"])
            for df in (actual, expected)
        )
    )

    compacted = BagStore(spark, str(tmp_path / "new"))
    mtimes_before = file_mtimes(tmp_path / "pooled")
    compact_store(store, compacted)
    assert (
        slides.refresh(compacted) == (0, 0, 0)
        and file_mtimes(tmp_path / "pooled") == mtimes_before
    )
    tuned_model = replace(
        model, weights=model.weights | {"attn_w": model.weights["attn_w"] + 1}
    )
    assert PooledSlides(spark, str(tmp_path / "pooled"), tuned_model).refresh(
        store
    ) == (4, 0, 0)


def test_incomplete_bags_are_never_scored(odd, store, slides, cohort, tmp_path):
    extractor = odd.extractors["vit_large"]
    store.put(bags(odd.spark, 1.0, a=3), extractor)
    intact_files = set(tmp_path.glob("store/vectors/**/*.parquet"))
    store.put(bags(odd.spark, 2.0, b=4, c=2), extractor)
    slides.refresh(store)
    store.put(bags(odd.spark, 3.0, d=1), extractor)
    for path in set(tmp_path.glob("store/vectors/**/*.parquet")) - intact_files:
        path.unlink()
    with pytest.raises(Exception, match="bag of d is not whole"):
        slides.refresh(store)
    assert collect_by_key(slides.score_patients(cohort)["patient", "n_tiles"]) == {
        "p": 7,
        "q": 2,
    }
    repair_store(store)
    assert slides.refresh(store) == (0, 0, 2) and slides.refresh(store) == (0, 0, 0)
    assert collect_by_key(slides.score_patients(cohort)["patient", "n_tiles"]) == {
        "p": 3
    }
