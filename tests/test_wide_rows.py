"""Tests for map-side filtering and pooling using bitmaps, Bloom filters and partial sums."""

import re

import numpy as np
import pytest

from histomill.operators import bloom, joins, pooling, wide_rows
from histomill.operators.bloom import BloomFilter
from histomill.operators.joins import Lookup
from histomill.operators.wide_rows import (
    with_row_ids,
    deduplicate_by_key,
    anti_join_without_shuffle,
)
from histomill.plans.catalogue import QUERIES
from histomill.plans.definitions import read_definition
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    collect_rows,
    count_shuffled_rows,
)
from tests.test_scaling import get_shuffled_columns


@pytest.fixture
def too_many_keys(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return skewed Parquet data (a third on one key) with duplicates within and across files."""
    key_expr = "if(id % 3 = 0, 0, if(id % 5 = 0, id % 700, id))"
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        f"{key_expr} AS k", f"string({key_expr}) AS wide"
    )
    path = str(tmp_path_factory.mktemp("wide") / "rows")
    df.write.parquet(path)
    spark.range(9000, 9009).selectExpr("id AS k", "'' AS wide").write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path)


def is_column_shuffled(df, column: str) -> bool:
    return any(
        re.search(rf"\b{column}#", columns) for columns in get_shuffled_columns(df)
    )


@pytest.mark.usefixtures("too_many_keys")
def test_bitmaps_deduplicate_and_anti_join_without_shuffling_wide_column(stored):
    deduplicated_df = deduplicate_by_key(with_row_ids(stored), ["k"])
    assert sorted(collect_rows(deduplicated_df)) == sorted(set(collect_rows(stored)))
    even_keys = Lookup.of(stored.sparkSession.range(0, 3000, 2).toDF("k"), "k")
    unmatched_df = anti_join_without_shuffle(
        with_row_ids(stored).where("k != 7"), even_keys
    )
    expected = [
        row
        for row in collect_rows(stored)
        if row[0] != 7 and (row[0] % 2 or row[0] >= 3000)
    ]
    assert sorted(collect_rows(unmatched_df)) == sorted(expected)
    assert not is_column_shuffled(deduplicated_df, "wide") and not is_column_shuffled(
        unmatched_df, "wide"
    )


def test_read_bitmap_raises_when_directory_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="cannot see"):
        wide_rows._read_bitmap(str(tmp_path / "not shared"), 4, 7)


@pytest.mark.usefixtures("too_many_keys")
def test_deduplication_without_row_ids_shuffles_only_candidate_duplicates(spark):
    df = spark.range(102_000).selectExpr(
        "id % 100000 AS k", "md5(string(id % 100000)) AS wide"
    )
    deduplicated_df = deduplicate_by_key(df, ["k"])
    assert sorted(collect_by_key(deduplicated_df)) == list(range(100_000))
    assert 2000 <= count_shuffled_rows(deduplicated_df) < 4000 + 1000


@pytest.mark.parametrize(("max_shards", "most_mistakes"), [(1 << 19, 500), (3, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_shards, most_mistakes
):
    monkeypatch.setattr(bloom, "MAX_SHARDS", max_shards)
    df = spark.range(60_000).selectExpr("id", "string(id % 7) AS name")
    members_df = df.where("id < 10000").selectExpr("int(id) AS id", "name")
    bloom_filter = BloomFilter.of(members_df, ["id", "name"], 10_000)
    candidate_ids, rejected_ids = (
        collect_by_key(split_df).keys() for split_df in bloom_filter.split(df)
    )
    assert (
        set(range(10_000)) <= candidate_ids
        and len(candidate_ids) - 10_000 <= most_mistakes
    )
    assert sorted([*candidate_ids, *rejected_ids]) == list(range(60_000))
    assert bloom_filter.shards.count() <= min(max_shards, 157)


@pytest.mark.parametrize("limit", [1 << 27, 100])
@pytest.mark.parametrize("name", ["attention_pool", "bag_mean_pool"])
def test_pooling_does_not_shuffle_features_regardless_of_broadcast_limit(
    shared, monkeypatch, name, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    result = QUERIES[name](shared.spark, shared.folder)
    assert not is_column_shuffled(result, "features")
    assert_matches_sql(result, read_definition(name), shared.folder)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("held_values", [1 << 23, 100, 9])
def test_each_partition_emits_one_partial_sum_per_slide_when_memory_allows(
    odd, monkeypatch, held_values
):
    monkeypatch.setattr(pooling, "HELD_VALUES", held_values)
    features = odd.spark.range(0, 400, numPartitions=2).selectExpr(
        *[
            "string(id % 10) AS slide",
            "'vit_large' AS extractor",
            "int(id) AS grid_x",
            "0 grid_y",
        ],
        "array(float(id), 1F, 0F, 0F) AS features",
    )
    partials = pooling.pool_within_partitions(
        features, odd.extractors, lambda matrix: matrix[:, 0] / 50
    ).collect()
    assert (len(partials) == 20) == (held_values > 9) and sum(
        row.n_tiles for row in partials
    ) == 400
    slide_partials = [row for row in partials if row.slide == "3"]
    values = np.arange(3, 400, 10)
    pooled = np.average(
        [row.value[0] for row in slide_partials],
        weights=np.exp([row.logit for row in slide_partials]),
    )
    assert pooled == pytest.approx(
        np.average(values, weights=np.exp(values / 50)), rel=1e-12
    )
