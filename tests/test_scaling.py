"""Tests for the operators that distribute work evenly, and for their expected query plans."""

import math
import re
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext

from histomill.operators import joins, ordering
from histomill.operators.annotations import build_annotations
from histomill.operators.attention import score_patients
from histomill.operators.joins import Lookup
from histomill.operators.ordering import Ordered
from histomill.operators.running_totals import with_running_totals
from histomill.operators.softmax import POOLED_LOGIT, pool_terms
from histomill.operators.tiles import IS_VALID_TILE, get_valid_tiles
from histomill.operators.vectors import group_vectors_into_blocks
from histomill.plans.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_by_key,
    collect_rows,
    session_settings,
    table,
)

# Disable auto-broadcast and AQE, which would otherwise mask join skew on small tables.
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_shuffled_columns(df):
    execution = df._jdf.queryExecution()
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(execution, "formatted")
    return re.findall(r"Exchange\nInput \[\d+]: \[(.*)]", plan)


def get_largest_partition_fraction(df, partition_expr="spark_partition_id()"):
    sizes = collect_by_key(
        df.selectExpr(f"{partition_expr} AS g").groupBy("g").count()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("make", [Lookup.of, partial(Lookup.at_most, 1000)])
def test_lookup_above_broadcast_limit_matches_plain_join(spark, monkeypatch, how, make):
    fact_df = spark.range(200).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 9, 5)) AS k"
    )
    lookup_df = spark.range(6).selectExpr("id AS k", "string(id) AS name")
    assert make(lookup_df, "k").fits_in_memory
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    lookup = make(lookup_df, "k")
    assert not lookup.fits_in_memory
    assert set(collect_rows(lookup.prefilter(fact_df))) == set(
        collect_rows(fact_df.where("k < 6"))
    )
    assert_same_rows(
        collect_rows(lookup.attach(fact_df, how)),
        collect_rows(fact_df.join(lookup_df, "k", how)),
    )


@pytest.mark.parametrize(("key", "how"), [("0", "inner"), ("NULL", "left")])
def test_salting_distributes_duplicate_rows(spark, key, how):
    fact_df = spark.range(0, 8000, numPartitions=40).selectExpr(
        f"if(id < 0, id, {key}) AS k"
    )
    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        joined_df = Lookup.of(spark.range(2).toDF("k"), "k").attach(fact_df, how)
        assert (
            joined_df.count() == 8000
            and get_largest_partition_fraction(joined_df) < 0.25
        )


def test_label_join_distributes_skewed_patient_key(odd):
    path_expr = "format_string('TCGA-B1-%04d-01Z-00-DX%d.svs', if(id % 2 = 0, 1, id % 9999), id)"
    listing = odd.spark.range(60_000).selectExpr(
        f"{path_expr} AS gcs_path", "'x' AS source_bucket"
    )
    with session_settings(odd.spark, NO_OPTIMIZATIONS_CONF):
        annotations = build_annotations(listing, odd.reports()).checkpoint()
        assert get_largest_partition_fraction(annotations) < 0.15


def test_slices_stay_balanced_with_clustered_sort_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 1000)
    df = spark.range(20_000).selectExpr(
        "id", "'hot' AS g", "0.5D + pow(id, 2) * 1e-15 AS score"
    )
    ordered = Ordered.by(df, ["g"], "score").with_running(["id"], place="1", ids="id")
    assert get_largest_partition_fraction(ordered.rows, "_slice") < 0.1
    actual = collect_by_key(
        ordered.rows["id", "place", "ids", "next_id", "place_total"]
    )
    assert actual == {
        n: (n + 1, n * (n + 1) // 2, n + 1 if n < 19_999 else None, 20_000)
        for n in range(20_000)
    }


def test_running_totals_match_window_functions(spark, any_size):
    df = spark.range(300).selectExpr(
        "md5(string(id)) AS name", "least(id % 9, 3) AS g", "id"
    )
    expected = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY g ORDER BY name) - id",
        "sum(id) OVER (PARTITION BY g)",
    )
    assert collect_by_key(
        with_running_totals(df, ["g"], ["name"], amount="id")
    ) == collect_by_key(expected)


def test_block_size_is_bounded_for_large_slide_with_duplicates(spark):
    tile_coords = spark.range(30_000).selectExpr(
        "'hot' slide",
        "int(if(id % 3 = 0, 0, id % 100)) grid_x",
        "int(id % 3 * id DIV 200) grid_y",
    )
    n_distinct = tile_coords.distinct().count()
    vectors = tile_coords.selectExpr("*", "'x' extractor", "array(1F) features")
    sizes = [
        n
        for n, in collect_rows(
            group_vectors_into_blocks(vectors).selectExpr("size(tiles)")
        )
    ]
    assert max(sizes) <= 256 and sum(sizes) == n_distinct


@pytest.mark.parametrize("centre", [0.0, 255.5, -1e6, 1e12])
def test_softmax_pooling_is_numerically_stable(spark, centre):
    logits = centre + np.array([-2000, -1, 0, 1, 2.5])
    values = np.array([1e30, 3, -1, 4, 1.5])
    rows = [("bag", 1, *term) for term in zip(logits.tolist(), values.tolist())]
    terms = table(spark, "bag string, n_tiles long, logit double, value double", rows)
    [pooled] = collect_rows(
        pool_terms(terms, ["bag"]).selectExpr("n_tiles", POOLED_LOGIT, "value")
    )
    weights = np.exp(logits - logits.max())
    expected = (
        5,
        logits.max() + math.log(weights.sum()),
        weights @ values / weights.sum(),
    )
    assert pooled == pytest.approx(expected, rel=1e-12)


def test_only_duplicate_tiles_are_shuffled_without_row_ids(odd):
    plan = final_plan(get_valid_tiles(odd["slide_tiles"]))
    unshuffled, shuffled = plan.split("Exchange hashpartitioning")
    assert (
        "LeftAnti" in unshuffled
        and "LeftSemi" in shuffled
        and "LeftAnti" not in shuffled
    )


@pytest.mark.usefixtures("any_size")
def test_tiles_are_deduplicated_with_and_without_row_ids(odd):
    expected = sorted(collect_rows(odd["slide_tiles"].where(IS_VALID_TILE).distinct()))
    for tiles in (odd.tiles(), odd["slide_tiles"]):
        assert sorted(collect_rows(get_valid_tiles(tiles))) == expected


@pytest.mark.parametrize("name", ["slide_scores", "top_attention_tiles", "mil_scores"])
def test_scoring_scans_vectors_once_without_shuffle(shared, name):
    plan = final_plan(QUERIES[name](shared.spark, shared.folder))
    [scoring_input_plan] = re.findall(r"MapInArrow(.*?)FileScan", plan, re.DOTALL)
    assert "Exchange" not in scoring_input_plan


def test_scoring_large_cohort_does_not_broadcast_slide_names(odd):
    cohort = odd.training_cohort()["slide", "patient", "driver"]
    slides_without_bags = odd.spark.range(100_000).selectExpr(
        "sha2(string(id), 256)", "string(id)", "0"
    )
    inputs = odd["tile_features"], [odd.models["large_a"]]
    with session_settings(odd.spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        scores = score_patients(cohort.union(slides_without_bags), *inputs)
        assert set(re.findall(r"BroadcastHashJoin \[(\w+)", final_plan(scores))) == {
            "_shard"
        }
    assert_same_rows(
        collect_rows(scores), collect_rows(score_patients(cohort, *inputs))
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name", ["stratified_folds", "roc_curves", "mil_scores", "capped_bags"]
)
def test_large_input_plans_avoid_single_node_bottlenecks(odd, name):
    # Spark's runtime Bloom filters are merged in a single task, but their size is fixed, so exclude them.
    with session_settings(
        odd.spark, {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}
    ):
        plan = final_plan(QUERIES[name](odd.spark, odd.folder))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
    broadcast_inputs = re.findall(r"- BroadcastExchange.*\n(.*)", plan)
    assert all(
        "_n_salts" in line for line in broadcast_inputs
    ), "only hot keys may be broadcast"


@pytest.mark.parametrize("name", ["extract_feature_bags", "top_attention_tiles"])
def test_results_are_unchanged_when_every_python_task_is_retried(
    odd, request, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](odd.spark, odd.folder))
    dataframe_cls = type(odd.spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose, after all its output")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(collect_rows(QUERIES[name](odd.spark, odd.folder)), expected)
