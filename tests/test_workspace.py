import gc
import time
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histomill.functions.sql import literal
from histomill.sources.files import Folder, qualify_path
from histomill.workspace import materialise, scratch_folder, shared_folder


def session(master, checkpoint_dir=None):
    """Build a minimal SparkSession stub for folder selection, as tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs://shared/checkpoints/")
    first_path = scratch_folder(spark, "runs")
    second_path = scratch_folder(spark, "runs")
    assert first_path != second_path and first_path.startswith(
        "hdfs://shared/checkpoints/runs-"
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://localhost:7077"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master))


def test_local_session_reuses_temporary_folder():
    spark = session("local[2]")
    assert shared_folder(spark) == shared_folder(spark)


def test_checkpoint_is_removed_once_no_plan_references_it(spark):
    checkpointed_df = materialise(spark.range(5))
    checkpoint_name = f"rdd-{checkpointed_df._jdf.logicalPlan().rdd().id()}"
    derived_dfs = [checkpointed_df.where("id > 1")]
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())

    def is_removed_after_gc():
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
        return not checkpoint_dir.exists(checkpoint_name)

    del checkpointed_df
    assert not is_removed_after_gc() and derived_dfs.pop().columns == ["id"]
    assert any(is_removed_after_gc() for _ in range(20))


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    assert qualify_path(spark, "/data/x") == "/data/x"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert qualify_path(spark, "/data/x") == "viewfs://cluster/data/x"
        assert qualify_path(spark, "gs://archive.example/x") == "gs://archive.example/x"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("'\"\\$%_{}\n\x00u0é", max_size=8), min_size=20, max_size=20))
def test_sql_literal_round_trips_special_characters(spark, texts):
    texts = [*texts, "${spark.app.name}", "\\u0041"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
