"""Spark execution helpers: scratch space, checkpointing, observed metrics and concurrent actions.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histomill.functions.sql import named_columns
from histomill.sources.files import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# For rows of up to several megabytes: use small row groups and check their size from the first row.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="histomill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, computed during the DataFrame's next action."""
    observation = Observation()
    return rows.observe(observation, *named_columns(**metrics)), observation


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder so it can be reused without recomputation.

    Spark's ContextCleaner deletes the files once no plan references them. They are registered
    directly, because enabling cleanup globally would also affect the application's own checkpoints.
    """
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    cleaner = rows.sparkSession._jsc.sc().cleaner()
    if cleaner.isDefined():
        rdd = checkpointed_df._jdf.logicalPlan().rdd()
        cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())
    return checkpointed_df


def materialise_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialise`, but also return SQL aggregates computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialise(rows), observation.get


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large result as a Parquet table in the shared folder, deleting it on exit."""
    shared_dir = Folder(rows.sparkSession, shared_folder(rows.sparkSession))
    table = ManagedFolder(shared_dir, "table")
    try:
        rows.write.options(**WIDE_ROW_OPTIONS).parquet(table.path)
        yield shared_dir.read_parquet([table.name], rows.schema.toDDL())
    finally:
        table.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per run or epoch."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_slots(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, for where adaptive execution does not apply.

    A cluster may still be scaling up, so there the shuffle partition setting is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
