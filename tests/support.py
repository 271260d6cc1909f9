"""Small helpers for building inputs and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histomill.sources.schemas import TABLES
from histomill.workspace import create_small_dataframe

Rows = Iterable[Sequence[Any]]


def local_session() -> SparkSession:
    """Return a local session that uses all cores and retries failed tasks once to mimic a cluster."""
    spark = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's jobs, stages and file bytes read."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    hadoop_fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics())

    initial_bytes = get_bytes_read()
    tracker = sc.statusTracker()
    sc.addJobTag(job_tag)
    try:
        # Disable vectored reads because they bypass the Hadoop FileSystem statistics.
        with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = list(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))
    stages = [
        tracker.getStageInfo(n)
        for job_id in job_ids
        for n in tracker.getJobInfo(job_id).stageIds
    ]
    n_stages = sum(bool(stage and stage.numCompletedTasks) for stage in stages)
    metrics.update(
        jobs=len(job_ids), stages=n_stages, bytes_read=get_bytes_read() - initial_bytes
    )


def table(spark: SparkSession, name_or_schema: str, rows: Rows) -> DataFrame:
    return create_small_dataframe(
        spark, rows, TABLES.get(name_or_schema, name_or_schema)
    )


def write_table(path: Path, name: str, rows: Rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_study(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every study table as Parquet. Any table missing from `tables` is written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_by_key(df: DataFrame, n_keys: int = 1) -> dict:
    """Index rows by their first `n_keys` columns, which must be unique. 1-tuples are unwrapped."""
    rows = collect_rows(df)
    rows_by_key = {
        _unwrap_single(row[:n_keys]): _unwrap_single(row[n_keys:]) for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), collect_rows(expected))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query with AQE disabled and return the total number of shuffle records written."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.toArrow()
    n_rows = 0
    nodes = [non_adaptive_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def _unwrap_single(values: tuple) -> Any:
    return values[0] if len(values) == 1 else values


def _sort_key(row: Sequence[Any]) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    rounded = [
        math.inf if math.isnan(v) else round(v, 9) for v in row if isinstance(v, float)
    ]
    return exact, rounded


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
