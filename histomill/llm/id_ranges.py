"""Range-partition wide rows by id, reading only the id column to compute the boundaries.

Spark's built-in range partitioning samples whole rows, which scans all the corpus text a second
time, and it takes the partition count from a config setting rather than from the input size.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from histomill.operators.ordering import with_bucket_index
from histomill.workspace import SHUFFLE_PARTITIONS, task_slots

# Spark treats a source of unknown size as unbounded, so ranges also have a minimum row count.
MIN_ROWS_PER_RANGE = 10_000
MAX_RANGES = 100_000

# Boundaries come from a sample of about this many ids per range, which is at most 50 MB in total.
_IDS_PER_RANGE, _FEWEST_IDS = 64, 20_000

_RANGE_KEY_EXPR = f"coalesce(doc_id, {np.iinfo(np.int64).min}L)"


def repartition_by_id_range(rows: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition by ascending ``doc_id``, nulls first, without sorting within partitions.

    Creates one partition per `range_bytes` of stored input, and at least one per core. Partitions
    have roughly equal row counts; a skewed id that spans several is spread across them by input
    partition id. The boundaries are literals, so the assignment is stable across task retries.
    """
    n_rows = rows.count()
    n_ranges_by_size = math.ceil(_estimate_source_bytes(rows) / range_bytes)
    n_ranges = min(n_ranges_by_size, n_rows // MIN_ROWS_PER_RANGE, MAX_RANGES)
    boundaries = _cuts(
        rows, n_rows, max(n_ranges, _get_min_partitions(rows.sparkSession))
    )
    if not boundaries:
        return rows.repartition(1)
    boundaries_expr = (
        f"CAST(split('{' '.join(map(str, boundaries))}', ' ') AS array<long>)"
    )
    bucketed_df = rows.selectExpr(
        "*", f"{boundaries_expr} AS _cuts", "spark_partition_id() AS _origin"
    )
    bucketed_df = with_bucket_index(
        bucketed_df,
        f"try_subtract({_RANGE_KEY_EXPR}, 1)",
        "_cuts",
        len(boundaries),
        "_below",
    )
    bucketed_df = with_bucket_index(
        bucketed_df, _RANGE_KEY_EXPR, "_cuts", len(boundaries), "_up_to"
    )
    partition_id_expr = "_up_to - _origin % greatest(_up_to - _below, 1) AS _range"
    assigned_df = bucketed_df.selectExpr(*rows.columns, partition_id_expr)
    return assigned_df.repartitionById(len(boundaries) + 1, "_range").drop("_range")


def _get_min_partitions(spark: SparkSession) -> int:
    """Return the task slot count, raised to the shuffle partition count if AQE coalescing is off."""
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )
    return max(
        task_slots(spark),
        1 if coalesce_enabled else int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, since its own estimate assumes 20 bytes per string."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _cuts(rows: DataFrame, n_rows: int, n_ranges: int) -> list[int]:
    """Return the lower boundary of each range after the first. A heavily skewed id is repeated."""
    sample_interval = max(n_rows // max(n_ranges * _IDS_PER_RANGE, _FEWEST_IDS), 1)
    ids_df = rows.selectExpr(f"{_RANGE_KEY_EXPR} AS id")
    sampled_df = ids_df.where(
        f"xxhash64(id, monotonically_increasing_id()) % {sample_interval} = 0"
    )
    sample = np.sort(sampled_df.toArrow()["id"].to_numpy())
    return (
        sample[np.arange(1, n_ranges) * len(sample) // n_ranges].tolist()
        if len(sample)
        else []
    )
