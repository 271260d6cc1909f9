"""Running totals over any sort order, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histomill.functions.sql import named_columns
from histomill.operators.joins import ROW_OVERHEAD_BYTES, Lookup
from histomill.workspace import materialise_with_metrics


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **value_exprs: str,
) -> DataFrame:
    """Add an exclusive running sum ``NAME_before`` and a group total ``NAME_total`` per expression.

    Group columns must be fixed-width and non-null. Rows are range-partitioned by the group and
    order columns. Each window covers one range and gets its offset from a lookup table with a row
    per group and range. Range boundaries are sampled, so the partitioned rows are materialised
    before being read twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned, metrics = materialise_with_metrics(partitioned, n_rows="count(*)")
    keys = [*group_cols, "_range"]
    # Without group columns, this window spans one row per shuffle partition.
    group_window = f"PARTITION BY {', '.join(group_cols) or '_range < 0'}"
    range_window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_cols)}"
    sums, lookup_exprs, running_exprs = {}, {}, {}
    for name, expr in value_exprs.items():
        sums[name] = f"sum({expr})"
        lookup_exprs[f"_{name}"] = (
            f"sum({name}) OVER ({group_window} ORDER BY _range) - {name}"
        )
        lookup_exprs[f"{name}_total"] = f"sum({name}) OVER ({group_window})"
        running_sum = f"sum({expr}) OVER ({range_window} ROWS UNBOUNDED PRECEDING)"
        running_exprs[f"{name}_before"] = f"_{name} + {running_sum} - ({expr})"
    range_offsets = (
        partitioned.groupBy(*keys)
        .agg(*named_columns(**sums))
        .select(*keys, *named_columns(**lookup_exprs))
    )
    max_bytes = metrics["n_rows"] * (
        ROW_OVERHEAD_BYTES + 24 * len(range_offsets.columns)
    )
    joined = Lookup.at_most(max_bytes, range_offsets, *keys).attach(partitioned)
    return joined.select(
        *df.columns,
        *named_columns(**running_exprs),
        *(f"{name}_total" for name in value_exprs),
    )
