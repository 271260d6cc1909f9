"""Compare a set of query vectors with all rows, a block of each at a time, in one shuffle."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histomill.functions.arrow import Columns
from histomill.functions.sql import named_columns
from histomill.operators.joins import Lookup

# The values in a block of vectors. A block of rows is as large as one of queries, which keeps the
# shuffle smallest, but no smaller than the minimum.
MIN_BLOCK_VALUES = 1 << 19
MAX_BLOCK_VALUES = 1 << 22

# What a row's other columns count as.
_ROW_OVERHEAD_VALUES = 8


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """The rows of `schema` that `compare` gives for all pairs of a query block and a row block.

    Both tables are read twice, so they should be stored. They have a ``vector``, a number ``row``
    that differs from row to row, and a ``scope``: each query meets each row of its own scope
    exactly once. Blocks are dealt by ``row``, so no scope or group of copies overloads a task, and
    no vector is collected or broadcast.
    """
    size = f"size(vector) + {_ROW_OVERHEAD_VALUES}L"
    sizes = queries.selectExpr("scope", f"{size} AS asking", "0L AS listed").union(
        rows.selectExpr("scope", "0L", size)
    )
    row_block = f"least(greatest(sum(asking), {MIN_BLOCK_VALUES}), {MAX_BLOCK_VALUES})"
    counts = sizes.groupBy("scope").agg(
        *named_columns(
            n_query_blocks=f"ceil(sum(asking) / {MAX_BLOCK_VALUES})",
            n_row_blocks=f"ceil(sum(listed) / {row_block})",
        )
    )
    grids = Lookup.of(counts.where("n_query_blocks > 0 AND n_row_blocks > 0"), "scope")

    def dealt(side: DataFrame, own: str, other: str):
        blocks = grids.attach(side).selectExpr(
            *(f"{name} AS {name}" for name in side.columns),
            f"pmod(xxhash64(row), n_{own}s) AS {own}",
            f"explode(sequence(0L, n_{other}s - 1)) AS {other}",
        )
        return blocks.groupBy("scope", "query_block", "row_block")

    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(asking: pa.Table, listed: pa.Table) -> pa.Table:
        found = compare(asking, listed) if len(asking) and len(listed) else ()
        batches = [
            pa.record_batch(list(columns), schema=arrow_schema) for columns in found
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    pairs = dealt(queries, "query_block", "row_block").cogroup(
        dealt(rows, "row_block", "query_block")
    )
    return pairs.applyInArrow(run, fields)
