"""DataFrame steps that the corpus operators share. None relies on a column name being free."""

import math
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from histomill.functions.arrow import Columns
from histomill.functions.sql import decode

# Kernels need some tens of bytes of memory per byte of text, and run fastest within the CPU cache.
SLICE_BYTES = 3 << 19

# What a kernel whose output is larger than its input takes in before it answers.
READ_AHEAD_BYTES = 128 << 20

_HASH_RANGE = 1 << 62


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """A name for a temporary column."""
    return f"temporary_{uuid.uuid4().int}"


def sanitise_text(name: str) -> Column:
    """A column as valid UTF-8, with null as the empty text."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def row_key(id_column: str, *content_columns: str) -> Column:
    """A join key that is never null and tells apart different rows with one id."""
    content = [
        part
        for name in content_columns
        for part in (column(name).isNull(), sanitise_text(name))
    ]
    digest = F.xxhash64(*content).alias("digest")
    return F.struct(column(id_column).cast("long").alias("id"), digest)


def pack_rows(rows: DataFrame, key: Column) -> DataFrame:
    """Each row as the struct ``row`` beside its ``key``, so that a join meets no name twice."""
    return rows.select(F.struct("*").alias("row"), key.alias("key"))


def iter_bounded_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Consecutive slices of at most `SLICE_BYTES`, or of one row where that is larger."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from iter_bounded_slices(values.slice(0, len(values) // 2))
        yield from iter_bounded_slices(values.slice(len(values) // 2))
    elif len(values):
        yield values


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    read_ahead_bytes: int = 0,
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes from slices of `source`.

    Only `source` travels to Python. The result passes through a generator of one row, because
    Catalyst would otherwise run the kernel again for each later filter on its columns.

    A kernel whose output is larger than its input should take in `read_ahead_bytes` before it
    answers: a worker's socket that is full in both directions at once can stall.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _prefetch(batches, read_ahead_bytes):
            for values in iter_bounded_slices(batch):
                yield pa.record_batch(
                    list(kernel(values)), schema=arrow_schema
                ).to_struct_array()

    result = temp_column_name()
    rows = rows.select("*", F.explode(F.array(compute(source))).alias(result))
    return rows.drop(*fields.names).select("*", f"{result}.*").drop(result)


def bounded_sample(
    rows: DataFrame, limit: int, seed: int, per: str | None = None
) -> DataFrame:
    """A seeded draw of at most `limit` distinct rows, numbered from 1 in the column ``place``.

    Copies count once, and neither row order nor partitioning changes the draw. With `per`, the
    values of that string column get equal parts of the limit, each with its own numbering.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(_HASH_RANGE))
    drawn = rows.select(
        F.struct("*").alias("row"),
        draw.alias("draw"),
        F.expr(per or "''").alias("stratum"),
    )
    sizes = (
        drawn.groupBy("stratum").agg(F.approx_count_distinct("draw")).take(limit + 1)
    )
    if len(sizes) > limit:
        raise ValueError(f"A sample of {limit} rows cannot hold all values of {per}")
    quota = limit // max(len(sizes), 1)
    # Only the lowest draws can fill a quota, so hardly more rows than that are shuffled.
    highest_draws = {
        stratum: math.ceil(_HASH_RANGE * min((1.5 * quota + 50) / max(n_rows, 1), 1))
        for stratum, n_rows in sizes
    }
    return (
        drawn.where(f"draw <= {decode('stratum', highest_draws)}")
        .dropDuplicates(["stratum", "draw"])
        .selectExpr(
            "row.*", "row_number() OVER (PARTITION BY stratum ORDER BY draw) AS place"
        )
        .where(f"place <= {quota}")
    )


def _prefetch(batches: Iterator[pa.Array], n_bytes: int) -> Iterator[pa.Array]:
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(held.nbytes for held in waiting) >= n_bytes:
            yield from waiting
            waiting = []
    yield from waiting
