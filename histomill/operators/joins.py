"""Skew-aware joins between a large fact table and a lookup table with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from histomill.functions.sql import named_columns, total
from histomill.operators.bloom import BloomFilter
from histomill.workspace import materialise_with_metrics, task_slots

BROADCAST_LIMIT_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 64

# Broadcasts go through the driver, so prefilter with a Bloom filter above this size.
EXACT_FILTER_BYTES = 8 << 20

SALTS_PER_TASK = 4

# Optional column in `keys_from` holding the number of fact rows that each row represents.
N_FACTS = "_n_facts"


@dataclass(frozen=True)
class Lookup:
    """A lookup table with unique keys and a known size, used in a broadcast or salted join.

    Spark cannot reliably estimate the size of a join result, so it would shuffle pixels or vectors
    on a skewed key before finding the table small enough to broadcast. Measuring first avoids that.
    """

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: float
    measures: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, *keys: str, **aggregates: str) -> "Lookup":
        """Materialise the rows, computing their size and any additional SQL aggregates."""
        size_sql = total(_row_size_sql(rows.schema))
        rows, metrics = materialise_with_metrics(rows, n_bytes=size_sql, **aggregates)
        return cls(rows, keys, metrics["n_bytes"], metrics)

    @classmethod
    def at_most(cls, n_bytes: float, rows: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from an upper bound on its size, keeping it lazy if broadcastable."""
        lazy_lookup = cls(rows, keys, n_bytes)
        return lazy_lookup if lazy_lookup.fits_in_memory else cls.of(rows, *keys)

    @property
    def fits_in_memory(self) -> bool:
        """Whether the table is small enough to broadcast and the session allows broadcasts."""
        return self.n_bytes <= BROADCAST_LIMIT_BYTES and self._may_broadcast

    def attach(
        self, facts: DataFrame, how: str = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to `facts`, with `facts` on the left side.

        Salting requires counting rows per join key first. If `facts` is expensive to compute,
        pass a cheaper DataFrame with a similar key distribution as `keys_from`.
        """
        if self.fits_in_memory:
            return facts.join(F.broadcast(self.rows), list(self.keys), how)
        hot_keys = _find_hot_keys(facts if keys_from is None else keys_from, self.keys)
        return _join_salted(facts, self.rows, list(self.keys), hot_keys, how)

    def prefilter(self, facts: DataFrame) -> DataFrame:
        """Filter `facts` to candidate matches without a shuffle. Exact only for very small lookups.

        Intended for wide rows that are reduced before being joined with `attach`.
        """
        if self.fits_in_memory and self.n_bytes <= EXACT_FILTER_BYTES:
            return self.attach(facts, "left_semi")
        return self._bloom_filter.split(facts)[0] if self._may_broadcast else facts

    def split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `facts` into candidate matches and definite non-matches without a shuffle.

        Small lookups give an exact split; large ones use a Bloom filter of bounded size. If
        broadcasts are disabled, every row is a candidate.
        """
        if self.fits_in_memory:
            matched, unmatched = (
                self.attach(facts, how) for how in ("left_semi", "left_anti")
            )
            return matched[facts.columns], unmatched[facts.columns]
        return (
            self._bloom_filter.split(facts)
            if self._may_broadcast
            else (facts, facts.limit(0))
        )

    @property
    def _may_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return not threshold.startswith("-")

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter.of(
            self.rows, self.keys, n_keys=self.n_bytes / ROW_OVERHEAD_BYTES
        )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the plan. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys exceeding the target rows per salt, with ``_n_salts`` proportional to row count.

    The number of hot keys is bounded by the number of salts, so the result is always small.
    """
    n_rows = f"sum({N_FACTS})" if N_FACTS in facts.columns else "count(*)"
    key_counts, metrics = materialise_with_metrics(
        facts.groupBy(*keys).agg(*named_columns(_n_rows=n_rows)),
        n_facts=total("_n_rows"),
    )
    rows_per_salt = (
        metrics["n_facts"] // (SALTS_PER_TASK * task_slots(facts.sparkSession)) + 1
    )
    return key_counts.where(f"_n_rows > {rows_per_salt}").select(
        *keys, *named_columns(_n_salts=f"int(ceil(_n_rows / {rows_per_salt}))")
    )


def _join_salted(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    """Join with salted hot keys, replicating lookup rows for those keys only.

    The salt is derived from the fact row's partition ID. Unlike a row hash, this also distributes
    exact duplicates; unlike a random number, it is stable across task retries. Rows with a null
    join key never match, so their number of salts is not capped.
    """
    n_salts = "coalesce(_n_salts, 1)"
    partition_id = "spark_partition_id()"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_facts, salted_lookup = (
        rows.join(F.broadcast(hot_keys), keys, "left").selectExpr(
            *rows.columns, f"{salt} AS _salt"
        )
        for rows, salt in (
            (facts, f"if({has_null_key}, {partition_id}, {partition_id} % {n_salts})"),
            (lookup, f"explode(sequence(0, {n_salts} - 1))"),
        )
    )
    return salted_facts.join(
        salted_lookup.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL to estimate a row's size in a hash table, overestimating for collections."""
    sizes = [f"{ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length({prefix}{column.name}), 0)")
        elif isinstance(column.dataType, StructType):
            sizes.append(_row_size_sql(column.dataType, f"{prefix}{column.name}."))
        elif not isinstance(column.dataType, AtomicType):
            sizes.append(f"coalesce(4L * length(to_json({prefix}{column.name})), 0)")
    return " + ".join(sizes)
