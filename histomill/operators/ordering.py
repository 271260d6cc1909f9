"""Running totals and ranks over ordered groups, without sending a whole group to one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from histomill.functions.sql import double_array, named_columns, seeded_hash
from histomill.operators.joins import Lookup
from histomill.workspace import materialise, materialise_with_metrics, task_slots

ROWS_PER_SLICE = 250_000
SLICES_PER_TASK = 2
MAX_SLICES = 20_000


@dataclass(frozen=True)
class Ordered:
    """Rows ordered within each group and range-partitioned into slices by the sort key.

    Each window partition covers one slice of one group. Values needed from other slices come
    from a small lookup table with one row per slice. Slice boundaries are quantiles of the sort
    key, so slices stay balanced even with skewed keys or group sizes. Slicing is skipped when
    the input fits in a single slice.
    """

    rows: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool
    measures: dict[str, Any]

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        key: str,
        *tie_breakers: str,
        **metric_exprs: str,
    ) -> "Ordered":
        """Order each group by the numeric expression `key`, ascending.

        `key` and `tie_breakers` together must be unique. The rows are materialised once to count
        ``n_rows``, and the SQL aggregates in `metric_exprs` are collected in the same pass.
        """
        rows = rows.selectExpr("*", f"double({key}) AS _key")
        rows, metrics = materialise_with_metrics(
            rows, n_rows="count(*)", **metric_exprs
        )
        n_slices = _count_slices(rows, metrics["n_rows"])
        if n_slices > 1:
            rows = _with_slices(rows, "_key", n_slices).drop("_cuts")
        return cls(
            rows, tuple(group_cols), ("_key", *tie_breakers), n_slices > 1, metrics
        )

    def where(self, condition: str) -> "Ordered":
        """Filter the rows, preserving their order."""
        return replace(self, rows=self.rows.where(condition))

    def settled(self) -> "Ordered":
        """Materialise the rows if they are sliced, to avoid recomputing a large input on each use."""
        return replace(self, rows=materialise(self.rows)) if self.is_sliced else self

    def with_running(
        self, look_ahead: Sequence[str] = (), **value_exprs: str
    ) -> "Ordered":
        """Add an inclusive running sum ``NAME`` and a group total ``NAME_total`` per expression.

        Each column in `look_ahead` gets its lead value as ``next_COLUMN``, which is null in a
        group's last row.
        """
        slice_window = f"PARTITION BY {', '.join(self._slice_keys)} ORDER BY {', '.join(self.order)}"
        running_window = f"({slice_window} ROWS UNBOUNDED PRECEDING)"
        sums = {
            name: f"sum({expr}) OVER {running_window}"
            for name, expr in value_exprs.items()
        }
        leads = {
            f"next_{column}": f"lead({column}) OVER ({slice_window})"
            for column in look_ahead
        }
        if self.is_sliced:
            slice_lookup = Lookup.of(
                self._borders(look_ahead, value_exprs), *self._slice_keys
            )
            rows = slice_lookup.attach(self.rows)
            sums = {name: f"_{name} + {expr}" for name, expr in sums.items()}
            leads = {name: f"coalesce({expr}, _{name})" for name, expr in leads.items()}
            totals = {f"{name}_total": f"{name}_total" for name in value_exprs}
        else:
            rows = self.rows
            totals = self._totals(value_exprs)
        new_cols = named_columns(**sums, **leads, **totals)
        return replace(self, rows=rows.select(*self.rows.columns, *new_cols))

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.group, "_slice"] if self.is_sliced else list(self.group)

    def _totals(self, value_exprs: dict[str, str]) -> dict[str, str]:
        group_window = f"(PARTITION BY {', '.join(self.group)})"
        return {
            f"{name}_total": f"sum({expr}) OVER {group_window}"
            for name, expr in value_exprs.items()
        }

    def _borders(
        self, look_ahead: Sequence[str], value_exprs: dict[str, str]
    ) -> DataFrame:
        """Return each slice's running-sum offsets, group totals and the next slice's first values."""
        sort_key = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        slices = self.rows.groupBy(*self._slice_keys).agg(
            *named_columns(
                **{name: f"sum({expr})" for name, expr in value_exprs.items()}
            ),
            *named_columns(
                **{
                    f"first_{column}": f"min_by({column}, {sort_key})"
                    for column in look_ahead
                }
            ),
        )
        group_window = f"(PARTITION BY {', '.join(self.group)} ORDER BY _slice)"
        return slices.select(
            *self._slice_keys,
            *named_columns(
                **{
                    f"_{name}": f"sum({name}) OVER {group_window} - {name}"
                    for name in value_exprs
                }
            ),
            *named_columns(
                **{
                    f"_next_{c}": f"lead(first_{c}) OVER {group_window}"
                    for c in look_ahead
                }
            ),
            *named_columns(**self._totals({name: name for name in value_exprs})),
        )


def shuffle_within_groups(
    rows: DataFrame, group_cols: Sequence[str], key: str, seed: int, **metric_exprs: str
) -> Ordered:
    """Order each group by a seeded hash of `key`, numbering ``place`` from 1 to ``place_total``."""
    return Ordered.by(
        rows, group_cols, seeded_hash(seed, key), key, **metric_exprs
    ).with_running(place="1")


def with_tie_slices(rows: DataFrame, key: str, n_rows: float) -> DataFrame:
    """Add a ``slice`` index that increases with the double column `key`, for about `n_rows` rows.

    A value on a slice boundary, which includes every very frequent value, gets its own
    odd-numbered slice. Even-numbered slices are therefore bounded in size regardless of ties,
    and odd-numbered slices need no sorting.
    """
    if (n_slices := _count_slices(rows, n_rows)) == 1:
        return rows.selectExpr("*", "0 AS slice")
    slice_expr = f"2 * _slice - int(get(_cuts, _slice - 1) <=> {key})"
    return _with_slices(rows, key, n_slices).select(
        *rows.columns, *named_columns(slice=slice_expr)
    )


def with_bucket_index(
    rows: DataFrame, value: str, cuts: str, max_cuts: int, name: str
) -> DataFrame:
    """Add the number of entries at or below `value` in the sorted array column `cuts`.

    This is a binary search unrolled into one projection per step, which keeps it eligible for
    codegen; higher-order array functions are interpreted and scan every entry.
    """
    columns = rows.columns
    rows = rows.selectExpr("*", f"0 AS {name}")
    for power in reversed(range(max_cuts.bit_length())):
        probe = f"{name} + {1 << power}"
        step_expr = (
            f"if(get({cuts}, {probe} - 1) <= {value}, {probe}, {name}) AS {name}"
        )
        rows = rows.selectExpr(*columns, step_expr)
    return rows


def quantile_probabilities_sql(n_steps: int) -> str:
    """Return SQL for the constant array 0, 1/n, ..., 1."""
    return double_array(step / n_steps for step in range(n_steps + 1))


def _count_slices(rows: DataFrame, n_rows: float) -> int:
    if (min_slices := math.ceil(n_rows / ROWS_PER_SLICE)) <= 1:
        return 1
    return min(
        max(min_slices, SLICES_PER_TASK * task_slots(rows.sparkSession)), MAX_SLICES
    )


def _with_slices(rows: DataFrame, key: str, n_slices: int) -> DataFrame:
    quantiles = f"approx_percentile({key}, {quantile_probabilities_sql(n_slices)}, {8 * n_slices})"
    cuts = rows.selectExpr(quantiles).first()[0][1:-1]
    # Embed the boundaries in the plan as a literal so slicing is deterministic across task retries.
    rows = rows.selectExpr("*", f"{double_array(cuts)} AS _cuts")
    return with_bucket_index(rows, key, "_cuts", n_slices - 1, "_slice")
