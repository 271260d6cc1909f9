"""Helpers for building columns from Spark SQL expression strings.

A SQL string reaches the JVM in one Py4J call, whereas each `Column` operator takes several. For
plans with hundreds of expressions, those calls dominate the time before the first task starts.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` arguments, preserving their order."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def pushdown_barrier(**expressions: str) -> str:
    """Build SQL that blocks predicate pushdown for expensive columns used in filters or joins.

    Catalyst pushes a filter through a projection by inlining the column's expression once per
    condition. Wrapping the columns in a single-row generator prevents this repeated evaluation.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return f"inline(array(struct({fields})))"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Strings are escaped, so any text is safe to pass."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def double_array(values: Iterable[float]) -> str:
    """Build SQL for a constant double array, parsed as one string literal regardless of length."""
    return f"CAST(split('{' '.join(map(repr, values))}', ' ') AS array<double>)"


def decode(key: str, mapping: Mapping[Scalar, Scalar], default: str = "NULL") -> str:
    """Build SQL that maps the `key` expression, falling back to the `default` expression."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {default} END" if mapping else default


def total(expression: str) -> str:
    """Build a SQL sum that returns 0 instead of null for empty input."""
    return f"coalesce(sum({expression}), 0)"


def seeded_hash(seed: int, *keys: str) -> str:
    """Build SQL for a 64-bit hash of seed and keys, independent of row order and partitioning."""
    return f"xxhash64({int(seed)}L, {', '.join(keys)})"
