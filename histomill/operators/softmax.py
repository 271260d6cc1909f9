"""Softmax-weighted means over groups of any size, using standard partial aggregation.

Input rows are *terms*: a ``logit``, a scalar or array ``value``, and the tile count ``n_tiles``.
A pooled group is itself a term, so it can be pooled further or updated incrementally.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from histomill.functions.sql import named_columns

# exp(256) is about 1e111, which leaves headroom to sum float32 values without overflow.
_BAND_WIDTH = 512

# The logit of a pooled row when it is pooled again: the log-sum-exp of its terms.
POOLED_LOGIT = "shift + ln(mass)"


def pool_terms(terms: DataFrame, keys: Sequence[str], **max_exprs: str) -> DataFrame:
    """Compute ``n_tiles``, the weighted mean ``value`` and the maxima of `max_exprs` per key.

    The softmax weight of a term is ``exp(logit - shift) / mass`` with the key's ``shift`` and
    ``mass``. Subtracting the maximum logit would require an extra pass. Instead, terms are summed
    in logit bands narrow enough to avoid overflow, then each key's few bands are rescaled.
    """
    is_vector = isinstance(terms.schema["value"].dataType, ArrayType)
    mean_fn = weighted_mean_vector if is_vector else _weighted_mean
    bands = (
        terms.selectExpr("*", f"rint(logit / {_BAND_WIDTH}) * {_BAND_WIDTH} AS band")
        .selectExpr("*", "exp(logit - band) AS weight")
        .groupBy(*keys, "band")
        .agg(
            mean_fn("value", "weight").alias("value"),
            *named_columns(n_tiles="sum(n_tiles)", mass="sum(weight)"),
            *named_columns(
                **{name: f"max({expr})" for name, expr in max_exprs.items()}
            ),
        )
    )
    return (
        bands.selectExpr(
            "*", f"max(band) OVER (PARTITION BY {', '.join(keys)}) AS shift"
        )
        .selectExpr("*", "exp(band - shift) * mass AS weight")
        .groupBy(*keys, "shift")
        .agg(
            mean_fn("value", "weight").alias("value"),
            *named_columns(n_tiles="sum(n_tiles)", mass="sum(weight)"),
            *named_columns(**{name: f"max({name})" for name in max_exprs}),
        )
    )


def weighted_mean_vector(vector: str, weight: str) -> Column:
    """Return an aggregate expression for the element-wise weighted mean of an array column."""
    mean = Summarizer.mean(array_to_vector(F.expr(vector)), F.expr(f"double({weight})"))
    return vector_to_array(mean)


def softmax_weight_sql(logit: str) -> str:
    """Return SQL for a logit's softmax weight. The row needs its group's ``shift`` and ``mass``."""
    return f"exp({logit} - shift) / mass"


def class_probabilities_sql(log_odds: str) -> dict[str, str]:
    """Return SQL for ``y_pred0`` and ``y_pred1``, preserving the precision of each near zero."""
    return {
        "y_pred0": f"1 / (1 + exp({log_odds}))",
        "y_pred1": f"1 / (1 + exp(-{log_odds}))",
    }


def cross_entropy_sql(log_odds: str, label: str) -> str:
    """Return SQL for numerically stable binary cross-entropy, finite for any log-odds."""
    wrong_class_log_odds = f"if({label} = 1, -{log_odds}, {log_odds})"
    return f"greatest({wrong_class_log_odds}, 0) + log1p(exp(-abs({log_odds})))"


def _weighted_mean(value: str, weight: str) -> Column:
    return F.expr(f"sum({weight} * {value}) / sum({weight})")
