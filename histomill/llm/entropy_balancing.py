"""Mix sources to target weights by entropy balancing (Hainmueller 2012), entirely in Spark SQL.

Each document gets a sampling rate, which is its expected number of copies. The rates minimise
relative entropy from a uniform rate of one, subject to a target word count per source and a cap on
each rate. The convex dual has one Lagrange multiplier per source (the exponential ``tilt``), and

    rate = min(cap, exp(tilt * size)).

Long documents are therefore upsampled or downsampled more than short ones: they close more of the
gap to the target for the same change in entropy.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histomill.functions.sql import decode, literal, literals, named_columns
from histomill.llm.frames import column, pack_rows, row_key, sanitise_text
from histomill.llm.words import WORD_PATTERN
from histomill.operators.joins import N_FACTS, Lookup
from histomill.operators.running_totals import with_running_totals
from histomill.workspace import materialise

log = logging.getLogger(__name__)

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# Sum in fixed point so that results do not depend on task completion order.
_EXACT_DECIMAL_TYPE = "decimal(38, 9)"
_RATE_UNITS = 1 << 22

# A source's tag is "0" plus its name, or "1" if null: a null-safe join key that sorts nulls last.
_SOURCE_FROM_TAG_EXPR = "if(tag = '1', NULL, substr(tag, 2))"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column that looks up each source's weight, falling back to `default`."""
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    lookup_expr = decode("source", named_weights, literal(float(default)))
    return F.expr(
        f"if(source IS NULL, {literal(float(weights.get(None, default)))}, {lookup_expr})"
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Return a column that assigns `weights` round-robin to the sources, ordered by name."""
    return F.expr(
        f"array({literals(map(float, weights))})[int(source_rank % {len(weights)})]"
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A document's ``size`` is its word count. A budget of `total_share` times the total word count is
    split across sources by `weight`, an expression over ``source``, ``source_size`` and
    ``source_rank`` (zero-based, in code point order, nulls last). Each target is capped at
    `max_copies` times the source's size, and the excess is redistributed to the other sources by
    weight. Rates are rounded by systematic sampling over each source's documents in size order, so
    its sampled word count differs from the expected count by at most half its longest document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words across all copies),
    ``source``, ``rate``, ``copies``, ``n_rows`` and ``key``, the join key for `apply_mix`.

    Null sources and ids are treated as ordinary values. A null, negative or non-finite weight is
    treated as 0, which excludes the source. Null or empty text has size 0 and gets no copies; long
    texts are not truncated. Ties in size are broken by a seeded hash, so results are deterministic.
    Rows with the same id, source and text collapse into one plan row, with their count in
    ``n_rows``: all count towards their source, and each gets the same number of copies. Empty input
    produces empty output, and other input columns are ignored.
    """
    if max_copies < 1 or max_copies != int(max_copies) or not total_share >= 0:
        raise ValueError(
            "max_copies must be a whole number from 1, and total_share not negative"
        )
    source_name = column(source_column).cast("string")
    sizes_df = docs.select(
        row_key(id_column, source_column, text_column).alias("key"),
        F.coalesce(F.concat(F.lit("0"), source_name), F.lit("1")).alias("tag"),
        F.regexp_count(sanitise_text(text_column), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    distinct_df = materialise(
        sizes_df.groupBy(*sizes_df.columns).agg(*named_columns(n_rows="count(*)"))
    )
    histogram_df = materialise(
        distinct_df.groupBy("tag", "size").agg(
            *named_columns(words="sum(size * n_rows)")
        )
    )
    targets_df = _compute_source_targets(histogram_df, weight, total_share, max_copies)
    tilted_df = _solve_tilts(histogram_df, targets_df, max_copies).attach(distinct_df)
    return _round_rates_to_copies(
        tilted_df.select("*", *named_columns(rate=_sampling_rate_expr(max_copies))),
        seed,
    ).selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies * n_rows AS taken",
        f"{_SOURCE_FROM_TAG_EXPR} AS source",
        "rate",
        "copies",
        "n_rows",
        "key",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate or drop each row of `docs` according to a `plan_mix` plan, preserving all columns.

    The join is null-safe on id, source and text. Duplicate rows each get the same number of copies,
    rows missing from the plan are kept once, and empty input produces empty output.
    """
    copy_counts = Lookup.of(plan.where("copies != 1").select("key", "copies"), "key")
    keyed_df = pack_rows(docs, row_key(id_column, source_column, text_column))
    joined_df = copy_counts.attach(
        keyed_df, "left", keys_from=plan.selectExpr("key", f"n_rows {N_FACTS}")
    )
    return joined_df.selectExpr(
        "row", "explode(array_repeat(0, coalesce(copies, 1)))"
    ).select("row.*")


def _compute_source_targets(
    histogram_df: DataFrame, weight: Column, total_share: float, cap: int
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a shared level, up to its cap.

    Sources saturate one by one as the level rises. Each source gives a candidate level, assuming
    that exactly the sources before it are saturated. No candidate exceeds the true level, and the
    candidate for the first unsaturated source equals it, so the level is their maximum.
    """
    sources_df = histogram_df.groupBy("tag").agg(
        *named_columns(
            source_size="sum(words)",
            squares=f"sum(CAST(double(words) * size AS {_EXACT_DECIMAL_TYPE}))",
        )
    )
    ranked_df = with_running_totals(sources_df, [], ["tag"], rank="1").select(
        *sources_df.columns,
        *named_columns(source_rank="rank_before", source=_SOURCE_FROM_TAG_EXPR),
    )
    weight = weight.cast("double")
    is_valid = (weight > 0) & (weight < float("inf"))
    weighted_df = materialise(
        ranked_df.withColumn("weight", F.when(is_valid, weight).otherwise(0.0))
    )
    total_words, max_weight = weighted_df.selectExpr(
        "sum(source_size)", "max(weight)"
    ).first()
    active_sources_df = weighted_df.where("weight > 0").selectExpr(
        "source_rank", "source_size", "source_size / weight AS room", "weight"
    )
    scale = literal(1e15 / (max_weight or 1.0))
    cumulative_df = with_running_totals(
        active_sources_df,
        [],
        ["room", "source_rank"],
        full=f"{cap} * source_size",
        share=f"CAST(weight * {scale} AS {_EXACT_DECIMAL_TYPE})",
    )
    remaining_words = (
        f"{literal(float(total_share * (total_words or 0)))} - full_before"
    )
    remaining_weight = f"double(share_total - share_before) / {scale}"
    level = (
        cumulative_df.selectExpr(
            f"max(try_divide({remaining_words}, {remaining_weight}))"
        ).first()[0]
        or 0.0
    )
    target = f"least({cap}D * source_size, weight * {literal(level)})"
    return weighted_df.select(
        "tag", "source_rank", "source_size", "squares", *named_columns(target=target)
    )


def _sampling_rate_expr(cap: int) -> str:
    return f"if(size = 0, 0D, least({cap}D, exp(tilt * size)))"


def _solve_tilts(histogram_df: DataFrame, targets_df: DataFrame, cap: int) -> Lookup:
    """Solve the dual problem for all sources at once with Newton's method.

    Each iteration is one aggregation over the size histogram. The gradient is the expected minus
    the target word count, and the Hessian is diagonal. The cap makes the gradient non-smooth, so
    each tilt is bracketed, and a step that would leave the bracket falls back to bisection.
    """
    source_columns = ["tag", "source_rank", "source_size", "target"]
    initial_tilt = f"""CASE
        WHEN target = 0 THEN double('-inf')
        WHEN target >= {cap} * source_size THEN double('inf')
        ELSE ln(target / source_size) * source_size / double(squares) END"""
    bracket = named_columns(
        low="least(0D, ln(try_divide(target, source_size)))", high=f"ln({cap})"
    )
    state = Lookup.of(
        targets_df.select(*source_columns, *named_columns(tilt=initial_tilt), *bracket),
        "tag",
    )
    derivatives = named_columns(
        gradient=f"double(sum(CAST(words * rate AS {_EXACT_DECIMAL_TYPE}))) - target",
        hessian=f"double(sum(CAST(if(rate < {cap}, words * rate * size, 0) AS {_EXACT_DECIMAL_TYPE})))",
    )
    step_columns = named_columns(
        is_open=f"abs(gradient) > {TOLERANCE}D * greatest(target, 1)",
        low="if(gradient < 0, tilt, low)",
        high="if(gradient > 0, tilt, high)",
        newton="tilt - try_divide(gradient, hessian)",
    )
    next_tilt = "if(is_open, if(newton > low AND newton < high, newton, (low + high) / 2), tilt)"
    for _ in range(MAX_NEWTON_STEPS):
        next_state_df = (
            state.attach(histogram_df)
            .select("*", *named_columns(rate=_sampling_rate_expr(cap)))
            .groupBy(*source_columns, "tilt", "low", "high")
            .agg(*derivatives)
            .select(*source_columns, "tilt", *step_columns)
            .select(
                *source_columns,
                *named_columns(tilt=next_tilt),
                "low",
                "high",
                "is_open",
            )
        )
        state = Lookup.of(next_state_df, "tag", n_open="count_if(is_open)")
        if not state.measures["n_open"]:
            return state
    log.warning("%d sources are still off their target", state.measures["n_open"])
    return state


def _round_rates_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: the integer part of the rate, plus one wherever the rounded running total of
    the fractional parts increases. Duplicate rows are rounded together as one larger document.
    """
    fixed_point_df = rates_df.drop("tilt", "low", "high", "is_open").select(
        "*",
        *named_columns(
            units=f"bigint(rint(rate * {_RATE_UNITS}))",
            longest_first="-size * n_rows",
            draw=f"xxhash64({int(seed)}L, key)",
        ),
    )
    fraction = f"units % {_RATE_UNITS}"
    sort_columns = ["longest_first", "draw", "key"]
    cumulative_df = with_running_totals(
        fixed_point_df, ["source_rank"], sort_columns, fraction=fraction
    )
    carry = f"(fraction_before + {_RATE_UNITS // 2}) % {_RATE_UNITS}"
    return cumulative_df.select(
        "*", *named_columns(copies=f"int((units + {carry}) div {_RATE_UNITS})")
    )
