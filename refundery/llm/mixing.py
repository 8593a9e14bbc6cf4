"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Among the sampling rates that meet every source's target, entropy balancing picks those with the
lowest relative entropy to sampling each document once. The rates have the form
`min(max_copies, exp(tilt * size))`, where `tilt` is the Lagrange multiplier of the source's constraint
in the convex dual. Each document belongs to one source, so the dual's Hessian is diagonal, and a
Newton step for all sources is a single aggregation over the per-source size histogram.

Only a few totals are collected to the driver, so this scales to any number of sources of any size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.llm.training import hash_to_uniform
from refundery.operators.groups import with_exclusive_running_sum
from refundery.operators.joins import skew_join
from refundery.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 80


def compute_document_sizes(
    documents: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Materialize `(doc_id, source, size)` for every row, where `size` is the word count, or 0 for null text."""
    size = F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")
    return materialize(
        documents.select(
            F.col(key).alias("doc_id"),
            F.col(source).alias("source"),
            size.alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `weight_cycle` round-robin to sources in code-point order, nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumn("unnamed", F.col("source").isNull())
    )
    indexed = with_exclusive_running_sum(
        sources, [], ["unnamed", "source"], F.lit(1), "place"
    )
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        (F.col("place") % len(weight_cycle)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame, weights: DataFrame, *, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute the number of copies for each row of `sizes`, which has `doc_id`, `source` and `size` (in any unit).

    The budget is `share` of the total size, allocated by the `weight` of each `source` in `weights`.
    Each target is capped at `max_copies` times its source's size, and the excess is redistributed by weight.
    Returns `(doc_id, source, size, source_size, target, rate, copies)`. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and weights
    listed for the same source are summed. Rows with a null or zero size get no copies, duplicate rows
    count as separate documents, other columns are ignored, and empty input produces empty output. Each
    source deviates from its target by at most half the size of one of its documents.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            f"share must be at least 0 and max_copies at least 1, got {share} and {max_copies}"
        )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("group")
    size = F.greatest("size", F.lit(0)).cast("long").alias("size")
    # Materialize the row ids that distinguish duplicates, since a rerun task could assign different ones.
    documents = materialize(
        sizes.select(
            "doc_id", source_key, size, F.monotonically_increasing_id().alias("row")
        )
    )
    histogram = materialize(documents.groupBy("group", "size").count())
    targets = _compute_source_targets(
        histogram, weights.select(source_key, "weight"), share, max_copies
    )
    tilts = _solve_dual(histogram.filter(F.col("size") > 0), targets, max_copies)
    with_rates = (
        skew_join(documents, tilts, ["group"])
        .withColumn("rate", _sampling_rate(max_copies))
        .drop("tilt")
    )
    return _round_to_copies(with_rates).select(
        "doc_id", "group.source", "size", "source_size", "target", "rate", "copies"
    )


def repeat_documents(
    documents: DataFrame, mix: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Repeat each row of `documents`, unchanged, according to its `copies` in `mix`.

    Rows that share an id (including null) are indistinguishable, so each gets their rounded mean copy count.
    """
    copy_counts = mix.groupBy(F.struct("doc_id").alias("id")).agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    keyed_documents = documents.select(
        F.struct(F.col(key).alias("doc_id")).alias("id"), F.struct("*").alias("row")
    )
    sampled = skew_join(
        keyed_documents, copy_counts.filter(F.col("copies") > 0), ["id"]
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target by water-filling.

    The allocation per unit of weight is increased until no more sources reach their capacity.
    """
    source_sizes = histogram.groupBy("group").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    with_weights = source_sizes.join(
        weights.groupBy("group").agg(F.sum("weight").alias("weight")), "group", "left"
    )
    sources = materialize(
        with_weights.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    capacity = max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "group",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return `targets` with the `tilt` at which the dual's gradient (expected size minus target) is zero.

    Newton's method is applied to the log of the expected size, which is nearly linear in the tilt. It
    falls back to bisection when a step leaves the interval that brackets the solution.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    expected = F.col("expected")
    boundary_tilt = F.when(target <= 0, -math.inf).when(
        target >= max_copies * F.col("source_size"), math.inf
    )
    state = targets.withColumns(
        {
            "tilt": F.coalesce(boundary_tilt, F.lit(0.0)),
            "low": F.least(F.ln(F.try_divide(target, "source_size")), F.lit(0.0)),
            "high": F.lit(math.log(max_copies)),
            "solved": boundary_tilt.isNotNull(),
        }
    )
    expected_bin_size = F.col("count") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.sum(
        F.when(
            tilt * F.col("size") <= math.log(max_copies),
            expected_bin_size * F.col("size"),
        )
    )
    converged = F.col("solved") | (F.abs(expected - target) <= _TOLERANCE * target)
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.try_divide(
        expected * (F.ln(target) - F.ln(expected)), "curvature"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        grouped = histogram.join(state, "group", "right").groupBy(*state.columns)
        aggregated = grouped.agg(
            F.sum(expected_bin_size).alias("expected"), curvature.alias("curvature")
        )
        updated = aggregated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
        )
        state = materialize(updated.select(*state.columns))
        if state.agg(F.count_if(~F.col("solved"))).first()[0] == 0:
            break
    return state.select(*targets.columns, "tilt")


def _round_to_copies(with_rates: DataFrame) -> DataFrame:
    """Add `copies` by rounding each rate, rounding up with probability roughly equal to its fractional part.

    Uses Pareto sampling (Rosén, 1997). Documents are ranked in a pseudorandom order that favours
    large fractions, and are rounded up while they fit within their source's budget. Of the rest, the
    one whose size best fills the remaining gap is also rounded up.
    """
    size = F.col("size")
    uniform = hash_to_uniform("doc_id", "size")
    # Floating-point sums vary slightly between runs, so round to keep the sort order deterministic.
    rate = F.round("rate", 9)
    fraction = rate - F.floor(rate)
    sort_key = F.coalesce(
        F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
        F.lit(math.inf),
    )
    floored = with_rates.withColumns(
        {"rate": rate, "whole": F.floor(rate), "turn": sort_key}
    )
    ranked = with_exclusive_running_sum(
        floored, ["group"], ["turn", "doc_id", "size", "row"], size, "ahead"
    )
    budgets = floored.groupBy("group").agg(
        (F.max("target") - F.sum(F.col("whole") * size)).alias("room")
    )
    with_budgets = materialize(
        skew_join(ranked.drop("turn", "row"), materialize(budgets), ["group"])
    )
    has_fraction = F.col("rate") > F.col("whole")
    fits_budget = has_fraction & (F.col("ahead") + size <= F.col("room"))
    gaps = with_budgets.groupBy("group").agg(
        (F.max("room") - F.sum(F.when(fits_budget, size).otherwise(0))).alias("gap")
    )
    abs_error = F.abs(F.col("gap") - size)
    candidates = skew_join(
        with_budgets.filter(has_fraction & ~fits_budget), materialize(gaps), ["group"]
    ).filter(abs_error < F.col("gap"))
    best_fits = candidates.groupBy("group").agg(
        F.min_by("ahead", F.struct(abs_error, "ahead")).alias("filler")
    )
    should_round_up = fits_budget | (
        has_fraction & F.col("ahead").eqNullSafe(F.col("filler"))
    )
    with_best_fits = skew_join(with_budgets, materialize(best_fits), ["group"], "left")
    return with_best_fits.withColumn(
        "copies", (F.col("whole") + should_round_up.cast("int")).cast("int")
    )
