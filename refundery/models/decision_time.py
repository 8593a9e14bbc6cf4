"""Predict the number of days from filing until a claim is first observed as decided.

The model is a hierarchy of medians, which minimise absolute error: overall, then by credit type,
then by document type. Each median is shrunk toward its parent's estimate based on sample size.

Training uses decided claims only, so it reflects those decided within the observation period and
underestimates the time for slow claims. The decision time curve accounts for open (censored) claims.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.analytics.lifecycle import build_claim_cohort
from refundery.models.training import is_held_out, report_errors
from refundery.operators.joins import skew_join
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

_MODEL_NAME = "decision_time"

# The sample size at which a level's median and its parent's estimate have equal weight.
_CREDIT_PRIOR = 2
_DOCUMENT_PRIOR = 200

# The `grouping_id` values for the three levels of a rollup by credit type and document type.
_DOCUMENT_LEVEL = 0
_CREDIT_LEVEL = 1
_OVERALL_LEVEL = 3


def predicted_days(served: DataFrame, status_codes: DataFrame, lake: Lake) -> DataFrame:
    """Train on decided claims and return `predicted_days` for undecided and held-out claims.

    The baseline in the error report is the training median of the claim's credit type.
    """
    days = F.datediff("decided", "filed")
    claims = materialize(
        build_claim_cohort(
            served, status_codes, F.max("tipo_documento").alias("tipo_documento")
        ).select(
            "numero_perdcomp",
            "tipo_credito",
            "tipo_documento",
            F.when(days >= 0, days).alias("label"),
        )
    )
    is_training = F.col("label").isNotNull() & ~is_held_out()
    medians = (
        claims.filter(is_training)
        .rollup("tipo_credito", "tipo_documento")
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("examples"),
            F.median("label").alias("median"),
        )
    )
    scored = _score(
        claims.filter(~is_training), lake.save(f"models/{_MODEL_NAME}", medians)
    )
    report_errors(_MODEL_NAME, scored.dropna(subset="label"), "absolute", lake)
    return scored.select(
        "numero_perdcomp",
        F.col("label").alias("actual_days"),
        F.col("estimate").alias("predicted_days"),
    )


def _score(claims: DataFrame, medians: DataFrame) -> DataFrame:
    def join_level_stats(
        df: DataFrame, level: int, keys: list[str], output_col: str
    ) -> DataFrame:
        level_stats = medians.filter(F.col("level") == level).select(
            *keys, F.struct("examples", "median").alias(output_col)
        )
        return skew_join(df, level_stats, keys, "left")

    claims = join_level_stats(claims, _CREDIT_LEVEL, ["tipo_credito"], "credit")
    claims = join_level_stats(
        claims, _DOCUMENT_LEVEL, ["tipo_credito", "tipo_documento"], "document"
    )
    overall_median = F.coalesce(
        medians.filter(F.col("level") == _OVERALL_LEVEL).select("median").scalar(),
        F.lit(0.0),
    )
    estimate = _shrink_toward_parent(
        _shrink_toward_parent(overall_median, F.col("credit"), _CREDIT_PRIOR),
        F.col("document"),
        _DOCUMENT_PRIOR,
    )
    return claims.withColumns(
        {"estimate": estimate, "baseline": F.coalesce("credit.median", overall_median)}
    )


def _shrink_toward_parent(
    parent_estimate: Column, level_stats: Column, prior_count: int
) -> Column:
    weight = level_stats["examples"] / (level_stats["examples"] + prior_count)
    return parent_estimate + F.coalesce(
        weight * (level_stats["median"] - parent_estimate), F.lit(0.0)
    )
