"""Detect outliers among taxpayers that claim the same credit types.

Each signal is a z-score, so signals are comparable and an analyst can see which one determined
a taxpayer's score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.ids import digits_or_null, tax_id_or_null
from refundery.operators.joins import skew_join
from refundery.plans.claims import DECIDED_PHASES, get_latest_records, with_phase
from refundery.storage.scratch import materialize

REVIEW_THRESHOLD = 3.5

# Approximate variance between typical taxpayers, as a fraction of a measure's variance. Without this
# overdispersion term, high-volume taxpayers would be flagged just because their standard errors are small.
_BASELINE_STDDEV = 0.05

# Lower bound on the standard deviation of log volume, for small or uniform peer groups.
_MIN_VOLUME_STDDEV = 0.5
_STANDARD_NORMAL_IQR = 1.349

_MEASURES = ("amount", "amendment", "denial")
_SIGNALS = (*_MEASURES, "volume")


def score_filers(
    bronze: DataFrame,
    status_codes: DataFrame,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return each taxpayer's four signals, the highest as `score` and `reason`, and a `needs_review` flag.

    Amounts, amendments and denials are compared per claim with the baseline for its credit type.
    Volume is compared within the `peer_group`: taxpayers with the same most frequent credit type.
    """
    totals = materialize(
        _aggregate_by_credit_type(_compute_claim_measures(bronze, status_codes))
    )
    baselines = totals.groupBy("tipo_credito").agg(*map(_baseline_stats, _MEASURES))
    taxpayers = materialize(
        skew_join(totals, baselines, ["tipo_credito"])
        .groupBy("tax_id")
        .agg(
            F.min(F.struct(-F.col("claims"), "tipo_credito"))["tipo_credito"].alias(
                "peer_group"
            ),
            F.sum("claims").alias("claims"),
            *(_z_score(name).alias(f"{name}_signal") for name in _MEASURES),
        )
    )
    log_volume = F.log("claims")
    quartiles = F.col("quartiles")
    peer_stats = taxpayers.groupBy("peer_group").agg(
        F.percentile_approx(log_volume, [0.25, 0.5, 0.75]).alias("quartiles")
    )
    robust_stddev = F.greatest(
        (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, F.lit(_MIN_VOLUME_STDDEV)
    )
    signals = skew_join(taxpayers, peer_stats, ["peer_group"]).select(
        *taxpayers.columns,
        ((log_volume - quartiles[1]) / robust_stddev).alias("volume_signal"),
    )
    max_signal = F.greatest(
        *(
            F.struct(
                F.col(f"{name}_signal").alias("score"), F.lit(name).alias("reason")
            )
            for name in _SIGNALS
        )
    )
    return signals.withColumns(
        {
            "score": max_signal["score"],
            "reason": max_signal["reason"],
            "needs_review": max_signal["score"] >= review_threshold,
        }
    )


def _compute_claim_measures(bronze: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Compute each claim's log amount, amendment flag and denial flag. Unknown values are null."""
    claims = get_latest_records(
        bronze,
        tax_id_or_null("contribuinte_ni").alias("tax_id"),
        F.coalesce("tipo_credito", F.lit("")).alias("tipo_credito"),
        F.log("credito_valor_centavos").alias("amount"),
        digits_or_null("numero_retificado")
        .isNotNull()
        .cast("double")
        .alias("amendment"),
        "situacao",
    )
    denial = F.when(
        F.col("phase").isin(*DECIDED_PHASES),
        (F.col("phase") == "denied").cast("double"),
    )
    return with_phase(claims.dropna(subset="tax_id"), status_codes).withColumn(
        "denial", denial
    )


def _aggregate_by_credit_type(claims: DataFrame) -> DataFrame:
    """Compute sufficient statistics for each measure's mean and variance, per taxpayer and credit type."""
    return claims.groupBy("tax_id", "tipo_credito").agg(
        F.count("*").alias("claims"),
        *(F.count(name).alias(f"{name}_count") for name in _MEASURES),
        *(F.sum(name).alias(f"{name}_sum") for name in _MEASURES),
        *(F.sum(F.col(name) ** 2).alias(f"{name}_squares") for name in _MEASURES),
    )


def _baseline_stats(measure: str) -> Column:
    count = F.sum(f"{measure}_count")
    mean = F.try_divide(F.sum(f"{measure}_sum"), count)
    variance = F.greatest(
        F.try_divide(F.sum(f"{measure}_squares"), count) - mean**2, F.lit(0.0)
    )
    return F.struct(mean.alias("mean"), variance.alias("variance")).alias(
        f"usual_{measure}"
    )


def _z_score(measure: str) -> Column:
    count = F.col(f"{measure}_count")
    baseline = F.col(f"usual_{measure}")
    residual = F.sum(F.col(f"{measure}_sum") - count * baseline["mean"])
    variance = F.sum(count * baseline["variance"]) * (
        1 + _BASELINE_STDDEV * F.sum(count)
    )
    return F.coalesce(F.try_divide(residual, F.sqrt(variance)), F.lit(0.0))
