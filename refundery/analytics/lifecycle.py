"""Reports on claim status changes over time.

Rows are aggregated by day, month or duration before applying window functions, so window partition
size is bounded by the date range, regardless of skew by claim or credit type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.plans.claims import DECIDED_PHASES, get_daily_statuses, with_phase

HORIZON_DAYS = (30, 60, 90, 180, 365)


def summarize_status_transitions(served_claims: DataFrame) -> DataFrame:
    """Return the count, share, distinct claims and mean days in the source status for each status transition."""
    daily_statuses = get_daily_statuses(
        served_claims.withColumnRenamed("data_processamento", "day")
    )
    claim_window = Window.partitionBy("numero_perdcomp").orderBy("day")
    transitions = daily_statuses.filter("changed").select(
        "numero_perdcomp",
        F.lag("situacao").over(claim_window).alias("from_status"),
        F.col("situacao").alias("to_status"),
        F.datediff("day", F.lag("day").over(claim_window)).alias("stay_days"),
    )
    summary = (
        transitions.dropna(subset="from_status")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("numero_perdcomp").alias("claims"),
            F.avg("stay_days").alias("mean_stay_days"),
        )
    )
    return summary.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    )


def compute_monthly_backlog(
    served_claims: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Count the claims in each phase as of each month end, and those that entered the phase that month.

    Uses a running sum of phase changes, which avoids generating a row per claim for months in
    which its phase did not change.
    """
    month = F.trunc("data_processamento", "month").alias("month")
    monthly_statuses = served_claims.groupBy("numero_perdcomp", month).agg(
        F.max(F.struct("data_processamento", "situacao"))["situacao"].alias("situacao")
    )
    prev_phase = F.lag("phase").over(
        Window.partitionBy("numero_perdcomp").orderBy("month")
    )
    transitions = (
        with_phase(monthly_statuses, status_codes)
        .withColumn("earlier", prev_phase)
        .filter("NOT phase <=> earlier")
    )
    net_changes = (
        transitions.select(
            "month", F.expr("stack(2, phase, 1, earlier, -1) AS (phase, change)")
        )
        .dropna(subset="phase")
        .groupBy("month", "phase")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
    )
    phase_window = Window.partitionBy("phase").orderBy("month")
    running_totals = net_changes.withColumns(
        {
            "claims": F.sum("change").over(phase_window),
            "until": F.add_months(F.lead("month").over(phase_window), -1),
        }
    ).withColumn(
        "until", F.coalesce("until", served_claims.select(F.max(month)).scalar())
    )
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return (
        running_totals.filter(F.col("claims") > 0)
        .withColumn("shown", months)
        .select(
            F.last_day("shown").alias("month_end"),
            "phase",
            "claims",
            F.when(F.col("shown") == F.col("month"), F.col("entered"))
            .otherwise(0)
            .alias("entered"),
        )
    )


def build_claim_cohort(
    served_claims: DataFrame, status_codes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return claims filed since the first load, with their `filed`, first observed `decided` and `last_seen` dates.

    Older claims are excluded because they may have been decided long before they were first observed.
    """
    load_date = F.col("data_processamento")
    claims = (
        with_phase(served_claims, status_codes)
        .groupBy("numero_perdcomp")
        .agg(
            F.max("tipo_credito").alias("tipo_credito"),
            F.min("data_transmissao").alias("filed"),
            F.min(F.when(F.col("phase").isin(*DECIDED_PHASES), load_date)).alias(
                "decided"
            ),
            F.max(load_date).alias("last_seen"),
            *aggregates,
        )
    )
    return claims.filter(
        F.col("filed") >= served_claims.select(F.min(load_date)).scalar()
    )


def estimate_survival_curve(
    served_claims: DataFrame,
    status_codes: DataFrame,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of claims still undecided, by credit type and horizon."""
    duration_days = F.datediff(F.coalesce("decided", "last_seen"), "filed").alias(
        "days"
    )
    duration_counts = (
        build_claim_cohort(served_claims, status_codes)
        .groupBy("tipo_credito", duration_days)
        .agg(F.count("*").alias("ended"), F.count("decided").alias("decided"))
        .filter(F.col("days") >= 0)
    )
    at_risk = F.sum("ended").over(
        Window.partitionBy("tipo_credito").orderBy(F.desc("days"))
    )
    survival_factors = duration_counts.withColumn(
        "survival", 1 - F.col("decided") / at_risk
    )
    within_horizon = F.col("days") <= F.col("horizon_days")
    factors_by_horizon = survival_factors.withColumn(
        "horizon_days", F.explode(F.lit(list(horizons)))
    )
    return factors_by_horizon.groupBy("tipo_credito", "horizon_days").agg(
        F.sum("ended").alias("claims"),
        F.sum(F.when(within_horizon, F.col("decided")).otherwise(0)).alias("decided"),
        F.product(F.when(within_horizon, F.col("survival")).otherwise(1.0)).alias(
            "undecided_share"
        ),
    )
