"""Claim status history, stored as validity periods (SCD Type 2).

Each period stores its observation dates in `seen_on`. This lets a late-arriving observation split
an existing period, so the history does not depend on merge order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.plans.claims import get_daily_statuses
from refundery.storage.versioned import VersionedTable


def build_status_periods(observations: DataFrame) -> DataFrame:
    """Collapse each claim's consecutive observation dates with the same status into one row per period."""
    claim_window = Window.partitionBy("numero_perdcomp")
    period_no = F.count_if("changed").over(claim_window.orderBy("day")).cast("int")
    periods = (
        get_daily_statuses(observations)
        .withColumn("period_no", period_no)
        .groupBy("numero_perdcomp", "period_no", "situacao")
        .agg(F.sort_array(F.collect_list("day")).alias("seen_on"))
    )
    return periods.select(
        "numero_perdcomp",
        "period_no",
        "situacao",
        F.array_min("seen_on").alias("valid_from"),
        F.lead(F.array_min("seen_on"))
        .over(claim_window.orderBy("period_no"))
        .alias("valid_to"),
        F.array_max("seen_on").alias("last_seen"),
        "seen_on",
    )


def merge_status_observations(history: VersionedTable, observations: DataFrame) -> None:
    """Merge `observations` into the stored history, recomputing periods only for the affected claims."""
    if not history.exists():
        history.create(build_status_periods(observations))
        return
    affected_claims = observations.select("numero_perdcomp").distinct()

    def merge_periods(periods: DataFrame) -> DataFrame:
        affected_periods = periods.join(affected_claims, "numero_perdcomp", "left_semi")
        existing_observations = affected_periods.select(
            "numero_perdcomp", F.explode("seen_on").alias("day"), "situacao"
        )
        unaffected_periods = periods.join(
            affected_claims, "numero_perdcomp", "left_anti"
        )
        return unaffected_periods.unionByName(
            build_status_periods(existing_observations.unionByName(observations))
        )

    history.rewrite(merge_periods)
