"""Derive each claim's latest record, daily status and phase from its history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.ids import digits, has_digits
from refundery.operators.groups import max_row_per_key
from refundery.operators.joins import skew_join
from refundery.plans.gold import transform_to_gold
from refundery.schemas import CLAIM_ATTRIBUTES

UNKNOWN_PHASE = "unknown"
PHASES = ("open", "granted", "denied", "withdrawn", UNKNOWN_PHASE)
DECIDED_PHASES = ("granted", "denied")


def current_claims(
    served_claims: DataFrame, *required_columns: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return each served claim's row from its latest load, with any `totals` aggregated over all its rows.

    Ties within a load are broken by column value, left to right. If `required_columns` are given,
    columns to their right cannot affect the result and are not read.
    """
    last_index = max(map(CLAIM_ATTRIBUTES.index, required_columns or CLAIM_ATTRIBUTES))
    projected = served_claims.select(
        "numero_perdcomp", *CLAIM_ATTRIBUTES[: last_index + 1], "data_processamento"
    )
    return max_row_per_key(
        projected, ["numero_perdcomp"], ["data_processamento"], *totals
    )


def get_latest_records(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each claim's digits-only number and `columns` from its latest bronze record."""
    order_by = ["batch_date", "record_id"]
    normalized = bronze.filter(has_digits("numero_perdcomp")).select(
        digits("numero_perdcomp").alias("numero_perdcomp"), *order_by, *columns
    )
    return max_row_per_key(normalized, ["numero_perdcomp"], order_by).drop(*order_by)


def get_latest_gold(bronze: DataFrame) -> DataFrame:
    """Return each claim's latest bronze record as a gold row, using its batch date as the processing date."""
    gold = transform_to_gold(bronze, F.col("batch_date"), "record_id")
    return max_row_per_key(
        gold, ["numero_perdcomp"], ["data_processamento", "record_id"]
    ).drop("record_id")


def get_status_observations(df: DataFrame, day_column: str) -> DataFrame:
    """Select `(numero_perdcomp, day, situacao)` from bronze or gold, normalizing claim numbers to digits."""
    return df.filter(has_digits("numero_perdcomp")).select(
        digits("numero_perdcomp").alias("numero_perdcomp"),
        F.col(day_column).alias("day"),
        "situacao",
    )


def get_daily_statuses(observations: DataFrame) -> DataFrame:
    """Return the max non-null status per claim and day, and whether it `changed` since the last observed day.

    Aggregating by day first limits each window partition to one row per date, even for skewed claims.
    """
    with_status = observations.dropna(subset="situacao")
    daily = with_status.groupBy("numero_perdcomp", "day").agg(
        F.max("situacao").alias("situacao")
    )
    previous_status = F.lag("situacao").over(
        Window.partitionBy("numero_perdcomp").orderBy("day")
    )
    return daily.withColumn("changed", ~F.col("situacao").eqNullSafe(previous_status))


def with_phase(claims: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Look up each row's `phase` by exact match on `situacao`, defaulting to 'unknown'."""
    phase_lookup = status_codes.select("situacao", "phase")
    return skew_join(claims, phase_lookup, ["situacao"], "left").fillna(
        UNKNOWN_PHASE, "phase"
    )
