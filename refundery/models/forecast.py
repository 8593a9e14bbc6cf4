"""Forecast daily filings per credit type as the type's recent level times a shared seasonal factor.

Filings drop to almost zero at weekends and peak before the monthly due dates. Both patterns are
estimated from a year of data pooled across types, so rare types also get reliable seasonal factors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundery.models.training import report_errors
from refundery.plans.claims import current_claims
from refundery.storage.lake import Lake
from refundery.storage.scratch import materialize

TEST_DAYS = 28

_MODEL_NAME = "filing_forecast"
_SEASONALITY_DAYS = 13 * TEST_DAYS
_LEVEL_DAYS = 3 * TEST_DAYS
_BASELINE_DAYS = 2 * TEST_DAYS

# Pseudocount added to observed and expected filings to shrink factors with little data toward 1.
_PRIOR_FILINGS = 10.0


def forecast_filings(served: DataFrame, lake: Lake) -> DataFrame:
    """Backtest on the last four weeks of loads using earlier filings, and return predicted and actual counts.

    The baseline in the error report is the type's daily mean over the preceding eight weeks.
    """
    last_load_date = served.agg(F.max("data_processamento")).first()[0]
    first_test_day = F.date_sub(F.lit(last_load_date).cast("date"), TEST_DAYS - 1)
    day = F.col("day")
    claims = (
        current_claims(served)
        .filter(F.col("tipo_credito") != "")
        .dropna(subset="data_transmissao")
    )
    claims_with_day = claims.withColumn(
        "day", F.datediff("data_transmissao", first_test_day)
    )
    daily_counts = materialize(claims_with_day.groupBy("tipo_credito", "day").count())
    history = daily_counts.filter(day < 0)

    def sum_recent_filings(lookback_days: int) -> Column:
        return F.sum(F.when(day >= -lookback_days, F.col("count")).otherwise(0))

    levels = history.groupBy("tipo_credito").agg(
        sum_recent_filings(_LEVEL_DAYS).alias("recent"),
        (sum_recent_filings(_BASELINE_DAYS) / _BASELINE_DAYS).alias("baseline"),
    )
    forecast = materialize(
        levels.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(TEST_DAYS - 1))))
        .join(_compute_seasonal_factors(history, first_test_day), "day")
        .join(daily_counts, ["tipo_credito", "day"], "left")
        .withColumns(
            {
                "label": F.coalesce("count", F.lit(0)),
                "estimate": F.col("recent") * F.col("share_of_recent"),
            }
        )
    )
    report_errors(_MODEL_NAME, forecast, "absolute", lake)
    return forecast.select(
        "tipo_credito",
        "filing_day",
        F.col("label").alias("actual_claims"),
        F.col("estimate").alias("predicted_claims"),
    )


def _compute_seasonal_factors(history: DataFrame, first_test_day: Column) -> DataFrame:
    """Return expected filings per `day` (offset from the first test day) as a share of the recent total."""
    day = F.col("day")
    day_offsets = history.sparkSession.range(
        -_SEASONALITY_DAYS, TEST_DAYS, numPartitions=1
    )
    daily_totals = history.groupBy("day").agg(F.sum("count").alias("filed"))

    def estimate_factor(expected: Column, partition_key: Column) -> Column:
        window = Window.partitionBy(partition_key)
        return (F.sum("filed").over(window) + _PRIOR_FILINGS) / (
            F.sum(expected).over(window) + _PRIOR_FILINGS
        )

    level = F.col("level")
    weekday_factor = F.col("weekday")
    seasonal_factor = F.col("factor")
    recent_factor_sum = F.sum(
        F.when(day.between(-_LEVEL_DAYS, -1), seasonal_factor)
    ).over(Window.partitionBy())
    return (
        day_offsets.select(F.col("id").cast("int").alias("day"))
        .join(daily_totals, "day", "left")
        .withColumn("filed", F.when(day < 0, F.coalesce("filed", F.lit(0))))
        .withColumn("filing_day", F.date_add(first_test_day, day))
        .withColumn(
            "level", F.avg("filed").over(Window.partitionBy(F.floor(day / TEST_DAYS)))
        )
        .withColumn("weekday", estimate_factor(level, F.weekday("filing_day")))
        .withColumn(
            "factor",
            weekday_factor
            * estimate_factor(level * weekday_factor, F.dayofmonth("filing_day")),
        )
        .select(
            "day",
            "filing_day",
            (seasonal_factor / recent_factor_sum).alias("share_of_recent"),
        )
    )
