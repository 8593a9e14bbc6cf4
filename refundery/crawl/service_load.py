"""Outage, concurrency and latency metrics for the remote service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.dates import floor_div, from_micros, to_micros
from refundery.functions.outcomes import MIN_SERVER_ERROR_STATUS, is_error
from refundery.plans.calls import deduplicate_calls
from refundery.sources.service import TIMEOUT_SECONDS

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def detect_outages(
    responses: DataFrame,
    slot_minutes: int = 10,
    min_calls: int = 5,
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Find outages: sequences of time slots in which at least half of the calls got a server error or no response.

    Slots with fewer than `min_calls` calls are ignored as inconclusive. An outage ends at a healthy
    slot, or at a gap of over `max_gap_minutes` between the starts of two down slots.
    """
    calls = deduplicate_calls(
        responses, "fetched_at", is_error(MIN_SERVER_ERROR_STATUS).alias("error")
    )
    slots = (
        calls.groupBy(F.window("fetched_at", f"{slot_minutes} minutes"))
        .agg(F.count("*").alias("calls"), F.count_if("error").alias("errors"))
        .filter(F.col("calls") >= min_calls)
        .select(
            "window.*",
            "calls",
            "errors",
            (2 * F.col("errors") >= F.col("calls")).alias("down"),
        )
    )
    # An unpartitioned window is safe here: one row per slot (144 a day by default), regardless of call volume.
    slot_window = Window.orderBy("start")
    gap_cutoff = F.lag("start").over(slot_window) + F.make_dt_interval(
        mins=F.lit(max_gap_minutes)
    )
    continues_outage = F.coalesce(
        F.lag("down").over(slot_window) & (F.col("start") <= gap_cutoff), F.lit(False)
    )
    down_slots = slots.withColumn("opens", ~continues_outage).filter("down")
    outages = down_slots.withColumn(
        "episode", F.count_if("opens").over(slot_window)
    ).groupBy("episode")
    return outages.agg(
        F.min("start").alias("episode_start"),
        F.max("end").alias("episode_end"),
        F.count("*").alias("down_slots"),
        F.sum("calls").alias("calls"),
        F.sum("errors").alias("errors"),
    ).drop("episode")


def compute_hourly_peak_concurrency(responses: DataFrame) -> DataFrame:
    """Return the maximum number of in-flight calls per clock hour, and when it was first reached.

    Concurrency is a running sum of start and end events. Calls are split at hour boundaries, which
    makes hours independent. The sum is computed within each second and then across the seconds of an
    hour, so a task never sorts more than one second of events, however busy the hour is.
    """
    calls = deduplicate_calls(
        responses.filter(F.col("elapsed_ms") > 0), "fetched_at", "elapsed_ms"
    )
    intervals = calls.withColumn("end", to_micros(F.col("fetched_at"))).withColumn(
        "start", F.col("end") - F.col("elapsed_ms").cast("bigint") * 1000
    )
    hours = F.sequence(
        floor_div(F.col("start"), _MICROS_PER_HOUR),
        floor_div(F.col("end") - 1, _MICROS_PER_HOUR),
    )
    hour_start = F.col("hour") * _MICROS_PER_HOUR
    hour_end = (F.col("hour") + 1) * _MICROS_PER_HOUR
    boundary_events = F.array(
        F.struct(
            F.greatest("start", hour_start).alias("instant"), F.lit(1).alias("change")
        ),
        F.struct(F.col("end").alias("instant"), F.lit(-1).alias("change")),
    )
    deltas = (
        intervals.withColumn("hour", F.explode(hours))
        .select("hour", F.inline(boundary_events))
        .filter(F.col("instant") < hour_end)
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("second", floor_div(F.col("instant"), _MICROS_PER_SECOND))
    )
    earliest_peak = F.max(F.struct("level", (-F.col("instant")).alias("before")))
    peak_aggs = earliest_peak["level"].alias("level"), (-earliest_peak["before"]).alias(
        "instant"
    )
    per_second = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("second").orderBy("instant")),
        )
        .groupBy("second")
        .agg(F.sum("change").alias("change"), *peak_aggs)
        .withColumn("hour", floor_div(F.col("instant"), _MICROS_PER_HOUR))
    )
    prefix_sum = F.sum("change").over(
        Window.partitionBy("hour").orderBy("second")
    ) - F.col("change")
    return (
        per_second.withColumn("level", F.col("level") + prefix_sum)
        .groupBy("hour")
        .agg(*peak_aggs)
        .select(
            from_micros(hour_start).alias("hour_start"),
            F.col("level").alias("peak_calls"),
            from_micros(F.col("instant")).alias("peak_at"),
        )
    )


def compute_daily_latency(responses: DataFrame) -> DataFrame:
    """Return exact call and timeout counts and approximate latency percentiles per day and status class."""
    status_class = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(is_error(), "error")
        .otherwise("ok")
    )
    calls = deduplicate_calls(
        responses.dropna(subset="elapsed_ms"), "fetched_at", "status", "elapsed_ms"
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "elapsed_ms", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return calls.groupBy(
        F.col("fetched_at").cast("date").alias("fetch_day"),
        status_class.alias("status_class"),
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("elapsed_ms") >= TIMEOUT_SECONDS * 1000).alias("timeouts"),
        *(
            estimates[index].alias(f"p{pct}_ms")
            for index, pct in enumerate(percentiles)
        ),
    )
