"""Streaming monitoring of crawler calls: hourly outcomes, run progress and error bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.outcomes import classify_call, is_error, is_version_rejected
from refundery.operators.joins import skew_join, build_range_filter
from refundery.session import empty_dataframe
from refundery.storage.lake import Lake
from refundery.storage.table import LoadId
from refundery.storage.versioned import VersionedTable
from refundery.streaming.micro_batches import (
    RETAINED_VERSIONS,
    AffectedKeys,
    Transform,
    append_batch,
    run_stream,
    read_or_empty,
    filter_new_responses,
)

LATENESS_THRESHOLD = "1 hour"
ON_TIME_WINDOW = "15 minutes"
BURST_GAP = "30 seconds"
MIN_BURST_ERRORS = 3


def count_outcomes(
    responses: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> DataFrame:
    """Count calls per clock hour and outcome. Late responses are counted separately and quarantined in full.

    The hourly table has one row per hour regardless of call volume, so it is simply overwritten.
    """
    calls_table = lake.table("streams/outcome_windows/calls")
    quarantine_table = lake.table("quarantine/late_responses")
    hourly_table = lake.table("reports/hourly_outcomes")
    hourly_schema = _count_by_hour(_classify_responses(responses)).schema

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        calls = append_batch(
            calls_table,
            filter_new_responses(_classify_responses(batch_df), calls_table),
            load,
        )
        append_batch(
            quarantine_table, calls.dropna(subset="late").select("late.*"), load
        )
        counts = read_or_empty(hourly_table, hourly_schema).unionByName(
            _count_by_hour(calls)
        )
        hourly_table.overwrite(
            counts.groupBy("hour_start").sum().toDF(*counts.columns), load
        )
        hourly_table.remove_own_leftovers(RETAINED_VERSIONS)

    run_stream(
        responses,
        lake.path("streams/outcome_windows/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(hourly_table, hourly_schema)


def track_runs(
    runs: DataFrame,
    responses: DataFrame,
    lake: Lake,
    num_partitions: int,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain on-time response counts per run, whether the run's start event or its responses arrive first."""
    starts = runs.select("run_id", "file_name", "started_at")
    calls = responses.select(
        "response_id", "run_id", "landed_at", is_error().alias("error")
    )
    events = starts.unionByName(calls, allowMissingColumns=True)
    return _maintain_run_results(
        events,
        run_progress,
        lake.table("reports/run_progress"),
        lake,
        "run_progress",
        num_partitions,
        trigger_interval,
    )


def detect_bursts(
    responses: DataFrame,
    lake: Lake,
    num_partitions: int,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain a table of error bursts per run. A late-arriving error may extend or merge bursts."""
    errors = responses.filter(is_error()).select(
        "response_id", "run_id", "fetched_at", is_version_rejected().alias("refused")
    )
    return _maintain_run_results(
        errors,
        error_bursts,
        lake.table("alerts/failure_bursts"),
        lake,
        "failure_bursts",
        num_partitions,
        trigger_interval,
    )


def run_progress(events: DataFrame) -> DataFrame:
    """Count the calls that landed within `ON_TIME_WINDOW` of each run's start, flagging runs with none as `stalled`."""
    starts = events.select("run_id", "file_name", "started_at").filter(
        F.col("started_at").isNotNull()
    )
    calls = events.select("run_id", "response_id", "landed_at", "error").filter(
        F.col("response_id").isNotNull()
    )
    started_at = F.col("started_at")
    is_on_time = F.col("landed_at").between(
        started_at, started_at + F.expr(f"INTERVAL {ON_TIME_WINDOW}")
    )
    on_time_calls = (
        skew_join(calls, starts, ["run_id"])
        .filter(is_on_time)
        .select(*calls.columns)
        .distinct()
    )
    counts = on_time_calls.groupBy("run_id").agg(
        F.count("*").alias("timely_calls"),
        F.count_if("error").alias("timely_errors"),
        F.min("landed_at").alias("first_landed_at"),
    )
    progress = starts.drop("started_at").join(counts, "run_id", "left").fillna(0)
    return progress.withColumn("stalled", F.col("timely_calls") == 0)


def error_bursts(errors: DataFrame) -> DataFrame:
    """Sessionize each run's errors into bursts, with at most `BURST_GAP` between consecutive errors.

    Errors in the same tumbling window of that length always share a burst, so they are pre-aggregated and
    only the time buckets are sorted. Each window partition is then bounded by run duration, not error count.
    """
    time_buckets = (
        errors.distinct()
        .groupBy("run_id", F.window("fetched_at", BURST_GAP))
        .agg(
            F.min("fetched_at").alias("burst_start"),
            F.max("fetched_at").alias("burst_end"),
            F.count("*").alias("errors"),
            F.count_if("refused").alias("refused"),
        )
    )
    run_window = Window.partitionBy("run_id").orderBy("burst_start")
    is_new_burst = F.col("burst_start") > F.lag("burst_end").over(run_window) + F.expr(
        f"INTERVAL {BURST_GAP}"
    )
    sessionized = time_buckets.withColumn("opens", is_new_burst).withColumn(
        "burst", F.count_if("opens").over(run_window)
    )
    bursts = sessionized.groupBy("run_id", "burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("errors").alias("errors"),
        F.sum("refused").alias("refused"),
    )
    return bursts.filter(F.col("errors") >= MIN_BURST_ERRORS).drop("burst")


def _maintain_run_results(
    events: DataFrame,
    transform: Transform,
    results_table: VersionedTable,
    lake: Lake,
    stream_name: str,
    num_partitions: int,
    trigger_interval: str | None,
) -> DataFrame:
    """Store all events, and recompute results for the runs in each micro-batch from their full history.

    Run IDs increase over time, so the range filter skips the files of earlier runs.
    """
    history_table = lake.table(f"streams/{stream_name}/events")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        new_events = append_batch(history_table, batch_df, load)
        candidate_events = history_table.read().filter(
            build_range_filter(new_events, "run_id")
        )
        affected_run_events = skew_join(
            candidate_events,
            new_events.select("run_id").distinct(),
            ["run_id"],
            "left_semi",
        )
        AffectedKeys(new_events, "run_id", num_partitions).replace_in(
            results_table, transform(affected_run_events), load
        )

    run_stream(
        events,
        lake.path(f"streams/{stream_name}/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(
        results_table, transform(empty_dataframe(lake.spark, events.schema)).schema
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Classify responses by outcome for counting. Only late responses keep their full row, in the `late` struct."""
    is_late = F.col("landed_at") > F.col("fetched_at") + F.expr(
        f"INTERVAL {LATENESS_THRESHOLD}"
    )
    late_response = F.when(is_late, F.struct(*responses.columns)).alias("late")
    return responses.select(
        "response_id", "fetched_at", classify_call().alias("detail"), late_response
    )


def _count_by_hour(calls: DataFrame) -> DataFrame:
    on_time_outcome = F.when(F.col("late").isNull(), F.col("detail"))
    return calls.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count_if(on_time_outcome == "with_data").alias("data_calls"),
        F.count_if(on_time_outcome == "empty").alias("empty_calls"),
        F.count_if(~on_time_outcome.isin("with_data", "empty")).alias("failed_calls"),
        F.count("late").alias("late_calls"),
    )
