"""Outcome and health metrics for crawl runs and their calls."""

from statistics import mean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.dates import floor_div, to_micros
from refundery.functions.outcomes import classify_call, has_failed, is_version_rejected
from refundery.operators.groups import max_row_per_key
from refundery.operators.joins import fan_out_join, skew_join
from refundery.plans.calls import deduplicate_calls, with_run_columns
from refundery.schemas import REQUEST_COLUMNS
from refundery.sources.id_lists import listed_ids
from refundery.sources.service import PAUSE_SECONDS

_MEAN_PAUSE_MS = int(1000 * mean(PAUSE_SECONDS))


def get_outcomes_by_id(
    id_files: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the `detail` and `outcome` of each run's latest call for every id in its file."""
    requests = fan_out_join(
        listed_ids(id_files), runs.select("file_name", "run_id"), "file_name"
    )
    calls = responses.select(
        "run_id", "tax_id", "fetched_at", "response_id", classify_call().alias("detail")
    )
    latest_calls = max_row_per_key(
        calls, ["run_id", "tax_id"], ["fetched_at", "response_id"]
    )
    return requests.join(latest_calls, ["run_id", "tax_id"], "left").select(
        "run_id",
        "tax_id",
        F.coalesce("detail", F.lit("transport_error")).alias("detail"),
        F.when(F.col("detail") == "with_data", "with_data")
        .otherwise("without_data")
        .alias("outcome"),
    )


def summarize_outcomes_by_batch(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate `get_outcomes_by_id` output into request count, distinct ids and share per batch and `detail`."""
    batch_keys = ["run_type", "batch_date"]
    counts = (
        with_run_columns(outcomes, runs, *batch_keys)
        .groupBy(*batch_keys, "outcome", "detail")
        .agg(
            F.count("*").alias("requests"), F.count_distinct("tax_id").alias("tax_ids")
        )
    )
    return counts.withColumn(
        "share",
        F.col("requests") / F.sum("requests").over(Window.partitionBy(*batch_keys)),
    )


def summarize_run_health(
    id_files: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each logged run's call count, failure count, duration, and number of listed ids never requested.

    `unreached_ids` is the listed count minus the reached count, which avoids joining each run to all its ids.
    """
    file_ids = listed_ids(id_files)
    calls = deduplicate_calls(
        responses, "run_id", "tax_id", "fetched_at", has_failed().alias("failed")
    )
    joined = skew_join(
        with_run_columns(calls, runs, "file_name"),
        file_ids,
        ["file_name", "tax_id"],
        "left",
    )
    run_stats = joined.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count_if("failed").alias("failed_calls"),
        F.count_distinct(F.when(F.col("listings").isNotNull(), F.col("tax_id"))).alias(
            "reached_ids"
        ),
        F.max("fetched_at").alias("ended_at"),
    )
    id_counts = file_ids.groupBy("file_name").agg(
        F.count("listings").alias("listed_ids")
    )
    health = skew_join(runs, id_counts, ["file_name"], "left").join(
        run_stats, "run_id", "left"
    )
    return health.fillna(
        0, ["calls", "failed_calls", "reached_ids", "listed_ids"]
    ).select(
        "run_id",
        "calls",
        "failed_calls",
        "listed_ids",
        (F.col("listed_ids") - F.col("reached_ids")).alias("unreached_ids"),
        F.try_divide("failed_calls", "calls").alias("failed_share"),
        floor_div(
            to_micros(F.col("ended_at")) - to_micros(F.col("started_at")), 1_000_000
        ).alias("duration_seconds"),
    )


def summarize_redundant_calls(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Total the calls and time spent on requests that had already succeeded, per run type and batch."""
    calls = deduplicate_calls(
        responses,
        "run_id",
        "tax_id",
        "fetched_at",
        "elapsed_ms",
        has_failed().alias("failed"),
    )
    calls = with_run_columns(
        calls, runs, "run_type", "batch_date", "data_inicial", "data_final"
    )
    sort_key = F.struct("fetched_at", "response_id")
    first_successes = calls.groupBy(*REQUEST_COLUMNS).agg(
        F.min(F.when(~F.col("failed"), sort_key)).alias("answered")
    )
    is_redundant = sort_key > F.col("answered")
    cost_ms = F.coalesce("elapsed_ms", F.lit(0)).cast("bigint") + _MEAN_PAUSE_MS
    return (
        skew_join(calls, first_successes, REQUEST_COLUMNS)
        .groupBy("run_type", "batch_date")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("tax_id").alias("tax_ids"),
            F.count_if(is_redundant).alias("redundant"),
            F.sum(F.when(is_redundant, cost_ms).otherwise(0)).alias("wasted_ms"),
        )
    )


def count_rejections_by_version(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count rejected calls, and runs with most calls rejected, per day and app version."""
    calls = deduplicate_calls(
        responses,
        "run_id",
        F.col("fetched_at").cast("date").alias("fetch_day"),
        is_version_rejected().alias("refused"),
    )
    run_stats = calls.groupBy("fetch_day", "run_id").agg(
        F.count("*").alias("made"), F.count_if("refused").alias("refused")
    )
    return (
        with_run_columns(run_stats, runs, "versao_app", how="left")
        .groupBy("fetch_day", "versao_app")
        .agg(
            F.count("*").alias("runs"),
            F.sum("made").alias("calls"),
            F.sum("refused").alias("refused_calls"),
            (F.sum("refused") / F.sum("made")).alias("refused_share"),
            F.count_if(2 * F.col("refused") > F.col("made")).alias("blocked_runs"),
        )
    )
