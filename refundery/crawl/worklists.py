"""Build the crawler's worklists: scheduled requests, retries and backfills."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.functions.dates import (
    HISTORY_START,
    batch_window,
    date_or_latest,
    is_due_day,
    next_due_day,
)
from refundery.functions.ids import normalize_id
from refundery.functions.outcomes import has_failed
from refundery.operators.groups import max_row_per_key
from refundery.plans.calls import (
    SCHEDULED,
    deduplicate_calls,
    filter_runs_by_type,
    with_run_columns,
)
from refundery.plans.claims import current_claims, with_phase
from refundery.schemas import REQUEST_COLUMNS
from refundery.sources.id_lists import listed_ids

STALE_AFTER_DAYS = 30


def get_next_batch_date(runs: DataFrame) -> date | None:
    """Return the first due date after the latest scheduled batch, or `None` if there has been no such batch."""
    return (
        filter_runs_by_type(runs, SCHEDULED)
        .select(next_due_day(F.max("batch_date")))
        .first()[0]
    )


def build_requests(
    id_files: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Build one request per distinct listed id, with the number of lines and files it appears in."""
    ids = (
        listed_ids(id_files)
        .groupBy("tax_id")
        .agg(F.sum("listings").alias("listings"), F.count("*").alias("files"))
    )
    return ids.withColumns(
        {
            "data_inicial": start_date.cast("string"),
            "data_final": end_date.cast("string"),
        }
    )


def find_failed_requests(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ids and windows for which every call failed, across all files and attempts."""
    calls = deduplicate_calls(
        responses,
        "run_id",
        "tax_id",
        "status",
        "fetched_at",
        has_failed().alias("failed"),
    )
    requests = max_row_per_key(
        with_run_columns(calls, runs, "data_inicial", "data_final").drop("run_id"),
        REQUEST_COLUMNS,
        ["fetched_at", "response_id"],
        F.count("*").alias("calls"),
        F.bool_and("failed").alias("all_failed"),
    )
    return requests.filter("all_failed").select(
        *REQUEST_COLUMNS,
        "calls",
        F.col("status").alias("last_status"),
        F.col("fetched_at").alias("last_fetched_at")
    )


def find_missed_batches(runs: DataFrame) -> DataFrame:
    """Return the due dates since each file's first batch that had no scheduled run, with their windows."""
    scheduled_runs = filter_runs_by_type(runs, SCHEDULED)
    files = scheduled_runs.groupBy("file_name").agg(
        F.collect_set("batch_date").alias("ran_on")
    )
    files = files.withColumn(
        "last_batch", scheduled_runs.select(F.max("batch_date")).scalar()
    )
    due_dates = F.filter(F.sequence(F.array_min("ran_on"), "last_batch"), is_due_day)
    missed_batches = files.select(
        "file_name", F.explode(F.array_except(due_dates, "ran_on")).alias("batch_date")
    )
    start_date, end_date = batch_window(F.col("batch_date"))
    return missed_batches.withColumns(
        {"data_inicial": start_date, "data_final": end_date}
    )


def find_stale_taxpayers(
    served_claims: DataFrame,
    status_codes: DataFrame,
    as_of: date | None = None,
    max_age_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return taxpayers with open claims not loaded for over `max_age_days`, and a window covering those claims."""
    claims = with_phase(current_claims(served_claims), status_codes)
    claims = claims.withColumn(
        "as_of", date_or_latest(as_of, served_claims, "data_processamento")
    )
    age_days = F.datediff("as_of", "data_processamento")
    stale_claims = claims.filter(
        (F.col("phase") == "open")
        & F.col("cnpj").isNotNull()
        & (age_days > max_age_days)
    )
    return stale_claims.groupBy("cnpj").agg(
        F.count("*").alias("stale_claims"),
        F.max(age_days).alias("max_unchecked_days"),
        F.min(F.coalesce("data_transmissao", F.lit(HISTORY_START))).alias(
            "data_inicial"
        ),
        F.max(F.coalesce("data_transmissao", "as_of")).alias("data_final"),
    )


def build_catch_up_requests(gaps: DataFrame, stale_taxpayers: DataFrame) -> DataFrame:
    """Build one request per taxpayer, with a window spanning all its coverage gaps and stale claims."""
    gap_windows = gaps.withColumnsRenamed(
        {"gap_start": "data_inicial", "gap_end": "data_final"}
    )
    stale_windows = stale_taxpayers.withColumn(
        "tax_id", normalize_id(F.col("cnpj").cast("string"))
    )
    requests = (
        gap_windows.unionByName(stale_windows, allowMissingColumns=True)
        .groupBy("tax_id")
        .agg(
            F.min("data_inicial").alias("data_inicial"),
            F.max("data_final").alias("data_final"),
            F.count("gap_days").alias("gaps"),
            F.sum("gap_days").alias("gap_days"),
            F.sum("stale_claims").alias("stale_claims"),
        )
    )
    return requests.fillna(0)
