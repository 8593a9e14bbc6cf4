"""Rebuild gold directly from the responses of multiple runs, by batch or by provider."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.operators.joins import skew_join
from refundery.plans.bronze import parse_bronze_records
from refundery.plans.calls import SCHEDULED, filter_responses, filter_runs_by_type
from refundery.plans.gold import SILVER_COLUMNS, transform_to_gold
from refundery.sources.id_lists import provider
from refundery.storage.versioned import VersionedTable


def backfill(
    history: VersionedTable,
    runs: DataFrame,
    responses: DataFrame,
    *,
    first_batch: date,
    last_batch: date
) -> None:
    """Rebuild the scheduled batches in a date range in one pass, leaving other batches unchanged."""
    history.replace_parts(
        _build_gold_for_runs(
            responses, get_scheduled_runs_between(runs, first_batch, last_batch)
        ),
        part=F.col("data_processamento"),
        is_replaced=lambda batch: first_batch
        <= date.fromisoformat(batch)
        <= last_batch,
    )


def get_scheduled_runs_between(
    runs: DataFrame, first_batch: date, last_batch: date
) -> DataFrame:
    """Return the scheduled runs with a batch date between `first_batch` and `last_batch`, inclusive."""
    bounds = (F.lit(day.isoformat()).cast("date") for day in (first_batch, last_batch))
    return filter_runs_by_type(runs, SCHEDULED).filter(
        F.col("batch_date").between(*bounds)
    )


def build_provider_gold(
    id_files: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build gold rows for all runs of `id_files`, tagging each with its `file_name` and `provider`."""
    selected_runs = skew_join(
        runs, id_files.select("file_name"), ["file_name"], "left_semi"
    )
    return _build_gold_for_runs(responses, selected_runs, "file_name").select(
        "*", provider()
    )


def compute_provider_totals(
    id_files: DataFrame, runs: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count runs, gold rows, claims and taxpayers per id file. `gold` is the output of `build_provider_gold`."""
    run_counts = runs.groupBy("file_name").agg(F.count("*").alias("runs"))
    gold_counts = gold.groupBy("file_name").agg(
        F.count("*").alias("gold_rows"),
        F.count_distinct("numero_perdcomp").alias("claims"),
        F.count_distinct("cnpj").alias("taxpayers"),
    )
    files = id_files.select("file_name", provider())
    return (
        files.join(run_counts, "file_name", "left")
        .join(gold_counts, "file_name", "left")
        .fillna(0)
    )


def _build_gold_for_runs(
    responses: DataFrame, runs: DataFrame, *run_columns: str
) -> DataFrame:
    """Build gold rows for `runs`, using the batch date as the processing date and appending `run_columns`."""
    run_responses = filter_responses(
        responses, runs.select("run_id", "batch_date", *run_columns)
    )
    return transform_to_gold(
        parse_bronze_records(
            run_responses, SILVER_COLUMNS, keep=["batch_date", *run_columns]
        ),
        F.col("batch_date"),
        *run_columns
    )
