"""Deduplicate responses to one row per API call and join them to their runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.operators.joins import skew_join, build_range_filter

SCHEDULED = "scheduled"
FULL = "full"
REPAIR = "repair"


def deduplicate_calls(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `response_id` and `columns` with one row per call, dropping redelivered responses.

    Redeliveries are exact duplicates, so the columns are projected first to avoid shuffling bodies.
    """
    return responses.select("response_id", *columns).distinct()


def filter_runs_by_type(runs: DataFrame, run_type: str) -> DataFrame:
    """Return runs of the given type: `SCHEDULED` (batch), `FULL` (full history) or `REPAIR` (worklist)."""
    return runs.filter(F.col("run_type") == run_type)


def with_closed_windows(runs: DataFrame) -> DataFrame:
    """Fill a null `data_final` with the run's `batch_date`."""
    return runs.withColumn("data_final", F.coalesce("data_final", "batch_date"))


def with_run_columns(
    df: DataFrame, runs: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join in `columns` from each row's run. By default, rows with no match in the run log are dropped."""
    return skew_join(
        df, with_closed_windows(runs).select("run_id", *columns), ["run_id"], how
    )


def filter_responses(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner join responses to `wanted` on `run_id` and any other shared columns."""
    join_keys = [name for name in wanted.columns if name in responses.columns]
    return skew_join(
        responses.filter(build_range_filter(wanted, "run_id")), wanted, join_keys
    )
