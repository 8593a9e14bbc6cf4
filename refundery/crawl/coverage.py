"""Detect date ranges and claims missed by the rolling crawl windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.functions.dates import year_first_date
from refundery.functions.ids import digits, has_digits
from refundery.functions.outcomes import has_failed
from refundery.operators.joins import skew_join
from refundery.plans.bronze import parse_bronze_records
from refundery.plans.calls import (
    FULL,
    SCHEDULED,
    deduplicate_calls,
    filter_runs_by_type,
    with_run_columns,
)
from refundery.storage.scratch import materialize

_TAXPAYER_DAY_KEYS = ("tax_id", "data_transmissao")


def find_coverage_gaps(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each taxpayer's filing date ranges that no successful call has covered.

    Coverage is expected from the taxpayer's first scheduled crawl window to the last scheduled batch. Calls
    are first aggregated by taxpayer and start date, so window partition size is bounded by the date range.
    """
    start_date = F.col("data_inicial")
    end_date = F.col("data_final")
    calls = responses.select("run_id", "tax_id", has_failed().alias("failed"))
    intervals = (
        with_run_columns(calls, runs, "run_type", "data_inicial", "data_final")
        .groupBy("tax_id", start_date)
        .agg(
            F.max(F.when(~F.col("failed") & (start_date <= end_date), end_date)).alias(
                "covered_to"
            ),
            F.bool_or(F.col("run_type") == SCHEDULED).alias("scheduled"),
        )
    )
    taxpayer_window = Window.partitionBy("tax_id")
    ordered_window = taxpayer_window.orderBy(start_date)
    # Keep each taxpayer's first row even if it covers nothing, to detect a gap before the first covered interval.
    coverage_intervals = intervals.withColumns(
        {
            "due_from": F.min(F.when(F.col("scheduled"), start_date)).over(
                taxpayer_window
            ),
            "opening": F.row_number().over(ordered_window) == 1,
        }
    ).filter(
        F.col("due_from").isNotNull()
        & (F.col("covered_to").isNotNull() | F.col("opening"))
    )
    candidate_gaps = coverage_intervals.select(
        "tax_id",
        F.greatest(
            "due_from", F.date_add(F.max("covered_to").over(ordered_window), 1)
        ).alias("gap_start"),
        F.date_sub(F.lead(start_date).over(ordered_window), 1).alias("gap_end"),
    )
    last_batch_date = (
        filter_runs_by_type(runs, SCHEDULED).select(F.max("batch_date")).scalar()
    )
    gaps = candidate_gaps.withColumn("gap_end", F.least("gap_end", last_batch_date))
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("gap_days") > 0
    )


def find_claims_only_in_full_crawls(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Find claims that no scheduled call returned, even though a successful one covered their filing date."""
    records = parse_bronze_records(
        responses,
        ["numero_perdcomp", "data_transmissao"],
        keep=["run_id", "tax_id"],
        once=False,
    )
    claim_records = records.filter(has_digits("numero_perdcomp")).select(
        "run_id",
        "tax_id",
        digits("numero_perdcomp").alias("numero_perdcomp"),
        year_first_date("data_transmissao").alias("filed"),
    )
    claims = materialize(
        with_run_columns(claim_records, runs, "run_type")
        .groupBy("numero_perdcomp", "tax_id")
        .agg(
            F.min(F.when(F.col("run_type") == FULL, F.col("filed"))).alias(
                "data_transmissao"
            ),
            F.bool_or(F.col("run_type") == SCHEDULED).alias("in_window"),
        )
    )
    candidates = claims.filter(
        ~F.col("in_window") & F.col("data_transmissao").isNotNull()
    )
    scheduled_claim_ids = (
        claims.filter("in_window").select("numero_perdcomp").distinct()
    )
    missed_claims = materialize(
        skew_join(
            candidates, scheduled_claim_ids, ["numero_perdcomp"], "left_anti"
        ).drop("in_window")
    )
    covered_claims = skew_join(
        missed_claims,
        _find_covering_calls(runs, responses, missed_claims),
        _TAXPAYER_DAY_KEYS,
    )
    return covered_claims.select(*missed_claims.columns, "covering_calls")


def _find_covering_calls(
    runs: DataFrame, responses: DataFrame, claims: DataFrame
) -> DataFrame:
    """Count the successful scheduled calls that cover each taxpayer and filing date in `claims`.

    Each call's date range is short, so it is exploded into one row per day to replace a range join with an equi-join.
    """
    successful_calls = deduplicate_calls(
        responses.filter(~has_failed()), "run_id", "tax_id"
    )
    call_ranges = with_run_columns(
        successful_calls,
        filter_runs_by_type(runs, SCHEDULED),
        "data_inicial",
        "data_final",
    )
    covered_dates = call_ranges.filter("data_inicial <= data_final").withColumn(
        "data_transmissao", F.explode(F.sequence("data_inicial", "data_final"))
    )
    covering_calls = skew_join(
        covered_dates, claims.select(*_TAXPAYER_DAY_KEYS).distinct(), _TAXPAYER_DAY_KEYS
    )
    return covering_calls.groupBy(*_TAXPAYER_DAY_KEYS).agg(
        F.count("*").alias("covering_calls")
    )
