"""Layer inspection and data quality jobs.

Jobs that inspect a layer read it from the storage `root` if it exists there. Otherwise they fall
back to the `bronze_claims` input for bronze and silver, and to `served_claims` for gold.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.operators.flatten import column_at
from refundery.operators.profile import (
    describe_columns,
    find_invalid_keys,
    preview,
    profile_text,
)
from refundery.plans.claims import get_status_observations
from refundery.plans.gold import SILVER_COLUMNS
from refundery.plans.layers import read_layer, snapshot_counts
from refundery.quality import claims, repairs, responses, silver
from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake

_LOAD_DATE_COLUMNS = ("data_processamento", "batch_date")


def layer_inspect(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    layers: Sequence[str] = ("silver", "gold"),
) -> DataFrame:
    """Describe the stored layers as a quick sanity check after a load.

    Returns one row per layer and column, with the column's position and type and the layer's row count.
    """

    def describe_layer(layer: str) -> DataFrame:
        return describe_columns(_load_layer(spark, data_dir, root, layer)).select(
            F.lit(layer).alias("layer_name"), "*"
        )

    return reduce(DataFrame.unionByName, map(describe_layer, layers))


def layer_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    layer: str = "gold",
    limit: int = 20,
    width: int = 20,
) -> DataFrame:
    """Preview the most recently loaded rows of bronze, silver or gold in a deterministic order.

    Returns the first `limit` rows, numbered in `row_no`, with strings truncated to `width`
    (0 disables truncation).
    """
    df = _load_layer(spark, data_dir, root, layer)
    load_date_order = [
        F.desc(name) for name in df.columns if name in _LOAD_DATE_COLUMNS
    ]
    tiebreakers = [
        column_at(name) for name in df.columns if name not in _LOAD_DATE_COLUMNS
    ]
    return preview(df, load_date_order + tiebreakers, limit, width)


def gold_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current gold snapshot with the previous one. `data_dir` is a storage root.

    Returns row and claim counts per load date for the 'current' and 'previous' snapshots.
    Files from other versions or incomplete writes are ignored.
    """
    return snapshot_counts(Lake(spark, data_dir).layer("gold"))


def silver_distinct_numbers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List the distinct raw claim numbers in silver to show how their formatting varies."""
    return (
        _load_layer(spark, data_dir, root, "silver")
        .select("numero_perdcomp")
        .distinct()
    )


def silver_invalid_numbers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List the distinct claim numbers in silver that are null, only spaces, or the string 'null'."""
    return find_invalid_keys(
        _load_layer(spark, data_dir, root, "silver"), "numero_perdcomp"
    )


def silver_column_profile(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Profile the eight silver columns used to build gold.

    Returns each column's null, blank and exact distinct counts, value lengths and most frequent value.
    """
    return profile_text(_load_layer(spark, data_dir, root, "silver"), SILVER_COLUMNS)


def gold_quarantine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Keep the records that gold drops or silently misreads, whole, in `quarantine/silver`.

    Returns a row per record and `reason` ('no_number', 'cnpj_lost', 'date_lost' or
    'date_in_future'), with the offending value as it was received.
    """
    invalid_records = silver.find_invalid_records(
        Inputs(spark, data_dir)["bronze_claims"]
    )
    findings = (
        Lake(spark, root)
        .save("quarantine/silver", invalid_records)
        .select("*", F.inline("problems"))
    )
    return findings.select("record_id", "reason", "batch_date", "raw_value")


def batch_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    tolerance: float = silver.INVALID_RATE_TOLERANCE,
) -> DataFrame:
    """Promote sound batches to silver, and hold the others back in `quarantine/batches`.

    A batch fails if its share of unreadable numbers, taxpayer ids or dates exceeds that of the
    median batch by more than `tolerance`. Returns the verdict per batch and check.
    """
    bronze = Inputs(spark, data_dir)["bronze_claims"]
    lake = Lake(spark, root)
    check_results = lake.save(
        "reports/batch_quality", silver.check_batch_quality(bronze, tolerance)
    )
    passed, quarantined = silver.split_by_batch_quality(bronze, check_results)
    lake.table("quarantine/batches").overwrite(quarantined)
    lake.layer("silver").overwrite(passed)
    return check_results


def claim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim numbers that are unsafe as keys because they map to multiple taxpayers or filing dates.

    Returns each conflicting normalized number with its counts of records, raw variants, taxpayers and dates.
    """
    return claims.find_conflicting_numbers(Inputs(spark, data_dir)["bronze_claims"])


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the changes that unpublished batches would make to claims already in the serving table.

    Returns one row per claim and changed column, with the old and new values as strings.
    """
    inputs = Inputs(spark, data_dir)
    return claims.find_pending_changes(inputs["served_claims"], inputs["bronze_claims"])


def duplicate_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = claims.REFILING_WINDOW_DAYS,
) -> DataFrame:
    """Flag likely duplicate claims that request the same credit under a new number.

    Returns each non-amendment claim filed at most `within_days` after another with the same taxpayer,
    credit type and amount, along with the earlier claim's number.
    """
    return claims.find_refiled_credits(
        Inputs(spark, data_dir)["bronze_claims"], within_days
    )


def taxpayer_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a taxpayer id for served rows where it is null because gold accepts only plain integer ids.

    Returns the `lost_rows` count per claim and normalized name, with the majority `cnpj` among other
    rows with the 'same_claim', falling back to the 'same_name'. It is null if neither has a majority.
    """
    return repairs.infer_missing_taxpayers(Inputs(spark, data_dir)["served_claims"])


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses missing from `status_codes`, whose claims are assigned the 'unknown' phase.

    Returns each status with its row count and date range. If it differs from a known status only in
    case, accents, spaces or punctuation, that `likely_status` and its phase are included so the
    mapping can be added.
    """
    inputs = Inputs(spark, data_dir)
    served = get_status_observations(inputs["served_claims"], "data_processamento")
    pending = get_status_observations(inputs["bronze_claims"], "batch_date")
    return repairs.find_unknown_statuses(
        served.unionByName(pending), inputs["status_codes"]
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's row counts from landing to gold to show where rows are dropped or duplicated.

    Returns per-run counts of landed rows, calls, bronze rows, dropped rows, gold rows and distinct claims.
    """
    return responses.reconcile_row_counts(Inputs(spark, data_dir)["responses"])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the service added, removed or changed the type of a field, before it breaks a load.

    Returns the record count and the first and last day seen per field and JSON type, with the flags
    `appeared`, `vanished` and `mixed`.
    """
    return responses.detect_schema_drift(Inputs(spark, data_dir)["responses"])


def response_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records returned by the service that do not match the request parameters.

    Returns one row per record and `problem` ('other_taxpayer' or 'outside_window'), with the
    offending id or date.
    """
    inputs = Inputs(spark, data_dir)
    return responses.find_out_of_scope_records(
        inputs["responses"], inputs["crawl_runs"]
    )


def _load_layer(
    spark: SparkSession, data_dir: str, root: str | None, layer: str
) -> DataFrame:
    return read_layer(Inputs(spark, data_dir), Lake(spark, root), layer)
