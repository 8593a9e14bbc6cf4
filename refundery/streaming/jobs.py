"""Streaming jobs that process the files added to `data_dir` since their last checkpoint under `root`.

Each job processes the available files, then stops and returns its table, unless `every` sets a trigger
interval for continued polling. Upserted tables are partitioned by key into `parts` partitions, and a
micro-batch rewrites only the affected ones. Choose `parts` based on the tables' expected eventual size.
"""

from pyspark.sql import DataFrame, SparkSession

from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake
from refundery.streaming import calls, claims, layers
from refundery.streaming.micro_batches import DEFAULT_NUM_PARTITIONS


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten responses into `bronze/streamed` as they land.

    Each response is taken once, however late it or its copies arrive, and across restarts.
    """
    return layers.ingest_bronze(
        Inputs(spark, data_dir).stream("responses"), Lake(spark, root), every
    )


def stream_gold_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    parts: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Append arriving bronze records to `silver/streamed`, and upsert them into `gold/streamed`.

    Returns a row per claim from its latest record, with the number of its `sightings`. An older
    record that arrives late is counted, but overwrites nothing.
    """
    return layers.upsert_gold(
        Inputs(spark, data_dir).stream("bronze_claims"), Lake(spark, root), parts, every
    )


def stream_new_claim_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    parts: int = DEFAULT_NUM_PARTITIONS,
    known_dir: str | None = None,
) -> DataFrame:
    """Announce once each arriving claim that is not yet served or in bronze, in `alerts/new_claims`.

    Those two tables are read from `known_dir` if they do not lie beside the responses. Returns each
    new claim and taxpayer with the instant at which it was first fetched.
    """
    known_inputs = Inputs(spark, known_dir or data_dir)
    served, bronze = (
        known_inputs[name].select("numero_perdcomp")
        for name in ("served_claims", "bronze_claims")
    )
    responses = Inputs(spark, data_dir).stream("responses")
    return claims.alert_new_claims(
        responses, served.unionByName(bronze), Lake(spark, root), parts, every
    )


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    parts: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Keep `alerts/status_changes`, the log of claims' changes of status, up to date.

    A late response takes its place by the time it was fetched, and corrects what was logged.
    Returns a row per claim and change.
    """
    return claims.log_status_changes(
        Inputs(spark, data_dir).stream("responses"), Lake(spark, root), parts, every
    )


def stream_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep `reports/hourly_outcomes`, the calls with data, empty and failed per hour, up to date.

    Responses that land over an hour late are counted apart, and kept in `quarantine/late_responses`.
    """
    return calls.count_outcomes(
        Inputs(spark, data_dir).stream("responses"), Lake(spark, root), every
    )


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    parts: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Join started runs to incoming responses to detect stalled runs.

    Returns `reports/run_progress`, which counts the calls and errors that landed in each run's first
    15 minutes. A run with no calls in that window is flagged as `stalled`.
    """
    inputs = Inputs(spark, data_dir)
    return calls.track_runs(
        inputs.stream("crawl_runs"),
        inputs.stream("responses"),
        Lake(spark, root),
        parts,
        every,
    )


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    parts: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Detect bursts of failed calls within a run as its responses arrive.

    Returns `alerts/failure_bursts`, with one row per sequence of at least three errors in which
    consecutive errors are at most 30 seconds apart.
    """
    return calls.detect_bursts(
        Inputs(spark, data_dir).stream("responses"), Lake(spark, root), parts, every
    )
