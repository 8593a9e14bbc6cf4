"""Detection of new claims and status changes in the response stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.functions.ids import digits, has_digits
from refundery.operators.groups import with_previous_row
from refundery.operators.joins import skew_join
from refundery.plans.bronze import parse_bronze_records
from refundery.session import empty_dataframe
from refundery.storage.lake import Lake
from refundery.storage.table import LoadId
from refundery.streaming.micro_batches import (
    AffectedKeys,
    append_batch,
    cached,
    run_stream,
    read_or_empty,
)

_NUMBER = "numero_perdcomp"
_ALERT_KEY = [_NUMBER, "tax_id"]


def alert_new_claims(
    responses: DataFrame,
    known_claims: DataFrame,
    lake: Lake,
    num_partitions: int,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Emit one alert per claim and taxpayer for claims that are not in `known_claims`.

    The alert table updates `first_fetched_at` when an earlier response arrives late. The accompanying
    feed is append-only, for consumers that process each alert once. Known claim numbers are
    normalized and stored once, on the stream's first micro-batch.
    """
    observations = _extract_observations(responses).withColumnRenamed(
        "fetched_at", "first_fetched_at"
    )
    known_numbers = (
        known_claims.filter(has_digits(_NUMBER))
        .select(digits(_NUMBER).alias(_NUMBER))
        .distinct()
    )
    alerts_table = lake.table("alerts/new_claims")
    feed_table = lake.table("alerts/new_claim_feed")
    known_table = lake.table("streams/new_claims/known")
    initial_version = known_table.version()

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        with cached(_get_first_seen(batch_df)) as incoming:
            affected_keys = AffectedKeys(incoming, _NUMBER, num_partitions)
            if known_table.version() == initial_version:
                affected_keys.store_whole(known_table, known_numbers)
            new_claims = skew_join(
                incoming,
                affected_keys.rows_in(known_table, known_numbers.schema),
                [_NUMBER],
                "left_anti",
            )
            append_batch(
                feed_table,
                new_claims.join(
                    affected_keys.rows_in(alerts_table, observations.schema),
                    _ALERT_KEY,
                    "left_anti",
                ),
                load,
            )
            affected_keys.upsert(alerts_table, new_claims, _get_first_seen, load)

    run_stream(
        observations,
        lake.path("streams/new_claims/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(alerts_table, observations.schema)


def log_status_changes(
    responses: DataFrame,
    lake: Lake,
    num_partitions: int,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain a log of each claim's status changes, correcting it when responses arrive out of order."""
    observations = (
        _extract_observations(responses, "situacao")
        .drop("tax_id")
        .dropna(subset="situacao")
    )
    history_table = lake.table("streams/status_changes/history")
    changes_table = lake.table("alerts/status_changes")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        with cached(_deduplicate_statuses(batch_df)) as incoming:
            affected_keys = AffectedKeys(incoming, _NUMBER, num_partitions)
            affected_keys.upsert(history_table, incoming, _deduplicate_statuses, load)
            affected_keys.replace_in(
                changes_table,
                status_changes(
                    affected_keys.rows_in(history_table, observations.schema)
                ),
                load,
            )

    run_stream(
        observations,
        lake.path("streams/status_changes/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(
        changes_table,
        status_changes(empty_dataframe(lake.spark, observations.schema)).schema,
    )


def status_changes(status_history: DataFrame) -> DataFrame:
    """Return each claim's status transitions. Expects one status per claim and fetch timestamp."""
    with_previous = with_previous_row(
        status_history, [_NUMBER], ["fetched_at"], ["situacao"]
    )
    return with_previous.filter(F.col("previous.situacao") != F.col("situacao")).select(
        _NUMBER,
        F.col("fetched_at").alias("changed_at"),
        F.col("previous.situacao").alias("from_status"),
        F.col("situacao").alias("to_status"),
    )


def _deduplicate_statuses(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(_NUMBER, "fetched_at").agg(
        F.max("situacao").alias("situacao")
    )


def _get_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_ALERT_KEY).agg(
        F.min("first_fetched_at").alias("first_fetched_at")
    )


def _extract_observations(responses: DataFrame, *fields: str) -> DataFrame:
    """Return the digits-only claim number, `tax_id`, `fetched_at` and `fields` for each record with a claim number."""
    records = parse_bronze_records(
        responses, [_NUMBER, *fields], keep=["tax_id", "fetched_at"], once=False
    )
    return records.filter(has_digits(_NUMBER)).select(
        digits(_NUMBER).alias(_NUMBER), "tax_id", "fetched_at", *fields
    )
