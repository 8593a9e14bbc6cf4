"""Streaming loads for the medallion layers: responses into bronze, and bronze into silver and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundery.operators.groups import max_row_per_key
from refundery.plans.bronze import parse_bronze_records, may_contain_records
from refundery.plans.gold import SILVER_COLUMNS, transform_to_gold
from refundery.storage.lake import Lake
from refundery.storage.table import LoadId
from refundery.streaming.micro_batches import (
    AffectedKeys,
    append_batch,
    run_stream,
    read_or_empty,
    filter_new_responses,
)


def ingest_bronze(
    responses: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> DataFrame:
    """Append each response's records to bronze exactly once, and return the bronze table."""
    candidate_responses = responses.filter(may_contain_records()).select(
        "response_id", "fetched_at", "status", "body"
    )
    bronze_table = lake.table("bronze/streamed")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        append_batch(
            bronze_table,
            _parse_records(filter_new_responses(batch_df, bronze_table)),
            load,
        )

    run_stream(
        candidate_responses,
        lake.path("streams/bronze_ingest/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(bronze_table, _parse_records(candidate_responses).schema)


def upsert_gold(
    bronze: DataFrame,
    lake: Lake,
    num_partitions: int,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append bronze records to silver, upsert each claim's latest row into gold, and return gold.

    The stored gold table also keeps each row's `record_id`, which later micro-batches use as a recency tiebreaker.
    """
    silver_table = lake.table("silver/streamed")
    gold_table = lake.table("gold/streamed")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        claims = _to_gold(append_batch(silver_table, batch_df, load))
        AffectedKeys(claims, "numero_perdcomp", num_partitions).upsert(
            gold_table, claims, _get_latest_per_claim, load
        )

    run_stream(
        bronze,
        lake.path("streams/gold_upsert/progress"),
        process_batch,
        trigger_interval,
    )
    return read_or_empty(gold_table, _to_gold(bronze).schema).drop("record_id")


def _parse_records(responses: DataFrame) -> DataFrame:
    records = parse_bronze_records(
        responses, SILVER_COLUMNS, keep=["fetched_at"], once=False
    )
    return records.select("response_id", "record_no", "fetched_at", *SILVER_COLUMNS)


def _to_gold(records: DataFrame) -> DataFrame:
    return transform_to_gold(
        records,
        F.col("batch_date"),
        "record_id",
        F.lit(1).cast("bigint").alias("sightings"),
    )


def _get_latest_per_claim(gold: DataFrame) -> DataFrame:
    observation_count = F.sum("sightings").alias("total")
    latest_claims = max_row_per_key(
        gold,
        ["numero_perdcomp"],
        ["data_processamento", "record_id"],
        observation_count,
    )
    return latest_claims.withColumn("sightings", F.col("total")).drop("total")
