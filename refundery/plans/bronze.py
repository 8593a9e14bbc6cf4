"""Bronze layer: raw records parsed from response bodies with a declared schema and flattened."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refundery.functions.outcomes import MIN_ERROR_STATUS
from refundery.functions.payload import parse_records
from refundery.operators.flatten import prune_schema, flatten
from refundery.schemas import SERVICE_RECORD

# Metadata stored on every bronze row alongside the record's own fields.
LINEAGE_COLUMNS = ("response_id", "batch_date", "record_no", "record_id")


def may_contain_records() -> Column:
    """Return a predicate that excludes errors and empty lists (the most common response) without parsing."""
    return (F.col("status") < MIN_ERROR_STATUS) & (F.col("body") != "[]")


def select_batch_bodies(
    responses: DataFrame, batch_date: date | None = None
) -> DataFrame:
    """Return deduplicated responses that may contain records, with `batch_date` defaulting to the fetch date."""
    batch_date_col = F.coalesce(
        F.lit(batch_date).cast("date"), F.col("fetched_at").cast("date")
    ).alias("batch_date")
    bodies = responses.filter(may_contain_records()).select(
        "response_id", batch_date_col, "status", "body"
    )
    return bodies.dropDuplicates(["response_id"])


def build_declared_bronze(bodies: DataFrame) -> DataFrame:
    """Parse the output of `select_batch_bodies` into bronze rows: `LINEAGE_COLUMNS` plus the declared fields."""
    return with_record_id(parse_bronze_records(bodies, keep=["batch_date"], once=False))


def parse_bronze_records(
    responses: DataFrame,
    columns: Collection[str] | None = None,
    *,
    keep: Sequence[str] = (),
    once: bool = True,
    record_type: StructType = SERVICE_RECORD,
) -> DataFrame:
    """Return one row per record with `response_id`, the response columns in `keep`, `record_no` and its fields.

    Pass the required flattened `columns` to let the parser skip all other keys. Callers unaffected
    by duplicate responses can pass `once=False` to skip deduplication, which is the only shuffle.
    """
    read_schema = record_type if columns is None else prune_schema(record_type, columns)
    bodies = responses.filter(may_contain_records()).select(
        "response_id", *keep, "body"
    )
    if once:
        bodies = bodies.dropDuplicates(["response_id"])
    parsed = parsed_body(responses.sparkSession.sparkContext, read_schema)
    records = bodies.select("response_id", *keep, F.inline(parsed))
    return flatten(records.select("response_id", *keep, "record_no", "record.*"))


def with_record_id(records: DataFrame) -> DataFrame:
    """Add `record_id`, a numeric key that sorts records by response and then by position within it."""
    return records.withColumn(
        "record_id",
        F.col("response_id").cast("decimal(19,0)") * 10**10 + F.col("record_no"),
    )


@cache
def parsed_body(context: SparkContext, record_type: StructType) -> Column:
    """Return the expression that parses `body`.

    Cached per `context` because building this large expression takes longer than processing a small batch.
    """
    return parse_records(F.col("body"), record_type)
