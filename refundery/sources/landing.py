"""Reading and serializing responses as JSON Lines, the landing format used by crawlers outside Spark."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundery.functions.payload import parse_json_strict
from refundery.schemas import RESPONSES
from refundery.storage.scratch import materialize

_REQUIRED_COLUMNS = ("response_id", "run_id", "tax_id", "fetched_at", "landed_at")
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class LandingReadResult(NamedTuple):
    """All lines of a landing directory, split into parsed `responses` and raw malformed lines (`torn`)."""

    responses: DataFrame
    torn: DataFrame


def serialize_response() -> Column:
    """Serialize a response row to one JSON line, with the body as a string and microsecond timestamps."""
    return F.to_json(F.struct(*RESPONSES.names), _JSON_OPTIONS)


def read_response_lines(spark: SparkSession, landing_dir: str) -> LandingReadResult:
    """Read a landing directory. Malformed or incomplete lines go to `torn` and never yield partial responses."""
    lines = spark.read.text(landing_dir, lineSep="\n")

    def classify_line(response: Column) -> Column:
        is_valid = _is_complete(response)
        return F.struct(
            F.when(is_valid, response).alias("response"),
            F.when(~is_valid, F.col("value")).alias("value"),
        )

    # Parse once and materialize valid and malformed lines in separate columns, so each output scans only its own.
    parsed = F.array(parse_json_strict(F.col("value"), RESPONSES))
    classified = materialize(lines.select(F.inline(F.transform(parsed, classify_line))))
    responses = classified.select("response.*").dropna(subset="response_id")
    return LandingReadResult(responses, classified.select("value").dropna())


def _is_complete(response: Column) -> Column:
    return reduce(and_, (response[name].isNotNull() for name in _REQUIRED_COLUMNS))
