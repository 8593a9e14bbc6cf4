"""Clients that call the remote claims service from Spark tasks or replay its recorded responses.

Requests are throttled to suit the service, regardless of cluster size: a fixed number of workers each
make sequential calls with a delay in between. Responses are stored as received and validated downstream.
"""

import math
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refundery.functions.dates import utc_now
from refundery.operators.groups import max_row_per_key
from refundery.schemas import RECORDED_REPLIES, REQUEST_COLUMNS, RESPONSES
from refundery.session import make_importable
from refundery.storage.scratch import materialize

# Service limits, in seconds: the request timeout and the (min, max) delay between requests.
TIMEOUT_SECONDS = 20
PAUSE_SECONDS = (1, 3)

# Small enough that a batch of the largest responses fits in memory.
_RESPONSES_PER_BATCH = 64

_RESPONSE_SCHEMA = StructType([*RECORDED_REPLIES[1:], RESPONSES["fetched_at"]])

# Takes a URL, headers and a timeout. Returns the status and body, or raises OSError if there is no response.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send an HTTP GET request (the default `Transport`). Error statuses are returned rather than raised."""
    try:
        response = urlopen(Request(url, headers=dict(headers)), timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class ServiceConfig:
    """Connection settings for the service. The requested id is appended to `url` as the last path segment.

    `callers` is the number of concurrent workers. Each makes about `calls_per_shift` calls per batch
    before its responses are persisted, which limits how many calls are repeated after a failure.
    """

    url: str
    app_version: str
    callers: int = 1
    calls_per_shift: int = 500
    timeout_seconds: float = TIMEOUT_SECONDS
    pause_seconds: tuple[float, float] = PAUSE_SECONDS
    transport: Transport = http_get

    def ask(
        self, tax_id: str, start_date: date, end_date: date
    ) -> tuple[int | None, str | None]:
        """Send one request and return its status and body, or `(None, None)` if there is no response."""
        query = urlencode({"dataInicial": start_date, "dataFinal": end_date})
        url = f"{self.url.rstrip('/')}/{quote(tax_id, safe='')}?{query}"
        try:
            return self.transport(
                url, {"versao_app": f'"{self.app_version}"'}, self.timeout_seconds
            )
        except (OSError, HTTPException, LookupError):
            return None, None

    def shifts_for(self, requests: DataFrame) -> int:
        """Return the number of batches needed for `requests`, which must already be deduplicated."""
        return math.ceil(requests.count() / (self.callers * self.calls_per_shift))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Send each request and add its `status`, `body`, `fetched_at` and `elapsed_ms`.

        The result is materialized so later actions do not repeat the calls.
        """
        make_importable(requests.sparkSession)
        arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    responses = [
                        _call_service(self, request)
                        for request in batch.slice(
                            offset, _RESPONSES_PER_BATCH
                        ).to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        return materialize(
            requests.repartition(self.callers).mapInArrow(
                fetch_partition, _RESPONSE_SCHEMA
            )
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses to dry-run or rerun a crawl without putting load on the service.

    Each request gets its latest recorded response. Unrecorded requests get a null response, as on a timeout.
    """

    replies: DataFrame
    app_version: str | None = None

    def shifts_for(self, requests: DataFrame) -> int:
        """Return a batch count of 1, since replay is a fast join and Spark recomputes any lost partitions."""
        return 1

    def answer(self, requests: DataFrame) -> DataFrame:
        """Join each request to its recorded `status`, `body` and `elapsed_ms`, with `fetched_at` set to now."""
        latest = max_row_per_key(self.replies, REQUEST_COLUMNS, ["reply_id"]).drop(
            "reply_id"
        )
        return requests.join(latest, list(REQUEST_COLUMNS), "left").withColumn(
            "fetched_at", utc_now()
        )


def _call_service(service: ServiceConfig, request: Mapping[str, Any]) -> dict[str, Any]:
    """Send one request, then sleep to throttle the request rate."""
    start_time = time.monotonic()
    status, body = service.ask(
        request["tax_id"], request["data_inicial"], request["data_final"]
    )
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    time.sleep(random.uniform(*service.pause_seconds))
    return {
        **request,
        "status": status,
        "body": body,
        "fetched_at": fetched_at,
        "elapsed_ms": elapsed_ms,
    }
