"""Crawl execution: plan requests, log their runs, call the service once per request, and write the responses.

Runs and responses are written to the `crawl_runs` and `responses` tables of a storage root, so loads,
reports and streams can read them even while the crawl is running. A crawl has one run per
id file and date window, and is identified by its first run id.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundery.crawl.worklists import get_next_batch_date
from refundery.functions.dates import batch_window, utc_now
from refundery.operators.groups import with_exclusive_running_sum
from refundery.operators.joins import skew_join, build_range_filter
from refundery.plans.calls import FULL, REPAIR, SCHEDULED
from refundery.schemas import CRAWL_RUNS, REQUEST_COLUMNS
from refundery.sources.id_lists import find_id_files, listed_ids
from refundery.sources.service import RecordedService, ServiceConfig
from refundery.sources.tables import Inputs
from refundery.storage.lake import Lake

# Number of low bits in a response id that identify the call. The high bits hold the run id.
_CALL_BITS = 32

# A run's calls are numbered within this many hash buckets, so no task has to sort an entire large run.
_NUM_QUEUES = 1024

_RUN_KEYS = ["file_name", "data_inicial", "data_final"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlSpec:
    """Crawl input: either the id lists resolved by `find_id_files` or the requests in a stored `worklist`."""

    id_paths: Sequence[str] = ()
    ids: Sequence[str] = ()
    worklist: str | None = None
    batch_date: date | None = None
    since: date | None = None

    def requests(self, inputs: Inputs, lake: Lake) -> DataFrame:
        """Return each file's requests, with the `run_type` and `batch_date` to log them under."""
        batch_date = self.batch_date or get_next_batch_date(inputs.so_far("crawl_runs"))
        start_date, end_date = batch_window(F.lit(batch_date).cast("date"))
        if self.worklist:
            worklist = lake.table(f"worklists/{self.worklist}").read()
            file_ids = worklist.withColumn("file_name", F.lit(f"({self.worklist})"))
            run_type = REPAIR
            window = [F.col(col_name).cast("date") for col_name in REQUEST_COLUMNS[1:]]
        else:
            file_ids = listed_ids(find_id_files(inputs, self.id_paths, self.ids))
            run_type = FULL if self.since else SCHEDULED
            window = [F.lit(self.since) if self.since else start_date, end_date]
        if batch_date is None and not file_ids.isEmpty():
            raise ValueError(
                "no batch has been scheduled yet, so batch_date must be given"
            )
        requests = file_ids.select(
            "file_name", "tax_id", *window, F.lit(run_type), end_date
        )
        return requests.toDF("file_name", *REQUEST_COLUMNS, "run_type", "batch_date")


def initialize_crawl(
    inputs: Inputs,
    lake: Lake,
    spec: CrawlSpec,
    app_version: str | None,
    run_id: int | None,
) -> DataFrame:
    """Write the crawl plan, log its runs, and return the plan: each request with its run metadata and `response_id`.

    Runs are numbered from `run_id`, which defaults to the next available id. If that run is already
    logged, the crawl resumes from its stored plan and `spec` is ignored.
    """
    landing = Inputs(lake.spark, lake.root)
    logged_runs = landing.so_far("crawl_runs")
    next_run_id = (logged_runs.agg(F.max("run_id")).first()[0] or 0) + 1
    run_id = next_run_id if run_id is None else run_id
    plan = lake.table(f"crawls/{run_id}")
    if not 0 < run_id < 2 ** (63 - _CALL_BITS) or (
        run_id < next_run_id and not plan.exists()
    ):
        raise ValueError(
            f"run_id must name an earlier crawl of this root, or be {next_run_id} or more and fit 31 bits"
        )
    if run_id >= next_run_id:
        run_metadata = {
            "attempt": F.lit(1),
            "versao_app": F.lit(app_version).cast("string"),
            "started_at": utc_now(),
        }
        plan.overwrite(
            _assign_request_ids(spec.requests(inputs, lake), run_id).withColumns(
                run_metadata
            )
        )
    landing.land(
        "crawl_runs",
        plan.read()
        .select(*CRAWL_RUNS.names)
        .distinct()
        .join(logged_runs, "run_id", "left_anti"),
    )
    _log.info("crawl %d is logged; pass that as run_id to resume it", run_id)
    return plan.read()


def crawl(
    lake: Lake, plan: DataFrame, service: ServiceConfig | RecordedService
) -> DataFrame:
    """Execute the planned calls that have no response yet, and return all responses for the crawl.

    A request shared by several id files is sent once, and its response is written for each of their runs.
    A crawl can take days, so it runs in chunks, each written before the next starts. Losing an
    executor repeats only its calls for one chunk, and an interrupted crawl resumes where it stopped.
    """
    landing = Inputs(lake.spark, lake.root)
    run_filter = build_range_filter(plan, "run_id")
    pending = plan.join(
        landing.so_far("responses").filter(run_filter), "response_id", "left_anti"
    )
    num_chunks = service.shifts_for(pending.select(*REQUEST_COLUMNS).distinct())
    for chunk_index in range(num_chunks):
        chunk = pending.filter(
            F.pmod(F.xxhash64(*REQUEST_COLUMNS), F.lit(num_chunks)) == chunk_index
        )
        responses = skew_join(
            chunk,
            service.answer(chunk.select(*REQUEST_COLUMNS).distinct()),
            REQUEST_COLUMNS,
        )
        landing.land(
            "responses",
            responses.withColumn("landed_at", F.greatest("fetched_at", utc_now())),
        )
        _log.info("shift %d of %d has landed", chunk_index + 1, num_chunks)
    return landing.so_far("responses").filter(run_filter)


def _assign_request_ids(requests: DataFrame, first_run_id: int) -> DataFrame:
    runs = with_exclusive_running_sum(
        requests.select(*_RUN_KEYS).distinct(), [], _RUN_KEYS, F.lit(1), "earlier_runs"
    )
    run_requests = skew_join(requests, runs, _RUN_KEYS).withColumn(
        "run_id", first_run_id + F.col("earlier_runs")
    )
    bucket = F.pmod(F.xxhash64("tax_id"), F.lit(_NUM_QUEUES))
    row_index = (
        F.row_number()
        .over(Window.partitionBy("run_id", bucket).orderBy("tax_id"))
        .cast("bigint")
        - 1
    )
    response_id = F.shiftleft("run_id", _CALL_BITS) + _NUM_QUEUES * row_index + bucket
    return run_requests.withColumn("response_id", response_id).drop("earlier_runs")
